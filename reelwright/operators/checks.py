"""Data quality checks that fail a job before it publishes an invalid table."""

from pyspark.sql import DataFrame

from reelwright.operators.profiling import key_counts


class DataCheckError(RuntimeError):
    """Raised when a table fails a data quality check."""


def require_equal(description: str, expected: object, actual: object) -> None:
    if expected != actual:
        raise DataCheckError(f"{description}: expected {expected}, found {actual}")


def require_unique(df: DataFrame, key: str) -> None:
    counts = key_counts(df, key).first()
    require_equal(f"Distinct values of {key}", counts.n_rows, counts.n_distinct)
