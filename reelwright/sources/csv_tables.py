"""Read and write standard CSV: UTF-8, a header row, quotes escaped by doubling, and literal backslashes."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # If unset, this defaults to NUL, and the reader drops NUL characters from the data.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(writer: DataFrameWriter, path: str, separator: str = ",") -> None:
    """Write one CSV file per partition. All fields are quoted, which also preserves bare carriage returns."""
    writer.csv(path, sep=separator, quoteAll=True, lineSep="\n", **_DIALECT)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    separator: str = ",",
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files. Empty fields become null.

    Without a ``schema``, types are inferred at the cost of a second pass. Each file is read by a single
    task; disable ``multi_line`` to make large files splittable if their fields contain no line breaks.
    """
    return spark.read.csv(
        path,
        schema,
        sep=separator,
        inferSchema=schema is None,
        multiLine=multi_line,
        **_DIALECT,
    )
