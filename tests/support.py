"""Helpers for building small test datasets and comparing results."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from reelwright.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def title(row_id: int, **values) -> dict:
    """Build a title row, in the train split unless overridden by ``values``."""
    return {
        "row_id": row_id,
        "file_name": "train-1.csv",
        "split_name": "train",
        **values,
    }


def call(call_id: int, **values) -> dict:
    """Build a call log row. By default, ``called_at`` increases with ``call_id``."""
    return {
        "call_id": call_id,
        "called_at": datetime(2023, 3, 1) + timedelta(seconds=call_id),
        **values,
    }


def append_parquet_file(data_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table. Missing columns are written as null."""
    columns = (column_ddl.split() for column_ddl in SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    # Write, then rename atomically, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"part-{part_index}.parquet")


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Create a data directory with two files per table. Omitted tables are empty."""
    for table in SCHEMAS:
        rows = tables.get(table, [])
        append_parquet_file(data_dir, table, rows[::2])
        append_parquet_file(data_dir, table, rows[1::2])
    return str(data_dir)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def copy_data_dir(data_dir: str, target_dir: Path, **overrides: list[dict]) -> str:
    """Copy a data directory with some tables replaced. Rows are reversed and redistributed across files."""
    tables = {
        table: overrides.get(table) or read_table_rows(data_dir, table)
        for table in SCHEMAS
    }
    return write_tables(
        target_dir, **{table: rows[::-1] for table, rows in tables.items()}
    )


def rows_of(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_by_key(df: DataFrame, key: str = "row_id") -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def get_column(rows: dict, name: str) -> dict:
    """Map each row's key to its value in the named column."""
    return {key: row[name] for key, row in rows.items()}


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows are equal, ignoring row order. Column order must match; floats are compared with a tolerance."""
    assert len(actual) == len(expected)
    for a, b in zip(sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)):
        assert list(a) == list(b)
        assert all(_is_close(a[name], b[name]) for name in a), f"{a} != {b}"


def read_file_lines(output_dir: str) -> dict[str, list[str]]:
    """Read keyless text output without Spark, grouping the lines by partition values."""
    lines = {}
    for part in sorted(Path(output_dir).rglob("part-*")):
        name = "/".join(
            segment.partition("=")[2]
            for segment in part.parent.relative_to(output_dir).parts
        )
        lines.setdefault(name, []).extend(part.read_text().splitlines())
    return lines


def expected_lines(data_dir: str, values: dict) -> dict[str, list]:
    """Group ``values`` (keyed by row id) by their title's source file, in row id order."""
    lines = {}
    for row in sorted(
        read_table_rows(data_dir, "titles"), key=lambda row: row["row_id"]
    ):
        if row["row_id"] in values:
            lines.setdefault(row["file_name"], []).append(values[row["row_id"]])
    return lines


def hidden_ids(data_dir: str) -> set[int]:
    return {
        row["row_id"]
        for row in read_table_rows(data_dir, "titles")
        if row["split_name"] != "train"
    }


def delete_last_commit(output_dir: str) -> None:
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    last_commit = max(
        Path(output_dir).glob("*_progress/commits/[0-9]*"),
        key=lambda path: int(path.stem),
    )
    for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        path.unlink(missing_ok=True)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def accuracy_gain_over_majority_baseline(
    labels: dict[int, bool], probabilities: dict[int, float]
) -> float:
    """Return accuracy minus the majority-class baseline accuracy, over the rows in ``labels``."""
    assert all(0 <= value <= 1 for value in probabilities.values())
    n_correct = sum(
        (probabilities[key] > 0.5) == label for key, label in labels.items()
    )
    n_true = sum(labels.values())
    return (n_correct - max(n_true, len(labels) - n_true)) / len(labels)


def _sort_key(row: dict) -> tuple:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [value for value in row.values() if isinstance(value, float)]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return type(a) is type(b) and a == b
