"""Schemas, readers and writers for the input tables.

Each table is stored in the data directory as ``<name>.parquet`` or ``<name>.csv``, either a file or a directory.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.sources.csv_tables import read_csv
from reelwright.storage import StoragePath

SCHEMAS = {
    "titles": (
        "row_id bigint, file_name string, split_name string, tconst string, primary_title string, "
        "original_title string, start_year string, end_year string, runtime_minutes string, "
        "num_votes double, label boolean"
    ),
    "writing": "entry_no bigint, movie string, writer string",
    "directing": "entry_no bigint, movie string, director string",
    "film_catalog": "entry_no bigint, release_year int, title string, genre string, plot string",
    "lookup_calls": "call_id bigint, called_at timestamp_ntz, tconst string, http_status int, body string",
    "completions": "call_id bigint, called_at timestamp_ntz, tconst string, task string, answer string",
    "score_lines": "model_name string, file_name string, line_no bigint, line_text string",
    "epoch_logits": "row_id bigint, model_name string, epoch_no int, logits array<float>",
    "delivered_files": "file_name string, modified_at timestamp_ntz, file_text string",
}

# Streams process a backlog in micro-batches of this size, so an interruption loses at most one batch of work.
_BATCH_BYTES = 512 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema from Parquet, falling back to CSV."""
    base_dir = StoragePath(spark, str(data_dir))
    parquet_path = base_dir / f"{name}.parquet"
    csv_path = base_dir / f"{name}.csv"
    if not parquet_path.exists() and csv_path.exists():
        return read_csv(spark, csv_path.path, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(parquet_path.path)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return StoragePath(spark, f"{data_dir}/{name}.parquet").exists()


def create_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a new input table with its declared schema. Columns missing from ``df`` are filled with nulls.

    The data is written to a staging directory and then renamed, so an interruption leaves no partial table.
    """
    base_dir = StoragePath(df.sparkSession, str(data_dir))
    staging_dir = base_dir / f"_unfinished-{name}-{uuid.uuid4().hex[:8]}"
    _conform_to_schema(df, name).write.parquet(staging_dir.path)
    staging_dir.move_to(base_dir / f"{name}.parquet")


def with_call_ids_and_timestamps(
    calls: DataFrame, data_dir: str, name: str
) -> DataFrame:
    """Add call IDs above the log's maximum and the current timestamp. Materialize the result before using it."""
    spark, max_id = calls.sparkSession, 0
    if has_table(spark, data_dir, name):
        max_id = read_table(spark, data_dir, name).agg(F.max("call_id")).first()[0] or 0
    audit_cols = {
        "call_id": F.monotonically_increasing_id() + max_id + 1,
        "called_at": F.localtimestamp(),
    }
    return _conform_to_schema(calls.withColumns(audit_cols), name)


def append_rows(df: DataFrame, data_dir: str, name: str) -> None:
    """Append rows to an input table, creating it if it does not exist."""
    _conform_to_schema(df, name).write.parquet(
        f"{data_dir}/{name}.parquet", mode="append"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up every Parquet file added to it."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **file_stream_options(files_per_batch)
    )
    # File streams require a directory or a glob. The braces form a glob that also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def file_stream_options(files_per_batch: int | None) -> dict[str, str | int]:
    """Return file stream options, overriding Spark's default of skipping files a week older than the newest."""
    batch_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _BATCH_BYTES}
    )
    return {"maxFileAge": "36500d", **batch_limit}


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    return df.to(StructType.fromDDL(SCHEMAS[name]))
