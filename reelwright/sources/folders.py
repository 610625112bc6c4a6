"""Read a landing directory as a table with one row per file: ``file_name``, ``modified_at``, ``file_text``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.sources.tables import file_stream_options

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_folder(
    spark: SparkSession, folder: str, pattern: str, max_bytes: int | None = None
) -> DataFrame:
    """Read the files whose names match ``pattern``, skipping any larger than ``max_bytes`` if set.

    Spark's file scans skip empty files, so these are added from the file listing with a null ``modified_at``.
    """
    files = spark.read.format("binaryFile").load(str(folder), pathGlobFilter=pattern)
    file_uris = spark.createDataFrame(
        [(uri,) for uri in files.inputFiles()], "uri string"
    )
    empty_files = (
        file_uris.select(_base_name(uri_to_path(F.col("uri"))).alias("file_name"))
        .join(_to_file_rows(files), "file_name", "left_anti")
        .withColumn("file_text", F.lit(""))
    )
    if max_bytes is not None:
        files = files.filter(F.col("length") <= max_bytes)
    return _to_file_rows(files).unionByName(empty_files, allowMissingColumns=True)


def stream_folder(
    spark: SparkSession, folder: str, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files that match ``pattern`` as they arrive, reading each file once."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _to_file_rows(
        reader.load(
            str(folder), pathGlobFilter=pattern, **file_stream_options(files_per_batch)
        )
    )


def uri_to_path(uri: Column) -> Column:
    """Decode a percent-encoded URI. Unlike form decoding, this preserves plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def _to_file_rows(files: DataFrame) -> DataFrame:
    return files.select(
        _base_name(F.col("path")).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("content").cast("string").alias("file_text"),
    )
