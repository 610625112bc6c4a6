"""Read and write headerless text files whose lines are keyed only by position.

A logical file is identified by its key columns, with one path level per key. It is either a plain
file (``text_1/test-1.csv``) or a partition directory of part files ordered by name
(``model_name=text_1/file_name=test-1.csv/part-00000.txt``). The reader supports both layouts. The
writer uses the partitioned layout, with multiple tasks per logical file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwright.operators.joins import join_summary
from reelwright.sources.folders import uri_to_path
from reelwright.storage import checkpoint

LINES_PER_PART = 250_000


def write_lines(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    position_col: str,
    text: Column,
    lines_per_part: int | None = LINES_PER_PART,
) -> None:
    """Write one line per row, ordered by ``position_col`` within each file.

    Nulls become empty lines and line breaks become spaces, so later lines keep their positions.
    A file whose positions are all below ``lines_per_part`` is written as a single part. Pass None to
    force a single part for every file, which limits parallelism to one task per file.
    """
    line = F.translate(F.coalesce(text.cast("string"), F.lit("")), "\r\n", "  ")
    lines = df.select(
        *(F.url_encode(key).alias(key) for key in keys),
        position_col,
        line.alias("value"),
    )
    part_exprs = (
        [F.floor(F.col(position_col) / lines_per_part)] if lines_per_part else []
    )
    # File creation dominates the write cost. Size-based partitioning would give one task thousands of small files.
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    sorted_lines = lines.repartitionByRange(
        num_partitions, *keys, *part_exprs
    ).sortWithinPartitions(*keys, position_col)
    sorted_lines.drop(position_col).write.partitionBy(*keys).text(path, lineSep="\n")


def read_lines(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Read one row per line, including empty lines, with the file's ``keys``, a 0-based ``pos`` and ``text``."""
    text_scan = spark.read.text(str(path), recursiveFileLookup=True)
    segments = F.split(uri_to_path(F.col("uri")), "/")
    is_partitioned = F.element_at(segments, -2).startswith(f"{keys[-1]}=")

    def extract_key_value(levels_up: int, key: str) -> Column:
        """Extract a key from the path, decoding Spark's partition escaping and ``write_lines``' non-ASCII escaping."""
        value = F.substr(
            F.try_element_at(segments, F.lit(-levels_up - 1)), F.lit(len(key) + 2)
        )
        decoded = F.when(value == "__HIVE_DEFAULT_PARTITION__", "").otherwise(
            F.url_decode(uri_to_path(value))
        )
        return F.when(is_partitioned, decoded).otherwise(
            F.element_at(segments, -levels_up)
        )

    return number_lines(
        text_scan,
        {
            key: extract_key_value(len(keys) - level, key)
            for level, key in enumerate(keys)
        },
    )


def number_lines(text_scan: DataFrame, file_keys: dict[str, Column]) -> DataFrame:
    """Assign 0-based line numbers within each file of a text scan, without sorting or shuffling the lines.

    ``file_keys`` are expressions that identify a file from its ``uri`` and ``modified_at``. Spark splits large
    files into blocks, so a line's ``pos`` is its index in its block plus the line count of preceding blocks.
    The scan is checkpointed because a second scan might split the files differently.
    """
    lines = checkpoint(
        text_scan.select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("modified_at"),
            F.monotonically_increasing_id().alias("line_id"),
            F.col("value").alias("text"),
        )
    )
    block_keys = ["uri", "block_start"]
    block_stats = lines.groupBy(*block_keys, "modified_at").agg(
        F.count("*").alias("size"), F.min("line_id").alias("first_id")
    )
    # Order by URI length first so that part 100000 sorts after part 99999.
    file_window = Window.partitionBy(*file_keys).orderBy(F.length("uri"), *block_keys)
    offset = F.sum("size").over(file_window) - F.col("size") - F.col("first_id")
    block_offsets = block_stats.withColumns(file_keys).select(
        *block_keys, *file_keys, offset.alias("shift")
    )
    lines_with_offsets = join_summary(
        lines.drop("modified_at"), block_offsets, block_keys, spread_by="line_id"
    )
    return lines_with_offsets.select(
        *file_keys, (F.col("line_id") + F.col("shift")).alias("pos"), "text"
    )
