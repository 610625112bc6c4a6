"""Checkpointing for expensive steps, so that a rerun on the same input files can skip them."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.outputs import OutputStore
from reelwright.storage import StoragePath, shuffles_released

_SOURCES = "_SOURCES.json"


def fingerprint_files(source_df: DataFrame) -> int:
    """Return a hash of the path, size and modification time of all files with rows. No data columns are read."""
    file_hash = F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return (
        source_df.select(file_hash.alias("stamp"))
        .distinct()
        .agg(F.bit_xor("stamp"))
        .first()[0]
        or 0
    )


def get_or_build_table(
    outputs: OutputStore,
    name: str,
    sources: list[int | str],
    build: Callable[[], DataFrame],
) -> DataFrame:
    """Return table ``name``, reusing the current version if it was built from the same ``sources``, else building it."""

    def write(path: str) -> None:
        df = build()
        with shuffles_released(outputs.spark):
            df.write.parquet(path, compression="zstd")
        (StoragePath(outputs.spark, path) / _SOURCES).write_json(sources)

    if (
        not outputs.has(name)
        or (StoragePath(outputs.spark, outputs.current(name)) / _SOURCES).read_json()
        != sources
    ):
        outputs.publish(name, write)
    return outputs.read_table(name)
