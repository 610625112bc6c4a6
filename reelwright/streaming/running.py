"""Run streaming queries with checkpointing."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reelwright.outputs import OutputStore

# RocksDB keeps state on executor disks instead of the heap, and changelog checkpointing uploads only the changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    By default, a job processes all available files in large batches and then terminates. With an
    ``interval`` such as ``"1 minute"``, it runs until stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def run_stream(
    writer: DataStreamWriter, outputs: OutputStore, name: str, cadence: TriggerConfig
) -> None:
    """Run a streaming query until it terminates, checkpointing to ``<name>_progress``."""
    trigger = (
        {"processingTime": cadence.interval}
        if cadence.interval
        else {"availableNow": True}
    )
    with _default_settings(outputs.spark, _STATE_SETTINGS):
        query = writer.trigger(**trigger).start(
            checkpointLocation=(outputs.folder / f"{name}_progress").path
        )
    query.awaitTermination()


def append_to_table(
    stream: DataFrame,
    outputs: OutputStore,
    name: str,
    cadence: TriggerConfig,
    partition_col: str | None = None,
) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics and return the full table.

    Spark's file sink records committed files in its metadata log, and readers see only those files.
    """
    path = (outputs.folder / name).path
    writer = stream.writeStream.format("parquet").option("path", path)
    run_stream(
        writer.partitionBy(partition_col) if partition_col else writer,
        outputs,
        name,
        cadence,
    )
    return outputs.spark.read.schema(stream.schema).parquet(path)


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. A query copies them at startup."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
