"""Versioned storage for job outputs: tables, files, models and reports.

Nothing is overwritten in place. Every write goes to a new numbered directory and becomes visible only
once its commit marker exists, so an interrupted job leaves the previous version intact, and a rerun
replaces it atomically.
"""

import json
import logging
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.storage import StoragePath, get_shared_dir

logger = logging.getLogger(__name__)

COMMIT_MARKER = "_COMMITTED"

# Optional manifest of the unchanged partitions that a table version reuses from earlier versions.
CARRIED_PARTITIONS_FILE = "_CARRIED_PARTS.json"


class CommitLog:
    """Tracks the numbered commits in one directory, each a version or a chunk of a table.

    Supports concurrent readers but only one writer at a time.
    """

    def __init__(self, folder: StoragePath):
        self.folder = folder

    def paths(self) -> dict[int, str]:
        """Return the committed paths keyed by commit ID, in ascending order."""
        names = self.folder.folders_holding(COMMIT_MARKER)
        return dict(
            sorted(
                (int(name.partition("-")[0]), (self.folder / name).path)
                for name in names
            )
        )

    def latest(self) -> str:
        paths = self.paths()
        if not paths:
            raise FileNotFoundError(f"Nothing has been written to {self.folder.path}")
        return paths[max(paths)]

    def has(self, commit_id: int) -> bool:
        return bool(
            self.folder.folders_holding(COMMIT_MARKER, prefix=f"{commit_id:06d}-")
        )

    def add(self, write_fn: Callable[[str], Any], commit_id: int | None = None) -> str:
        """Call ``write_fn`` with a new path, then commit and return it. ``commit_id`` defaults to the next ID."""
        if commit_id is None:
            commit_id = max(self.paths(), default=0) + 1
        attempt_dir = self.folder / f"{commit_id:06d}-{uuid.uuid4().hex[:8]}"
        write_fn(attempt_dir.path)
        (attempt_dir / COMMIT_MARKER).write_bytes(b"")
        return attempt_dir.path


class OutputStore:
    """Manages a job's output directory, which defaults to a new path under the shared directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        if output_dir is None:
            self.folder = get_shared_dir(spark) / f"reelwright-{uuid.uuid4().hex}"
        else:
            self.folder = StoragePath(spark, str(output_dir))

    def commits(self, name: str) -> CommitLog:
        return CommitLog(self.folder / name)

    def publish(self, name: str, write_fn: Callable[[str], Any]) -> str:
        """Call ``write_fn`` with a new path and commit its output as the current version of ``name``."""
        path = self.commits(name).add(write_fn)
        logger.info("Wrote %s to %s", name, path)
        return path

    def has(self, name: str) -> bool:
        return bool(self.commits(name).paths())

    def current(self, name: str) -> str:
        """Return the path of the current version of ``name``."""
        return self.commits(name).latest()

    def write_table(
        self,
        name: str,
        df: DataFrame,
        per: str | None = None,
        check: Callable[[DataFrame], Any] | None = None,
    ) -> DataFrame:
        """Write a Parquet table, optionally partitioned by ``per``, and return the written rows.

        ``check`` validates the written rows before the commit. If it raises, the current version is unchanged.
        """

        def write_and_validate(path: str) -> None:
            create_partitioned_writer(df, per).parquet(path)
            if check:
                check(read_parquet(self.spark, [path], df.schema))

        return read_parquet(
            self.spark, [self.publish(name, write_and_validate)], df.schema
        )

    def read_table(self, name: str) -> DataFrame:
        version_dir = StoragePath(self.spark, self.current(name))
        carried_partitions = (
            (version_dir / CARRIED_PARTITIONS_FILE).read_json()
            if (version_dir / CARRIED_PARTITIONS_FILE).exists()
            else []
        )
        paths = [
            version_dir.path,
            *(
                (self.folder / name / partition).path
                for partition in carried_partitions
            ),
        ]
        return self.spark.read.parquet(*paths, recursiveFileLookup=True)

    def table_once(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table, building and writing it only if no committed version exists."""
        return (
            self.read_table(name)
            if self.has(name)
            else self.write_table(name, build_fn())
        )

    def write_report(self, name: str, metrics: Any) -> None:
        """Log summary metrics and store them as JSON."""
        logger.info("%s: %s", name, json.dumps(metrics))
        self.publish(
            name,
            lambda path: (StoragePath(self.spark, path) / "report.json").write_json(
                metrics
            ),
        )

    def read_report(self, name: str) -> Any:
        return (StoragePath(self.spark, self.current(name)) / "report.json").read_json()


def create_partitioned_writer(
    df: DataFrame, partition_col: str | None
) -> DataFrameWriter:
    """Return a writer with one ``part=<value>`` partition per value. ``partition_col`` is also kept in the files."""
    if partition_col is None:
        return df.write
    return df.withColumn("part", F.url_encode(partition_col)).write.partitionBy("part")


def read_parquet(
    spark: SparkSession, paths: list[str], schema: StructType | str
) -> DataFrame:
    """Read all Parquet files under ``paths`` in one scan, or return an empty DataFrame if there are no paths."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
