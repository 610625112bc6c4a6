"""Utilities for paths on Hadoop-compatible file systems and the cluster's shared working directory."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class StoragePath:
    """A file or directory path for listings, reports and model weights. Not used to read or write table data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def holds(self, other: str) -> bool:
        """Return whether the fully qualified path ``other`` is this directory or a descendant of it."""
        file_system, path = self._resolve()
        return f"{other}/".startswith(
            file_system.makeQualified(path).toString().rstrip("/") + "/"
        )

    def folders_holding(self, file_name: str, prefix: str = "") -> list[str]:
        """Return the sorted names of direct subdirectories that start with ``prefix`` and contain ``file_name``."""
        file_system, pattern = (self / f"{prefix}*" / file_name)._resolve()
        return sorted(
            status.getPath().getParent().getName()
            for status in file_system.globStatus(pattern) or ()
        )

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        file_system, path = self._resolve()
        if target.exists() or not file_system.rename(path, target._resolve()[1]):
            raise FileExistsError(f"{self.path} could not become {target.path}")

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file. Fails if the file already exists."""
        file_system, path = self._resolve()
        with closing(file_system.create(path, False)) as stream:
            stream.write(content)

    def read_bytes(self) -> bytes:
        file_system, path = self._resolve()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value, indent=2).encode())

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_shared_dir(spark: SparkSession) -> StoragePath:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    active_checkpoint_dir = sc.getCheckpointDir()
    path = spark.conf.get("spark.checkpoint.dir", None) or active_checkpoint_dir
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        path = tempfile.mkdtemp(prefix="reelwright-")
    shared_dir = StoragePath(spark, path)
    # Spark reads the setting only at context startup, and a later session may configure a different directory.
    if not (active_checkpoint_dir and shared_dir.holds(active_checkpoint_dir)):
        sc.setCheckpointDir(path)
    return shared_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a new Parquet table in the shared directory and return that table.

    Unlike a checkpoint, the table is compressed, supports column pruning, and gives the planner size statistics.
    """
    return ScratchDir(df.sparkSession).store(df)


class ScratchDir:
    """A unique directory for intermediate tables under the shared directory. Deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._folder = get_shared_dir(spark) / f"scratch-{uuid.uuid4().hex}"

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, path = self._folder._resolve()
        file_system.delete(path, True)

    def new_path(self) -> str:
        return (self._folder / uuid.uuid4().hex).path

    def store(self, df: DataFrame, per: str | None = None) -> DataFrame:
        """Write ``df`` as an intermediate table, optionally partitioned by the column ``per``, and read it back."""
        spark, path = df.sparkSession, self.new_path()
        with shuffles_released(spark):
            df.write.parquet(path, partitionBy=per, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)


class DiskCache:
    """Persist DataFrames on executor disks until the ``with`` block exits. Lost partitions are recomputed.

    Unlike checkpointing, this preserves partitioning, so a join or aggregation on the same key avoids a shuffle.
    """

    def __init__(self):
        self._tables: list[DataFrame] = []

    def __enter__(self) -> DiskCache:
        return self

    def __exit__(self, *exc_info) -> None:
        for df in reversed(self._tables):
            df.unpersist()

    def keep(self, df: DataFrame) -> DataFrame:
        """Lazily persist ``df`` so that it is computed only once, on first use."""
        self._tables.append(df)
        return df.persist(StorageLevel.DISK_ONLY)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, instead of waiting for garbage collection."""
    original_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if original_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, original_value)
