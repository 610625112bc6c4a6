"""Deduplicate lines across documents using only DataFrame operations.

Previously seen line hashes are stored as sorted runs: Parquet tables bucketed and sorted by hash.
Each batch is filtered by a sort-merge anti-join that does not shuffle the existing runs, and its
remaining hashes are written as a new run. Every ``fanout`` complete runs at one level are compacted
into a single run at the next, so each batch joins against only a logarithmic number of runs.
"""

import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.columns import (
    ROW_KEY,
    pack_rows,
    id_nulls_last,
    row_key,
    unpack_rows,
)
from reelwright.outputs import OutputStore
from reelwright.storage import ScratchDir, shuffles_released, stored

MIN_KEY_LENGTH = 10
_WHITESPACE = " \t\n\v\f\r"


class LineHashStore:
    """Persistent store mapping line hashes from batches 0, 1, 2, ... to the first document containing them.

    Runs are immutable, so adding a batch is idempotent. ``buckets`` (by default the session's shuffle
    partition count) and ``fanout`` are fixed when the folder is first initialized.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        buckets: int | None = None,
        fanout: int = 2,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._outputs = OutputStore(spark, folder)
        if not self._outputs.has("layout"):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            self._outputs.write_report("layout", [buckets, fanout])
        self.buckets, self.fanout = self._outputs.read_report("layout")

    def add(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Commit a batch's lines (``hash``, ``doc``) and return the new hashes with their smallest ``doc``."""
        commits = self._outputs.commits("level-0")
        if batch_id and not commits.has(batch_id - 1):
            raise ValueError(
                f"Batch {batch_id - 1} must be added before batch {batch_id}"
            )
        if not commits.has(batch_id):
            new_hashes = self.unseen(
                batch_id, lines.groupBy("hash").agg(F.min("doc").alias("doc"))
            )
            commits.add(lambda path: self._write(new_hashes, path), batch_id)
        return self._run(0, batch_id)

    def unseen(self, batch_id: int, hashes: DataFrame) -> DataFrame:
        """Filter ``hashes`` (one row per ``hash``) to those not present in any earlier batch."""
        hashes = hashes.repartition(self.buckets, "hash")
        for level, run_id in self.runs_before(batch_id):
            hashes = hashes.join(
                self._run(level, run_id).hint("merge"), "hash", "left_anti"
            )
        return hashes

    def runs_before(self, batch_id: int) -> list[tuple[int, int]]:
        """Return ``(level, run_id)`` for the minimal set of runs covering all earlier batches.

        Each run covers ``fanout ** level`` batches.
        """
        runs, level, n_complete = [], 0, batch_id
        while n_complete:
            runs += [
                (level, run_id)
                for run_id in range(n_complete - n_complete % self.fanout, n_complete)
            ]
            level, n_complete = level + 1, n_complete // self.fanout
        return runs[::-1]

    def _run(self, level: int, run_id: int) -> DataFrame:
        """Load a run, compacting it from the level below on first access."""
        commits = self._outputs.commits(f"level-{level}")
        if level and not commits.has(run_id):
            source_runs = [
                self._run(level - 1, run_id * self.fanout + i)
                for i in range(self.fanout)
            ]
            merged = reduce(DataFrame.union, source_runs).repartition(
                self.buckets, "hash"
            )
            commits.add(lambda path: self._write(merged, path), run_id)
        location = commits.paths()[run_id].replace("\\", "\\\\").replace("'", "\\'")
        with self._external_table() as name:
            self._spark.sql(
                f"CREATE TABLE {name} (hash binary, doc bigint) USING parquet "
                f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(name)

    def _write(self, run: DataFrame, path: str) -> None:
        with self._external_table() as name, shuffles_released(self._spark):
            run.write.bucketBy(self.buckets, "hash").sortBy("hash").saveAsTable(
                name, format="parquet", path=path
            )

    @contextmanager
    def _external_table(self) -> Iterator[str]:
        """Yield a temporary external table name and drop the table on exit, leaving its files in place.

        A table is required because Spark stores bucketing metadata only in the catalog.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def mark_repeated_lines(
    docs: DataFrame,
    *,
    batches: int = 4,
    min_length: int = MIN_KEY_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``clean_text``, which omits lines found in a document with a smaller id.

    Text is split on line feeds. Lines are compared by a 128-bit hash after trimming whitespace and
    lowercasing A-Z. Lines shorter than ``min_length`` code points after trimming are always kept, and
    the first document containing a line keeps all its occurrences. Documents are processed in
    ``batches`` ascending id ranges; the batch count doesn't affect the result.

    A null or empty text counts as one empty line and is left unchanged. Rows that share an id count
    as one document and are not deduplicated against each other.
    """
    ids = docs.select(id_nulls_last(id_col).alias("doc"))
    boundaries = sorted(
        set(
            ids.approxQuantile(
                "doc", [i / batches for i in range(1, batches + 1)], 0.001
            )
        )
    )[:-1]
    batch_id = sum(
        ((F.col("doc") > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    with ScratchDir(docs.sparkSession) as scratch:
        lines = scratch.store(
            _hash_lines(docs, min_length, id_col, text_col).withColumn(
                "batch", batch_id
            ),
            "batch",
        )
        hash_store = LineHashStore(docs.sparkSession, scratch.new_path())
        first_seen = [
            hash_store.add(i, lines.filter(F.col("batch") == i))
            for i in range(len(boundaries) + 1)
        ]
        return _keep_first_lines(
            docs, lines, reduce(DataFrame.union, first_seen), id_col, text_col
        )


def mark_repeated_lines_incremental(
    docs: DataFrame,
    hash_store: LineHashStore,
    batch_id: int,
    *,
    min_length: int = MIN_KEY_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Apply ``mark_repeated_lines`` to one incremental batch. Earlier batches take precedence regardless of doc id."""
    with ScratchDir(docs.sparkSession) as scratch:
        lines = scratch.store(_hash_lines(docs, min_length, id_col, text_col))
        return _keep_first_lines(
            docs, lines, hash_store.add(batch_id, lines), id_col, text_col
        )


def drop_repeated_lines(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Replace each text with its ``mark_repeated_lines`` output and drop documents that become blank."""
    rows = pack_rows(docs, F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    marked = mark_repeated_lines(rows, **options)
    marked = marked.filter(
        (F.col("n_dropped") == 0) | (F.btrim("clean_text", F.lit(_WHITESPACE)) != "")
    )
    return unpack_rows(
        marked.withColumn("row", F.col("row").withField(text_col, F.col("clean_text"))),
        docs,
    )


def _hash_lines(
    docs: DataFrame, min_length: int, id_col: str, text_col: str
) -> DataFrame:
    keyed = docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text"))
    lines = keyed.select(
        *ROW_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(_WHITESPACE))).filter(
        F.length("line") >= min_length
    )
    return lines.select(
        *ROW_KEY, "line_no", F.unhex(F.md5(_lower_ascii(F.col("line")))).alias("hash")
    )


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but is only safe for pure ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _keep_first_lines(
    docs: DataFrame, lines: DataFrame, first_seen: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    # Include the document in the join key to avoid skew from very common lines.
    duplicates = lines.join(first_seen, ["hash", "doc"], "left_anti")
    dropped_lines = stored(
        duplicates.groupBy(*ROW_KEY).agg(F.collect_set("line_no").alias("dropped"))
    )
    text = F.col("row")[text_col]
    rows = pack_rows(docs, *row_key(id_col, text_col)).join(
        dropped_lines, ROW_KEY, "left"
    )
    rows = rows.withColumn("lines", F.split(F.coalesce(text, F.lit("")), "\n"))
    keep_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    deduped_text = F.array_join(
        F.transform(keep_indices, lambda line_no: F.get("lines", line_no)), "\n"
    )
    new_columns = {
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
        "clean_text": F.when(F.col("dropped").isNull(), text).otherwise(deduped_text),
    }
    return unpack_rows(rows, docs, new_columns)
