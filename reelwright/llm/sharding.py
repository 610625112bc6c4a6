"""Split a corpus into contiguous shards of nearly equal byte size, using only DataFrame operations.

Rows are range-partitioned and sorted. Per-partition totals convert the running sums within each partition
into global prefix sums, which are then split at evenly spaced byte offsets.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from reelwright.functions.basics import array_literal
from reelwright.llm.columns import pack_rows, unpack_rows
from reelwright.storage import ScratchDir, stored


def text_size(text_col: str) -> Column:
    """Return the text's size in UTF-8 bytes (zero if null), plus one for its separator."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1


def text_group(text_col: str) -> Column:
    """Hash the text into a grouping key. Sorting by it also puts the corpus in pseudorandom order."""
    return F.xxhash64(F.coalesce(text_col, F.lit("")))


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    size: Column,
    group: Column,
    order: Column,
    group_share: float = 0.02,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a consecutive zero-based index within the shard.

    Shards are contiguous ranges of the rows sorted by ``group`` and ``order``, nulls last. A row is
    assigned by the midpoint of its ``size`` bytes. A group stays in one shard unless it is larger than
    both the largest row and ``group_share`` of a shard, in which case it can be split at any boundary.
    No shard therefore deviates from the target size by more than the greater of those two amounts.

    Tied rows get consecutive slots in arbitrary order. Null sizes and sizes below 1 are treated as
    1. Shards can be empty if there are too few rows or a single row is larger than a shard.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    size = F.greatest(size.cast("long"), F.lit(1))
    # Once materialised, the row id is a stable key. It also spreads identical rows across sort partitions.
    keys = [
        group.alias("group"),
        order.alias("order"),
        F.monotonically_increasing_id().alias("row_no"),
    ]
    keyed_df = stored(pack_rows(df, size.alias("size"), *keys))
    with ScratchDir(df.sparkSession) as scratch:
        offsets_df, totals = _compute_prefix_sums(keyed_df.drop("row"), scratch)
        n_bytes = max(1, sum(total.n_bytes for total in totals))
        split_threshold = max(
            [
                int(group_share * n_bytes / n_shards),
                *(total.largest for total in totals),
            ]
        )
        assignments_df = stored(
            _split_into_shards(offsets_df, n_shards, n_bytes, split_threshold)
        )
    shard_starts_df = assignments_df.groupBy("shard").agg(
        F.min("place").alias("first_place")
    )
    slots_df = assignments_df.join(F.broadcast(shard_starts_df), "shard")
    shard_cols = {
        "shard": F.col("shard"),
        "slot": F.col("place") - F.col("first_place"),
    }
    return unpack_rows(keyed_df.join(slots_df, "row_no"), df, shard_cols)


def shard_documents(
    docs: DataFrame, n_shards: int, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Apply ``assign_shards`` by text size, keeping duplicate texts adjacent and ordered by id."""
    return assign_shards(
        docs,
        n_shards,
        size=text_size(text_col),
        group=text_group(text_col),
        order=F.col(id_col),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _compute_prefix_sums(
    df: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, list[Row]]:
    """Return the rows with their global byte offset (``start``) and index (``place``), plus per-partition totals."""
    sorted_df = df.orderBy(
        F.asc_nulls_last("group"), F.asc_nulls_last("order"), "row_no"
    ).drop("order")
    position_cols = {
        "part": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    sorted_df = scratch.store(sorted_df.withColumns(position_cols))
    aggregates = [
        F.sum("size").alias("n_bytes"),
        F.count("*").alias("n_rows"),
        F.max("size").alias("largest"),
    ]
    totals = {
        total.part: total
        for total in sorted_df.groupBy("part").agg(*aggregates).collect()
    }

    def get_partition_offset(metric: str) -> Column:
        values = (
            totals[part][metric] if part in totals else 0
            for part in range(max(totals, default=0))
        )
        return F.get(
            array_literal(list(accumulate(values, initial=0)), "bigint"), "part"
        )

    window = (
        Window.partitionBy("part")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums = {
        "start": get_partition_offset("n_bytes")
        + F.sum("size").over(window)
        - F.col("size"),
        "place": get_partition_offset("n_rows") + F.count("*").over(window) - 1,
    }
    return scratch.store(sorted_df.withColumns(prefix_sums).drop(*position_cols)), list(
        totals.values()
    )


def _split_into_shards(
    offsets_df: DataFrame, n_shards: int, n_bytes: int, split_threshold: int
) -> DataFrame:
    shard_id = F.expr(
        f"cast(cast(2 * start + size AS decimal(20)) * {n_shards} DIV {2 * n_bytes} AS int)"
    )
    df = offsets_df.withColumn("shard", shard_id)
    groups_df = df.groupBy(F.col("group").alias("cut_group")).agg(
        F.min("start").alias("start"),
        F.sum("size").alias("size"),
        (F.min("shard") < F.max("shard")).alias("is_cut"),
    )
    # Safe to broadcast: each boundary splits at most one group, so there are fewer of these than shards.
    moved_df = groups_df.filter(
        F.col("is_cut") & (F.col("size") <= split_threshold)
    ).select("cut_group", shard_id.alias("to"))
    df = df.join(
        F.broadcast(moved_df), F.col("group").eqNullSafe(F.col("cut_group")), "left"
    )
    return df.select("row_no", "place", F.coalesce("to", "shard").alias("shard"))
