"""Row numbers and running totals that avoid moving a large table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.functions.basics import array_literal
from reelwright.storage import checkpoint

# A window partition holds at most 2 ** BLOCK_BITS rows.
BLOCK_BITS = 16

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


def number_rows(df: DataFrame, keys: Sequence[str], order: str, name: str) -> DataFrame:
    """Add a 0-based row number per group. ``order`` must be an integer column that is unique within the group."""
    return add_prefix_sum(df, keys, order, F.lit(1), name)


def add_prefix_sum(
    df: DataFrame, keys: Sequence[str], order: str, weight: Column, name: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight`` within each group.

    ``order`` must be an integer column that is unique within the group, and keys must be non-null. Rows
    are bucketed into blocks by the high bits of ``order``, which bounds block size regardless of skew.
    Each result is the prefix sum within the block plus the total of all preceding blocks, which is
    computed recursively on the much smaller table of block totals.
    """
    min_order, max_order = df.agg(F.min(order), F.max(order)).first()
    span_bits = 0 if min_order is None else (max_order - min_order).bit_length()
    return _add_prefix_sum(df, list(keys), order, weight, name, span_bits)


def _add_prefix_sum(
    df: DataFrame,
    keys: list[str],
    order: str,
    weight: Column,
    name: str,
    span_bits: int,
) -> DataFrame:
    if span_bits <= BLOCK_BITS:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return df.withColumn(name, F.sum(weight).over(window) - weight)
    block = f"_block_{span_bits}"
    offset = f"_offset_{span_bits}"
    blocked_df = df.withColumn(block, F.shiftright(order, BLOCK_BITS))
    totals_df = blocked_df.groupBy(*keys, block).agg(F.sum(weight).alias("_size"))
    offsets_df = _add_prefix_sum(
        totals_df, keys, block, F.col("_size"), offset, span_bits - BLOCK_BITS
    ).drop("_size")
    local_sums_df = _add_prefix_sum(
        blocked_df, [*keys, block], order, weight, name, BLOCK_BITS
    )
    return local_sums_df.join(offsets_df, [*keys, block]).select(
        *df.columns, (F.col(offset) + F.col(name)).alias(name)
    )


def number_rows_globally(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> tuple[DataFrame, int]:
    """Add a global 0-based row number for any sort ``order``. Return the DataFrame and its row count.

    The sort is range-partitioned, and only one count per partition is collected. The sorted rows
    are checkpointed because recomputing the sort could sample different partition boundaries.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    row_number = F.get(array_literal(offsets, "bigint"), partition_id) + F.col(
        "_id"
    ).bitwiseAND(2**_ROW_BITS - 1)
    return sorted_df.withColumn(name, row_number).drop("_id"), offsets[-1]


def sort_into_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort by ``order``, which must be unique, and split into blocks of bounded size with an increasing ``block`` ID.

    Cumulative values can then be computed within each block and combined using per-block aggregates.
    Consume the result only once, as recomputing the sort could produce different block boundaries.
    """
    return df.orderBy(*order).withColumn(
        "block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)
    )


def first_rows(
    df: DataFrame, order: Sequence[Column | str], limit: int, name: str, start: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, numbered from ``start``. Each task keeps at most ``limit`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order)) + (start - 1)
    return df.orderBy(*order).limit(limit).withColumn(name, row_number)


def rows_between(
    df: DataFrame, order: str, start: int, stop: int, name: str
) -> DataFrame:
    """Return the rows whose 0-based rank by the unique integer column ``order`` is in ``[start, stop)``.

    Early pages use a top-N query. Deep pages use distributed row numbering, as top-N would overload a single task.
    """
    use_top_n = stop <= 2**BLOCK_BITS
    numbered_df = (
        first_rows(df, [order], stop, name, start=0)
        if use_top_n
        else number_rows(df, [], order, name)
    )
    return numbered_df.filter(F.col(name).between(start, stop - 1))
