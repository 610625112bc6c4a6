"""Deduplication, per-key aggregation and unions."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order`` and adding per-key ``aggregates``.

    Uses an aggregation instead of a window: each task shuffles at most one row per key, so hot keys
    do not cause skew.
    """
    return _keep_one_per_key(F.max_by, df, keys, order, aggregates)


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate like ``keep_last``, but keep the first row by ``order``."""
    return _keep_one_per_key(F.min_by, df, keys, order, aggregates)


def ordered_lists(
    df: DataFrame, key: str, value: str, order: str, name: str
) -> DataFrame:
    """Collect each key's values into an array sorted by ``order``, keeping nulls and duplicates."""
    entries = F.sort_array(F.collect_list(F.struct(order, value)))
    return df.groupBy(key).agg(entries[value].alias(name))


def union_with_source(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Union tables by column name, keeping duplicates, and prepend a column identifying each row's source."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(source).alias(name), "*") for source, df in tables.items()),
    )


def _keep_one_per_key(
    agg_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    values = F.struct(*(column for column in df.columns if column not in keys))
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_fn(values, F.struct(*order)).alias("_kept"), *agg_exprs
    )
    return deduplicated_df.select(*keys, "_kept.*", *aggregates)
