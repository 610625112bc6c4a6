"""Many-to-one lookup joins that handle data skew from hot keys."""

import math
from collections.abc import Mapping, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.basics import map_literal
from reelwright.functions.hashing import seeded_bucket
from reelwright.storage import checkpoint

# Below this estimated size, one task can easily process the whole table, so skew handling is skipped.
SMALL_TABLE_BYTES = 2 << 20

# Broadcast threshold for a summary table, measured as serialized JSON.
BROADCAST_BYTES = 16 << 20

# Sample fraction for hot key detection, and the minimum number of sampled rows for a key to count as hot.
SAMPLED_SHARE = 0.01
MIN_SAMPLED_ROWS = 20

# A key is hot if it would fill more than 1 / _HOT_KEYS_PER_PARTITION of a shuffle partition.
_HOT_KEYS_PER_PARTITION = 4
_SALTS_PER_PARTITION = 8

# Cache recent sampling results per session to avoid resampling for every join in a job.
_REMEMBERED_SAMPLES = 16
_sample_cache: WeakKeyDictionary[SparkSession, dict] = WeakKeyDictionary()


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Column | str = "row_id",
    keys_like: DataFrame | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with at most one row per join key. Null keys never match.

    Adaptive query execution cannot split a skewed join whose other side is the direct output of an
    aggregation, such as a deduplicated lookup. Instead, the rows of each hot key (including null)
    are salted by ``spread_by``, and the matching lookup row is replicated once per salt.

    Hot keys are detected from a sample of ``df``. Pass ``keys_like`` to sample a table that has the same
    keys and is cheaper to compute. Sampling affects only partition balance, never the result.
    """
    df_types = dict(df.dtypes)
    lookup_types = dict(lookup.dtypes)
    if any(df_types[key] != lookup_types[key] for key in on):
        raise TypeError(
            f"The keys {list(on)} must have the same types on both sides, or their hashes would differ"
        )
    salts = compute_hot_key_salts(df if keys_like is None else keys_like, on)
    if not salts:
        return df.join(lookup, list(on), how)
    # The threshold allows only a few hot keys per shuffle partition, so this table can be broadcast.
    one_row = df.sparkSession.range(1, numPartitions=1)
    salt_table = F.broadcast(
        one_row.select(
            F.explode(map_literal(salts, "bigint", "int")).alias("_hash", "_n_salts")
        )
    )
    df, lookup = (
        side.join(salt_table, F.xxhash64(*on) == F.col("_hash"), "left")
        for side in (df, lookup)
    )
    n_salts = F.coalesce("_n_salts", F.lit(1))
    salted_df = df.withColumn("_salt", seeded_bucket(spread_by, 0, n_salts)).drop(
        *salt_table.columns
    )
    replicated_df = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    ).drop(*salt_table.columns)
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Column | str = "row_id",
) -> DataFrame:
    """Left-join per-group aggregates back to ``df``, avoiding a shuffle of ``df`` where possible.

    Spark overestimates the size of aggregates, so the summary is materialized and measured first.
    A small summary is broadcast; a large one uses a salted join.
    """
    if is_small(df):
        return df.join(summary_df, list(on), "left")
    summary_df = checkpoint(summary_df)
    size_bytes = (
        summary_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= BROADCAST_BYTES:
        return df.join(F.broadcast(summary_df), list(on), "left")
    return join_lookup(df, summary_df, on, spread_by=spread_by)


def compute_hot_key_salts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the salt count by key hash for keys that would fill over a quarter of a shuffle partition.

    Salt counts are proportional to key frequency, which limits the replicated lookup rows to a small
    multiple of the partition count.
    """
    if is_small(df):
        return {}
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_df = df.sample(fraction=SAMPLED_SHARE, seed=1).select(
        F.xxhash64(*keys).alias("key_hash")
    )
    session_cache = _sample_cache.get(df.sparkSession, {})
    cache_key = (sample_df.semanticHash(), n_partitions)
    if cache_key in session_cache:
        return session_cache[cache_key]
    # Upper bound on the number of keys that can exceed the threshold.
    max_hot_keys = _HOT_KEYS_PER_PARTITION * n_partitions
    frequent_keys_df = (
        sample_df.rollup("key_hash").count().filter(F.col("count") >= MIN_SAMPLED_ROWS)
    )
    counts = dict(frequent_keys_df.orderBy(F.desc("count")).take(max_hot_keys + 1))
    total = counts.pop(None, 0)
    salts = {
        key_hash: math.ceil(_SALTS_PER_PARTITION * n_partitions * count / total)
        for key_hash, count in counts.items()
        if max_hot_keys * count > total
    }
    cache_entries = [
        *_sample_cache.get(df.sparkSession, {}).items(),
        (cache_key, salts),
    ]
    _sample_cache[df.sparkSession] = dict(cache_entries[-_REMEMBERED_SAMPLES:])
    return salts


def split_off_hot_keys(
    df: DataFrame, keys: Sequence[str], salts: Mapping[int, int]
) -> list[DataFrame]:
    """Split into regular and hot-key rows using ``salts`` from ``compute_hot_key_salts``. Return ``[df]`` if none."""
    if not salts:
        return [df]
    is_hot = F.xxhash64(*keys).isin(list(salts))
    return [df.filter(~is_hot), df.filter(is_hot)]


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate that the optimizer uses to choose broadcast joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    return estimated_bytes(df) < SMALL_TABLE_BYTES
