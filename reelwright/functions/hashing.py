"""Deterministic pseudo-random values derived from a seed and a key, stable across retries and repartitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(key: Column | str, seed: int) -> Column:
    """Return a pseudo-random 64-bit integer. Distinct ``bigint`` keys never collide."""
    return F.xxhash64(F.lit(seed), key)


def seeded_uniform(key: Column | str, seed: int) -> Column:
    """Return a pseudo-random double strictly between 0 and 1."""
    return (F.shiftrightunsigned(seeded_hash(key, seed), 12) + 0.5) / 2.0**52


def seeded_bucket(key: Column | str, seed: int, num_buckets: Column | int) -> Column:
    """Return a pseudo-random bucket index from 0 to ``num_buckets - 1``."""
    return F.pmod(seeded_hash(key, seed), F.lit(num_buckets)).cast("int")
