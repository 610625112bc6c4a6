"""Reproducible dataset splits based on a seed and a unique integer key, independent of row order and labels."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.hashing import seeded_bucket, seeded_hash, seeded_uniform
from reelwright.operators.positions import number_rows_globally

_RADIX_BITS = 12


def shuffle_and_split(
    df: DataFrame, key: str, train_fraction: float, seed: int
) -> DataFrame:
    """Add the shuffled row index ``pos``, and ``is_holdout`` for all rows after the first ``train_fraction``."""
    shuffled_df, n_rows = number_rows_globally(df, [seeded_hash(key, seed)], "pos")
    return shuffled_df.withColumn(
        "is_holdout", F.col("pos") >= _train_size(n_rows, train_fraction)
    )


def exact_holdout_condition(
    df: DataFrame, key: str, train_fraction: float, seed: int
) -> Column:
    """Return a predicate on the key alone that matches ``is_holdout`` from ``shuffle_and_split``.

    Uses radix selection to avoid sorting or shuffling the rows. Histograms of 4,096 bins narrow the hash
    range by 12 bits per pass, until the split threshold falls on a bin boundary.
    """
    key_hash = seeded_hash(key, seed)
    low = -(2**63)
    width_bits = 64
    remaining_rank = None
    while width_bits and remaining_rank != 0:
        shift = max(width_bits - _RADIX_BITS, 0)
        candidates_df = df.filter(key_hash.between(low, low + 2**width_bits - 1))
        bins = sorted(
            candidates_df.groupBy(F.shiftright(key_hash, shift)).count().collect()
        )
        if remaining_rank is None:
            remaining_rank = _train_size(
                sum(count for _, count in bins), train_fraction
            )
        for prefix, count in bins:
            if remaining_rank < count:
                low, width_bits = prefix << shift, shift
                break
            remaining_rank -= count
        else:
            return F.lit(False)
    return key_hash >= low


def random_holdout_condition(key: str, fraction: float, seed: int) -> Column:
    """Return a predicate matching about ``fraction`` of the rows. Adding or removing rows never reassigns others."""
    return seeded_uniform(key, seed) < fraction


def assign_group_fold(group_col: str, key: str, n_folds: int, seed: int) -> Column:
    """Assign all rows of a group to the same fold. Rows with a null group are assigned by their key."""
    return F.when(F.isnull(group_col), seeded_bucket(key, seed, n_folds)).otherwise(
        seeded_bucket(group_col, seed, n_folds)
    )


def _train_size(n_rows: int, train_fraction: float) -> int:
    return math.floor(n_rows * Fraction(str(train_fraction)))
