"""Deterministic, bounded-size sampling for model fitting. Results are never computed from a sample."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwright.functions.basics import map_literal

# Rows are downsampled to this multiple of the requested sample size before they are shuffled.
_OVERSAMPLING = 2
_HASH_BUCKETS = 1 << 40


def bounded_sample(df: DataFrame, limit: int, per: str | None = None) -> DataFrame:
    """Sample up to ``limit`` distinct rows, overall or for each non-null value of the low-cardinality column ``per``.

    Rows are selected by a hash of their values, so row order, duplicates and partitioning don't affect the sample.
    """
    stratum = F.col(per).cast("string") if per else F.lit("all")
    strata_df = df.select(stratum.alias("stratum"), F.struct("*").alias("row")).filter(
        F.isnotnull("stratum")
    )
    strata_df = strata_df.withColumn(
        "draw", F.pmod(F.xxhash64("row"), F.lit(_HASH_BUCKETS))
    )
    sizes = (
        strata_df.groupBy("stratum").agg(F.approx_count_distinct("draw", 0.1)).collect()
    )
    thresholds = {
        value: min(_HASH_BUCKETS, _HASH_BUCKETS * _OVERSAMPLING * limit // size)
        for value, size in sizes
    }
    sampled_df = strata_df.filter(
        F.col("draw") < map_literal(thresholds, "string", "bigint")[F.col("stratum")]
    )
    rank = F.row_number().over(Window.partitionBy("stratum").orderBy("draw", "row"))
    return (
        sampled_df.distinct()
        .withColumn("place", rank)
        .filter(F.col("place") <= limit)
        .select("row.*")
    )
