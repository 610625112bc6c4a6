"""Data profiling and summary statistics. Each function scans its table once, with map-side aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.basics import array_literal, explode_structs, record
from reelwright.storage import checkpoint

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Return one row comparing the row count with the distinct key count. Null counts as one key."""
    rows_per_key = df.groupBy(key).agg(F.count("*").alias("size"))
    counts = rows_per_key.agg(
        F.sum("size").alias("n_rows"),
        F.count("*").alias("n_distinct"),
        F.sum(F.when(F.isnull(key), F.col("size"))).alias("n_null"),
        F.max("size").alias("max_rows_per_id"),
    )
    return counts.fillna(0).withColumn(
        "is_unique", F.col("n_rows") == F.col("n_distinct")
    )


def approx_key_counts(df: DataFrame, key: str) -> DataFrame:
    """Return one row estimating the distinct non-null keys. Each task shuffles only a fixed-size sketch."""
    # Hash the key first, because the sketch would skip empty strings.
    sketch = F.hll_sketch_agg(F.when(F.isnotnull(key), F.xxhash64(key)), _SKETCH_BITS)
    return df.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull(key)).alias("n_null"),
        F.hll_sketch_estimate(sketch).alias("approx_distinct"),
    )


def missing_value_profile(
    df: DataFrame, group_col: str, columns: Sequence[str], sentinel: str
) -> DataFrame:
    """Return the data type, non-null count and placeholder count (``sentinel`` or NaN) per group and column."""
    dtypes = dict(df.dtypes)

    def build_metrics(column: str) -> Column:
        is_sentinel = {
            "string": F.col(column) == sentinel,
            "double": F.isnan(column),
        }.get(dtypes[column], F.lit(False))
        return record(
            column_name=column,
            data_type=dtypes[column],
            n_rows=F.count("*"),
            n_not_null=F.count(column),
            n_marked=F.count_if(is_sentinel),
        )

    return df.groupBy(group_col).agg(explode_structs(map(build_metrics, columns)))


def column_statistics(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return count, mean, min, max and sample standard deviation per group and integer column, ignoring nulls."""

    def build_metrics(column: str) -> Column:
        return record(
            column_name=column,
            n_values=F.count(column),
            mean_value=F.avg(column),
            mean_truncated=F.avg(column).cast("int"),
            min_value=F.min(column),
            max_value=F.max(column),
            sample_sd=F.stddev_samp(column),
        )

    return df.groupBy(group_col).agg(explode_structs(map(build_metrics, columns)))


def approx_quantiles(
    df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    percentiles: Sequence[int],
    relative_error: float = 0.0005,
) -> DataFrame:
    """Return approximate percentiles per group and integer column.

    The rank error is at most ``relative_error`` times the number of values.
    """
    probabilities = array_literal(
        (percentile / 100 for percentile in percentiles), "double"
    )

    def build_metrics(column: str) -> Column:
        values = F.percentile_approx(
            F.col(column).cast("bigint"), probabilities, int(1 / relative_error)
        )
        return record(measure_name=column, n_values=F.count(column), values=values)

    metrics_df = df.groupBy(group_col).agg(explode_structs(map(build_metrics, columns)))
    quantiles = F.explode(
        F.map_from_arrays(array_literal(percentiles, "int"), "values")
    ).alias("pct", "approx_value")
    return metrics_df.select("*", quantiles).select(
        group_col, "measure_name", "pct", "n_values", "approx_value"
    )


def histogram(df: DataFrame, column: str, n_bins: int) -> DataFrame:
    """Count an integer column's values in equal-width bins from its min to its max, including empty bins.

    The maximum falls in the last bin. A constant column yields one bin, and an empty or all-null one yields no rows.
    """
    frequencies = checkpoint(df.filter(F.isnotnull(column)).groupBy(column).count())
    low, high = frequencies.agg(F.min(column), F.max(column)).first()
    if low is None:
        low, high, n_bins = 0, 0, 0
    elif low == high:
        n_bins = 1
    bin_no = F.expr(
        f"least({n_bins} * (bigint(`{column}`) - {low}) div {max(high - low, 1)}, {n_bins - 1})"
    )
    zeros = df.sparkSession.range(n_bins, numPartitions=1).select(
        F.col("id").alias("bin_no"), F.lit(0).alias("count")
    )
    counts = (
        zeros.union(frequencies.select(bin_no, "count"))
        .groupBy("bin_no")
        .agg(F.sum("count").alias("n_values"))
    )
    return counts.select(
        F.col("bin_no").cast("int"),
        (low + F.col("bin_no") * (high - low) / max(n_bins, 1)).alias("lower_edge"),
        "n_values",
        F.lit(low).alias("low"),
        F.lit(high).alias("high"),
    )
