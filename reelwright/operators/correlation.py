"""Pearson correlations with pairwise deletion of nulls. Constant columns yield null instead of an error."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.functions.basics import array_literal

_MOMENTS = (
    "mean_a",
    "mean_b",
    "squares_a",
    "squares_b",
    "products",
    "low_a",
    "low_b",
    "high_a",
    "high_b",
)


def flag_correlation(
    n_rows: Column, n_a: Column, n_b: Column, n_both: Column
) -> Column:
    """Compute the correlation (phi coefficient) of two binary variables from their marginal and joint counts of 1s."""
    n, a, b = (count.cast("double") for count in (n_rows, n_a, n_b))
    return F.try_divide(n * n_both - a * b, F.sqrt(a * (n - a) * b * (n - b)))


def correlation(a: Column, b: Column) -> Column:
    """Return an aggregate expression for the correlation of two non-null columns."""
    corr = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr)


def pairwise_correlations(df: DataFrame, variables: Mapping[str, Column]) -> DataFrame:
    """Return one row per ordered pair of variables: ``name_a``, ``name_b``, ``n_pairs`` and ``correlation``.

    Each partition is reduced to moment matrices with a few matrix products, so only one row per
    partition and pair is shuffled, regardless of input size.
    """
    values_df = df.select(
        *(
            value.cast("double").alias(f"v{index}")
            for index, value in enumerate(variables.values())
        )
    )
    n_vars = len(variables)

    def compute_partial_moments(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        sums = _PairSums(n_vars)
        for batch in batches:
            sums.add(batch.to_numpy(dtype=float))
        yield sums.moments()

    schema = ", ".join(
        ["a int, b int, n bigint", *(f"{name} double" for name in _MOMENTS)]
    )
    return _merge_moments(
        values_df.mapInPandas(compute_partial_moments, schema), list(variables)
    )


class _PairSums:
    """Accumulates pairwise statistics. Entry (a, b) covers the rows where both a and b are non-null."""

    def __init__(self, n_vars: int):
        self.origin = np.full(n_vars, np.nan)
        self.n, self.sums, self.squares, self.products = np.zeros((4, n_vars, n_vars))
        self.low = np.full((n_vars, n_vars), np.inf)
        self.high = np.full((n_vars, n_vars), -np.inf)

    def add(self, values: np.ndarray) -> None:
        not_null = ~np.isnan(values)
        # Centre each variable on an initial median to avoid catastrophic cancellation when its mean is large.
        for index in np.flatnonzero(np.isnan(self.origin) & not_null.any(axis=0)):
            self.origin[index] = np.median(values[not_null[:, index], index])
        mask = not_null.astype(float)
        centred = np.where(not_null, values - self.origin, 0.0)
        self.n += mask.T @ mask
        self.sums += centred.T @ mask
        self.squares += (centred**2).T @ mask
        self.products += centred.T @ centred
        for b in np.flatnonzero(not_null.any(axis=0)):
            rows = values if not_null[:, b].all() else values[not_null[:, b]]
            self.low[:, b] = np.fmin(self.low[:, b], np.fmin.reduce(rows))
            self.high[:, b] = np.fmax(self.high[:, b], np.fmax.reduce(rows))

    def moments(self) -> pd.DataFrame:
        offsets = self.sums / np.maximum(self.n, 1)
        means = self.origin[:, None] + offsets
        squares = self.squares - self.sums * offsets
        products = self.products - self.sums * offsets.T
        matrices = (
            means,
            means.T,
            squares,
            squares.T,
            products,
            self.low,
            self.low.T,
            self.high,
            self.high.T,
        )
        a, b = np.nonzero(np.triu(self.n))
        moment_cols = {name: matrix[a, b] for name, matrix in zip(_MOMENTS, matrices)}
        return pd.DataFrame(
            {"a": a, "b": b, "n": self.n[a, b].astype(np.int64), **moment_cols}
        )


def _merge_moments(partials: DataFrame, names: Sequence[str]) -> DataFrame:
    """Merge per-partition moments into a correlation for each pair with a <= b, then add the symmetric pairs."""
    n_vars = len(names)
    all_pairs_df = partials.sparkSession.range(
        n_vars * n_vars, numPartitions=1
    ).selectExpr(f"int(id div {n_vars}) AS a", f"int(id % {n_vars}) AS b", "0L AS n")
    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")

    def mean_delta(side: str) -> Column:
        mean = F.col(f"mean_{side}")
        return mean - F.try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )

    def sum_of_squares(side: str) -> Column:
        squares = F.sum(F.col(f"squares_{side}") + n * F.col(f"gap_{side}") ** 2)
        return F.when(F.min(f"low_{side}") < F.max(f"high_{side}"), squares)

    corr = F.try_divide(
        F.expr("sum(products + n * gap_a * gap_b)"),
        F.sqrt(sum_of_squares("a") * sum_of_squares("b")),
    )
    upper_df = (
        partials.unionByName(all_pairs_df.where("a <= b"), allowMissingColumns=True)
        .withColumns({"gap_a": mean_delta("a"), "gap_b": mean_delta("b")})
        .groupBy("a", "b")
        .agg(
            F.sum(n).alias("n_pairs"),
            F.when(F.abs(corr) > 1, F.signum(corr))
            .otherwise(corr)
            .alias("correlation"),
        )
    )
    full_df = upper_df.withColumn(
        "ends",
        F.explode(F.array_distinct(F.array(F.array("a", "b"), F.array("b", "a")))),
    )
    name_a, name_b = (
        F.get(array_literal(names), F.col("ends")[index]) for index in (0, 1)
    )
    return full_df.select(
        name_a.alias("name_a"), name_b.alias("name_b"), "n_pairs", "correlation"
    )
