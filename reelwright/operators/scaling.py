"""Null imputation and standardisation for integer columns."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.operators.joins import join_summary
from reelwright.operators.stages import Stage

_FILL_RULES = {"mean": F.avg, "min": F.min}


class _FillAndScaleParams(Stage):
    fills = Param(
        Params._dummy(),
        "fills",
        "rule per integer column: 'mean' (truncated toward zero) or 'min'",
    )
    scaled = Param(
        Params._dummy(),
        "scaled",
        "name of the standardised copy, per filled column that gets one",
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(scaled={})


class FillAndScale(_FillAndScaleParams, Estimator):
    """Fits fill values and the post-imputation mean and sample standard deviation in one pass.

    ``FillAndScale(fills={"votes": "min"}, scaled={"votes": "votes_scaled"})``
    """

    def _fit(self, dataset: DataFrame) -> "FillAndScaleModel":
        fills = self.getOrDefault("fills")
        scaled = self.getOrDefault("scaled")
        stats = _compute_statistics(dataset, [], fills, scaled).first().asDict()
        return FillAndScaleModel(fills=fills, scaled=scaled, statistics=stats)


class FillAndScaleModel(_FillAndScaleParams, Model):
    """Imputes and standardises columns, using the fitted statistics as literals.

    Nulls remain if the training column had no non-null values. A zero-variance column scales to 0.
    """

    statistics = Param(
        Params._dummy(), "statistics", "fitted fill values, means and deviations"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        literals = {
            name: F.lit(value)
            for name, value in self.getOrDefault("statistics").items()
        }
        return _apply_fill_and_scale(
            dataset, literals, self.getOrDefault("fills"), self.getOrDefault("scaled")
        )


def fill_and_scale_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    fills: Mapping[str, str],
    scaled: Mapping[str, str],
) -> DataFrame:
    """Impute and standardise like ``FillAndScale``, using per-group statistics. ``key`` uniquely identifies a row."""
    stats_df = _compute_statistics(df, group_cols, fills, scaled)
    stats = {name: F.col(name) for name in stats_df.columns if name not in group_cols}
    return _apply_fill_and_scale(
        join_summary(df, stats_df, group_cols, spread_by=key), stats, fills, scaled
    ).drop(*stats)


def clip_and_log_scale(
    train_df: DataFrame, columns: Sequence[str], tail_fraction: float = 0.05
) -> dict[str, Column]:
    """Return expressions that clip each column to its ``train_df`` tail quantiles and apply a signed log transform.

    Counts that span many orders of magnitude, and invalid values such as the year 0, would otherwise
    dominate linear and Gaussian models.
    """
    quantiles = train_df.approxQuantile(
        list(columns), [tail_fraction, 1 - tail_fraction], tail_fraction / 50
    )
    rescaled = {}
    for column, bounds in zip(columns, quantiles):
        low, high = bounds or (0.0, 0.0)
        clipped = F.least(F.greatest(F.col(column), F.lit(low)), F.lit(high))
        rescaled[column] = F.signum(clipped) * F.log1p(F.abs(clipped))
    return rescaled


def _compute_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    fills: Mapping[str, str],
    scaled: Mapping[str, str],
) -> DataFrame:
    agg_exprs = []
    for column, strategy in fills.items():
        fill_value = _FILL_RULES[strategy](column).cast(df.schema[column].dataType)
        agg_exprs.append(fill_value.alias(f"{column}_fill"))
        if column in scaled:
            # Combine the statistics of two samples: the observed values and the imputed constants.
            n_rows, n_observed = F.count("*"), F.count(column)
            null_fraction = F.try_divide(n_rows - n_observed, n_rows)
            delta = fill_value - F.avg(column)
            sum_squares = n_observed * (
                _variance(df, column) + null_fraction * delta * delta
            )
            stddev = F.when(
                F.min(column) < F.max(column),
                F.sqrt(F.try_divide(sum_squares, n_rows - 1)),
            )
            agg_exprs.append(
                (F.avg(column) + null_fraction * delta).alias(f"{column}_mean")
            )
            agg_exprs.append(stddev.alias(f"{column}_sd"))
    return df.groupBy(*group_cols).agg(*agg_exprs)


def _variance(df: DataFrame, column: str) -> Column:
    """Return the population variance, using exact sums for integers so that row order has no effect.

    Even a last-bit rounding difference can move a value across a decision tree's split threshold.
    """
    if dict(df.dtypes)[column] != "int":
        return F.var_pop(column)
    value = F.col(column).cast("decimal(14)")
    n = F.count(column)
    total = F.sum(value)
    floored_mean = F.floor(F.try_divide(total, n))
    remainder = total - floored_mean * n
    sum_squares = F.sum(value * value) - floored_mean * (total + remainder)
    return (
        F.try_divide(sum_squares.cast("double"), n)
        - F.try_divide(remainder.cast("double"), n) ** 2
    )


def _apply_fill_and_scale(
    df: DataFrame,
    stats: Mapping[str, Column],
    fills: Mapping[str, str],
    scaled: Mapping[str, str],
) -> DataFrame:
    columns = {column: F.coalesce(column, stats[f"{column}_fill"]) for column in fills}
    for column, output_col in scaled.items():
        z_score = (columns[column] - stats[f"{column}_mean"]) / stats[f"{column}_sd"]
        columns[output_col] = F.when(
            columns[column].isNotNull(), F.coalesce(z_score, F.lit(0.0))
        )
    return df.withColumns(columns)
