"""Weighted ensembles over a long-format table of scores with columns ``model_name`` and ``p``."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.scores import weighted_sum


def pivot_member_scores(
    scores_df: DataFrame, keys: Sequence[str], model_names: Iterable[str]
) -> DataFrame:
    """Pivot to one row per key, with a ``member_scores`` array holding each model's score, or null if missing.

    Models not in ``model_names`` are ignored. Supports streaming DataFrames.
    """
    model_names = list(model_names)
    members_df = scores_df.filter(
        F.col("model_name").isin(model_names) & F.isnotnull("p")
    )
    score_cols = [
        F.max(F.when(F.col("model_name") == model, F.col("p"))) for model in model_names
    ]
    return members_df.groupBy(*keys).agg(F.array(*score_cols).alias("member_scores"))


def member_scores(model_names: Iterable[str]) -> dict[str, Column]:
    """Map each model name to its element of the ``member_scores`` array."""
    return {
        model: F.get("member_scores", index) for index, model in enumerate(model_names)
    }


def count_scores() -> Column:
    """Count the non-null scores in ``member_scores``."""
    return F.coalesce(F.array_size(F.array_compact("member_scores")), F.lit(0))


def blend(
    weights: Mapping[str, float], score_cols: Mapping[str, Column] | None = None
) -> Column:
    """Return the weighted sum of ``score_cols`` (default: ``member_scores``), or null if any score is missing."""
    score_cols = score_cols or member_scores(weights)
    return weighted_sum((score_cols[model] for model in weights), weights.values())
