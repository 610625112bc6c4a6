"""L2-regularized logistic regression, fitted to convergence so that the coefficients are interpretable."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.basics import array_literal, map_literal
from reelwright.functions.numbers import is_finite
from reelwright.functions.scores import margin_probability
from reelwright.models.passes import as_matrix, average_over_tasks

# Loss = mean log loss + RIDGE_PENALTY * sum of squared weights. The intercept is not regularized.
RIDGE_PENALTY = 0.005

# Newton's method converges quadratically, so only rounding error remains after a step this small.
_STEP_TOLERANCE = 1e-7
_LOSS_TOLERANCE = 1e-12
_MAX_PASSES = 100
_ROWS_PER_STEP = 4096


def fit_ridge_logistic(
    examples: DataFrame,
    features: Column,
    n_features: int,
    label_col: str,
    penalty: float = RIDGE_PENALTY,
) -> list[float] | None:
    """Fit on the ``features`` array and return the weights followed by the intercept, or None if a class is missing.

    Uses Newton's method, which is suitable for up to a few hundred features. It reaches full precision
    in about six passes, whereas MLlib's quasi-Newton solver takes dozens and then stalls.
    """
    examples = examples.select(
        features.cast("array<double>").alias("inputs"),
        F.col(label_col).cast("double").alias("label"),
    )
    if not examples.agg(F.min("label") < F.max("label")).first()[0]:
        return None
    n_params = n_features + 1
    ridge = np.append(np.full(n_features, 2 * penalty), 0.0)
    weights = np.zeros(n_params)
    step = np.zeros(n_params)
    best_loss = np.inf
    for _ in range(_MAX_PASSES):
        candidate = weights - step
        stats = average_over_tasks(
            examples,
            candidate,
            _loss_derivatives,
            _ROWS_PER_STEP,
            (n_params + 2, n_params),
        )
        hessian = stats[:n_params]
        gradient = stats[n_params]
        loss = stats[-1, 0] + ridge @ candidate**2 / 2
        if loss > best_loss + _LOSS_TOLERANCE:
            step /= 2
            continue
        weights, best_loss = candidate, loss
        step = np.linalg.solve(hessian + np.diag(ridge), gradient + ridge * weights)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return (weights - step).tolist()
    raise ArithmeticError(
        f"Logistic regression did not converge in {_MAX_PASSES} passes"
    )


def odds_ratios(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return each feature's odds ratio per sample standard deviation, and the odds at the means as ``intercept``.

    A constant or all-null feature has an odds ratio of 1. The result is empty if a class is missing.
    """
    moments = examples.agg(
        *(F.struct(F.avg(name), F.stddev_samp(name)) for name in feature_cols)
    ).first()
    standardised = [
        F.coalesce((F.col(name) - mean) / stddev, F.lit(0.0)) if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(feature_cols, moments)
    ]
    coefficients = fit_ridge_logistic(
        examples, F.array(*standardised), len(feature_cols), label_col
    )
    weights = dict(zip([*feature_cols, "intercept"], coefficients or []))
    terms = F.explode(map_literal(weights, "string", "double"))
    weights_df = examples.sparkSession.range(1, numPartitions=1).select(
        terms.alias("term", "weight")
    )
    return weights_df.select("term", F.exp("weight").alias("odds_ratio"))


def score_embeddings(
    df: DataFrame, embedding_col: str, label_col: str, size: int
) -> DataFrame:
    """Fit a classification head on precomputed embeddings and add the probability ``p``, including to unlabeled rows.

    An embedding is valid if it has ``size`` finite elements. ``p`` is null for invalid embeddings,
    and for every row if a class is missing.
    """
    vector = F.col(embedding_col)
    is_valid = (F.size(vector) == size) & F.forall(vector, is_finite)
    coefficients = fit_ridge_logistic(
        df.filter(is_valid & F.isnotnull(label_col)), vector, size, label_col
    )
    if coefficients is None:
        return df.withColumn("p", F.lit(None).cast("double"))
    *weights, intercept = coefficients
    terms = F.zip_with(
        vector, array_literal(weights, "double"), lambda x, weight: x * weight
    )
    margin = F.aggregate(terms, F.lit(intercept), lambda acc, term: acc + term)
    return df.withColumn("p", F.when(is_valid, margin_probability(margin)))


def _loss_derivatives(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Return the Hessian of a partition's mean log loss, followed by a gradient row and a loss row."""
    totals = np.zeros((len(weights) + 2, len(weights)))
    n_rows = 0
    for batch in batches:
        label = batch["label"].to_numpy()
        x = np.column_stack([as_matrix(batch["inputs"]), np.ones(len(label))])
        margin = x @ weights
        p = np.exp(-np.logaddexp(0, -margin))
        totals[:-2] += (x.T * (p * (1 - p))) @ x
        totals[-2] += (p - label) @ x
        totals[-1] += np.sum(np.logaddexp(0, margin) - label * margin)
        n_rows += len(label)
    return totals / max(n_rows, 1)
