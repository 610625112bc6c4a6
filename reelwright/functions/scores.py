"""Logits, probabilities, losses and predictions for binary classifiers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.numbers import is_finite

_NEGLIGIBLE_PROBABILITY = 1e-300
_LOSS_FLOOR = 1e-15


def logit_margin(logits: Column) -> Column:
    """Return the positive-class logit minus the negative one, or null unless there are exactly two finite logits."""
    margin = F.get(logits, 1).cast("double") - F.get(logits, 0).cast("double")
    return F.when((F.size(logits) == 2) & is_finite(margin), margin)


def margin_probability(margin: Column) -> Column:
    """Return the positive-class probability: the sigmoid of the margin, equal to the softmax of the two logits."""
    p = 1.0 / (1.0 + F.exp(-margin))
    return F.when(p < _NEGLIGIBLE_PROBABILITY, 0.0).otherwise(p)


def margin_log_loss(margin: Column, label: Column) -> Column:
    """Compute cross-entropy directly from the margin. The result stays finite without clipping."""
    wrong_class_margin = F.when(label, -margin).otherwise(margin)
    return F.greatest(wrong_class_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def log_loss(p: Column, label: Column) -> Column:
    """Compute cross-entropy from the positive-class probability, flooring the actual class's probability at 1e-15."""
    return -F.log(F.greatest(F.when(label, p).otherwise(1.0 - p), F.lit(_LOSS_FLOOR)))


def weighted_sum(scores: Iterable[Column], weights: Iterable[float]) -> Column:
    """Sum the weighted scores from left to right. Return null if any score is null."""
    return reduce(
        operator.add,
        (score * weight for score, weight in zip(scores, weights, strict=True)),
    )


def predict_label(p: Column) -> Column:
    """Return true if the probability is strictly greater than 0.5."""
    return p > 0.5


def format_label(flag: Column) -> Column:
    """Format a boolean as ``True`` or ``False`` for label files. Nulls are preserved."""
    return F.when(flag, "True").when(~flag, "False")
