"""Text classification with bag-of-words logistic regression.

A model has any number of independent heads. Bootstrap replicas and cross-validation folds are heads
with different sample weights, so they are all trained, and later scored, in the same passes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.hashing import seeded_uniform
from reelwright.functions.text import words
from reelwright.models.bags import BagOfWordsModel, TrainingSchedule
from reelwright.storage import StoragePath


@dataclass(frozen=True)
class HashingTokenizer:
    """Case-insensitive tokenizer that maps a text's words, or its first ``max_words``, to distinct hash buckets."""

    max_words: int | None = None
    n_buckets: int = 2**18

    def tokens(self, text: Column) -> Column:
        buckets = F.transform(
            words(text, self.max_words),
            lambda word: F.pmod(F.hash(word), F.lit(self.n_buckets)),
        )
        return F.array_distinct(buckets)


class LogisticHeads(BagOfWordsModel):
    """Logistic regression heads, one per column of the weight matrix, with the intercepts in the last row."""

    @classmethod
    def untrained(cls, tokenizer: HashingTokenizer, n_heads: int = 1) -> LogisticHeads:
        return cls(np.zeros((tokenizer.n_buckets + 1, n_heads)))

    @classmethod
    def combined(cls, models: Iterable[LogisticHeads]) -> LogisticHeads:
        """Concatenate the heads of ``models`` into one model for single-pass scoring."""
        return cls(np.hstack([model.weights for model in models]))

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return pooled + self.weights[-1]

    def gradients(
        self, pooled: np.ndarray, errors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return errors, errors.sum(axis=0, keepdims=True)


@dataclass(frozen=True)
class TextModel:
    """Trained heads and the tokenizer they were trained with."""

    hashing: HashingTokenizer
    heads: LogisticHeads

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the positive-class probability for raw text, averaged over the heads."""
        return mean_of_heads(self.heads.score(spark, self.hashing.tokens(text)))

    def save(self, spark: SparkSession, path: str) -> None:
        model_dir = StoragePath(spark, path)
        self.heads.save(model_dir)
        (model_dir / "hashing.json").write_json(vars(self.hashing))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextModel:
        model_dir = StoragePath(spark, path)
        return cls(
            HashingTokenizer(**(model_dir / "hashing.json").read_json()),
            LogisticHeads.load(model_dir),
        )


def fit_heads(
    examples: DataFrame, tokenizer: HashingTokenizer, weight_cols: Sequence[Column] = ()
) -> LogisticHeads:
    """Train one head per sample weight column on ``tokens`` and ``label``, or one unweighted head if none is given."""
    return LogisticHeads.untrained(tokenizer, len(weight_cols) or 1).fit(
        examples, TrainingSchedule(), weight_cols
    )


def bootstrap_weights(key: str, n_replicas: int, seed: int = 0) -> list[Column]:
    """Return random sample weights with mean 1 for each replica (Rubin's Bayesian bootstrap). No row is excluded."""
    return [
        -F.log(seeded_uniform(F.struct(key, F.lit(replica)), seed))
        for replica in range(n_replicas)
    ]


def mean_of_heads(probabilities: Column) -> Column:
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc + p) / F.size(
        probabilities
    )
