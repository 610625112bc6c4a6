"""Bag-of-words classifiers with distributed, epoch-based training.

In each epoch, every task starts from the broadcast weights and runs mini-batch AdaGrad over its own
partition. Spark then averages the weight updates (iterative parameter mixing; McDonald, Hall and
Mann, 2010). Training reads the examples once per epoch, whereas a batch solver needs dozens of passes,
and it can be paused and evaluated between epochs.

All weights are stored in one matrix with a row per token id, so the amount of data broadcast and
collected is independent of the dataset size.
"""

from __future__ import annotations

import io
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.models.passes import (
    TaskPass,
    as_lists,
    as_matrix,
    average_over_tasks,
    iter_slices,
)
from reelwright.storage import StoragePath

_SCORED_TEXTS_PER_STEP = 512


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters. The learning rate decays linearly across epochs.

    ``damping`` is AdaGrad's initial accumulator value. It keeps updates small for rare tokens,
    which the model would otherwise overfit.
    """

    epochs: int = 3
    batch_size: int = 64
    learning_rate: float = 0.5
    damping: float = 0.2


class BagOfWordsBatch:
    """A mini-batch of texts, each a list of distinct token ids, as a sparse matrix with L2-normalised rows."""

    def __init__(self, token_lists: pa.ListArray):
        self.tokens = token_lists.flatten().to_numpy()
        self.sizes = token_lists.value_lengths().fill_null(0).to_numpy()
        self.scales = 1 / np.sqrt(np.maximum(self.sizes, 1))

    def pool(self, weights: np.ndarray) -> np.ndarray:
        """Return the scaled sum of each text's token weight rows."""
        pooled = np.zeros((len(self.sizes), weights.shape[1]))
        non_empty = self.sizes > 0
        starts = (np.cumsum(self.sizes) - self.sizes)[non_empty]
        pooled[non_empty] = np.add.reduceat(weights[self.tokens], starts)
        return pooled * self.scales[:, None]

    def spread(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply the transpose of ``pool``: return each distinct token and the scaled sum of its texts' rows."""
        tokens, token_indices = np.unique(self.tokens, return_inverse=True)
        text_indices = np.repeat(np.arange(len(self.sizes)), self.sizes)
        incidence = np.zeros((len(tokens), len(self.sizes)))
        incidence[token_indices, text_indices] = self.scales[text_indices]
        return tokens, incidence @ values


@dataclass(frozen=True, eq=False)
class BagOfWordsModel(ABC):
    """Base class for models whose weight matrix has one row per token id, followed by the dense layers' rows."""

    weights: np.ndarray

    @abstractmethod
    def logits(self, pooled: np.ndarray) -> np.ndarray:
        """Return logits with one row per text and one column per head."""

    @abstractmethod
    def gradients(
        self, pooled: np.ndarray, errors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate ``errors``, the loss gradient at the logits, to ``pooled`` and the dense layers' rows."""

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self.logits(pooled)))

    def score(self, spark: SparkSession, tokens: Column) -> Column:
        """Return an array of each head's positive-class probability. Null tokens are treated as an empty text."""
        broadcast_weights = spark.sparkContext.broadcast(self.weights)
        model_cls = type(self)

        @F.arrow_udf("array<double>")
        def head_probabilities(token_lists: pa.Array) -> pa.Array:
            model = model_cls(broadcast_weights.value)
            batches = iter_slices(token_lists, _SCORED_TEXTS_PER_STEP)
            return as_lists(
                np.vstack(
                    [
                        model.probabilities(BagOfWordsBatch(b).pool(model.weights))
                        for b in batches
                    ]
                )
            )

        return head_probabilities(tokens)

    def epochs(
        self,
        examples: DataFrame,
        schedule: TrainingSchedule,
        sample_weights: Sequence[Column] = (),
    ) -> Iterator[Self]:
        """Continue training from the current weights, yielding the model after each epoch.

        Examples have ``tokens`` and a boolean ``label``, and should come from ``partition_for_training``.
        A multi-head model needs one ``sample_weights`` column per head, giving each example's weight for it.
        """
        head_weights = F.array(*(sample_weights or [F.lit(1)])).cast("array<double>")
        examples = examples.select(
            "tokens", F.col("label").cast("double"), head_weights.alias("importance")
        )
        model_cls, weights = type(self), self.weights
        for epoch in range(schedule.epochs):
            train_fn = _make_adagrad_pass(
                model_cls,
                schedule.learning_rate * (1 - epoch / schedule.epochs),
                schedule.damping,
            )
            weights = weights + average_over_tasks(
                examples, weights, train_fn, schedule.batch_size
            )
            yield model_cls(weights)

    def fit(
        self,
        examples: DataFrame,
        schedule: TrainingSchedule,
        sample_weights: Sequence[Column] = (),
    ) -> Self:
        """Run all ``epochs`` and return the final model."""
        *_, model = self.epochs(examples, schedule, sample_weights)
        return model

    def save(self, folder: StoragePath) -> None:
        archive = io.BytesIO()
        np.savez_compressed(archive, weights=self.weights)
        (folder / "weights.npz").write_bytes(archive.getvalue())

    @classmethod
    def load(cls, folder: StoragePath) -> Self:
        return cls(
            np.load(io.BytesIO((folder / "weights.npz").read_bytes()))["weights"]
        )


def _make_adagrad_pass(
    model_cls: type[BagOfWordsModel], lr: float, damping: float
) -> TaskPass:
    def train_partition(
        initial_weights: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> np.ndarray:
        model = model_cls(initial_weights.copy())
        accumulator = np.full_like(initial_weights, damping)
        for batch in batches:
            bags = BagOfWordsBatch(batch["tokens"])
            pooled = bags.pool(model.weights)
            errors = model.probabilities(pooled) - batch["label"].to_numpy()[:, None]
            pooled_grad, dense_grad = model.gradients(
                pooled, errors * as_matrix(batch["importance"])
            )
            for rows, grad in (
                bags.spread(pooled_grad),
                (slice(-len(dense_grad), None), dense_grad),
            ):
                accumulator[rows] += grad**2
                model.weights[rows] -= lr * grad / np.sqrt(accumulator[rows])
        return model.weights - initial_weights

    return train_partition
