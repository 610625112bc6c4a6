"""Helpers for partitioning training data and running distributed passes of iterative algorithms."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelwright.functions.hashing import seeded_hash
from reelwright.storage import checkpoint

# Called with the broadcast weights and one partition's batches of examples.
TaskPass = Callable[[np.ndarray, Iterator[pa.RecordBatch]], np.ndarray]

# Session config key and default for the number of examples per training task. For large tables, raise
# it to a few hundred thousand, because every task sends back its partial weights on every pass.
ROWS_PER_TASK_SETTING = "spark.reelwright.training.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 4000

# Solver passes are cheap per row, so their tasks are much larger. Up to 12 smaller ones are allowed for parallelism.
ROWS_PER_SOLVER_TASK = 200_000
FEW_SOLVER_TASKS = 12

_ORDER_SEED = 1


def partition_for_training(df: DataFrame, key: str, n_examples: int) -> DataFrame:
    """Shuffle and checkpoint the rows in a deterministic order that depends only on ``key`` and ``n_examples``.

    Training samples and iterates over each partition in order. A fixed layout makes the model
    reproducible regardless of input file layout, cluster configuration or executor loss.
    The partition count scales with the row count according to ``ROWS_PER_TASK_SETTING``.
    """
    rows_per_task = int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return _shuffle_deterministically(
        df, key, max(1, math.ceil(n_examples / rows_per_task))
    )


def partition_for_solver(df: DataFrame, key: str, n_examples: int) -> DataFrame:
    """Reduce ``df`` to a few large partitions for a solver that runs hundreds of cheap passes.

    Every task reports to the driver on every pass, so driver load scales with passes times partitions.
    ``df`` is unchanged if it has few enough partitions. Without a ``key`` column, row order is not guaranteed.
    """
    n_partitions = max(FEW_SOLVER_TASKS, math.ceil(n_examples / ROWS_PER_SOLVER_TASK))
    if df.rdd.getNumPartitions() <= n_partitions:
        return df
    return (
        _shuffle_deterministically(df, key, n_partitions)
        if key in df.columns
        else df.coalesce(n_partitions)
    )


def _shuffle_deterministically(df: DataFrame, key: str, n_partitions: int) -> DataFrame:
    return checkpoint(
        df.repartition(n_partitions, key).sortWithinPartitions(
            seeded_hash(key, _ORDER_SEED)
        )
    )


def average_over_tasks(
    examples: DataFrame,
    weights: np.ndarray,
    task_fn: TaskPass,
    batch_size: int,
    shape: tuple[int, int] | None = None,
) -> np.ndarray:
    """Run ``task_fn`` on every partition and return the mean result, weighted by partition size.

    Each result is a matrix of the given ``shape``, which defaults to that of ``weights``. Tasks emit
    only the non-zero rows, which are summed in Spark.
    """
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)
    n_rows, n_cols = shape or weights.shape
    columns = [f"w{index}" for index in range(n_cols)]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_sizes = []

        def iter_mini_batches() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch_sizes.append(batch.num_rows)
                yield from iter_slices(batch, batch_size)

        result = task_fn(broadcast_weights.value, iter_mini_batches())
        # Append a row of ones, which gives the total example count once weighted and summed.
        weighted = np.vstack([result, np.ones(n_cols)]) * sum(batch_sizes)
        row_indices = np.flatnonzero(weighted.any(axis=1))
        yield pa.record_batch(
            [row_indices, *weighted[row_indices].T], names=["row", *columns]
        )

    partials = examples.mapInArrow(
        process_partition,
        ", ".join(["row bigint", *(f"{col} double" for col in columns)]),
    )
    row_indices, *sums = (
        column.to_numpy()
        for column in partials.groupBy("row").sum(*columns).toArrow().columns
    )
    broadcast_weights.destroy()
    total = np.zeros((n_rows + 1, n_cols))
    total[row_indices] = np.column_stack(sums)
    return total[:-1] / np.maximum(total[-1], 1)


def iter_slices(data: pa.Array | pa.RecordBatch, size: int) -> Iterator:
    return (data.slice(start, size) for start in range(0, len(data), size))


def as_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    values = pa.array(matrix.ravel())
    return pa.FixedSizeListArray.from_arrays(values, matrix.shape[1]).cast(
        pa.list_(values.type)
    )
