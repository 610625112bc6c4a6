"""Stateful streaming operators."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelwright.functions.basics import array_literal

# Pending scores are buffered in blocks of 2 ** _BLOCK_BITS consecutive lines.
_BLOCK_BITS = 10


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, no matter how late duplicates arrive. Rows with equal ``keys`` must be identical.

    Only the keys are stored in state. Unlike in batch queries, Spark shuffles every duplicate by key,
    so each task first deduplicates locally.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def emit_complete_scores(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Emit a line's ``member_scores`` once every model's score has arrived, then evict them from state.

    ``scores`` must have the columns ``model_name``, ``file_name``, ``line_no`` and ``p``.

    A streaming aggregation would retain completed lines indefinitely. Here the state holds only pending
    scores, and grouping by blocks of lines bounds each group's size regardless of file length.
    """
    n_models, block_size = len(models), 2**_BLOCK_BITS

    def update_block_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        file_name, block = key
        score_matrix = np.full((block_size, n_models), np.nan)
        if state.exists:
            indices, values = state.get
            score_matrix.flat[list(indices)] = values
        for batch in batches:
            score_matrix[batch["line"], batch["member"]] = batch["p"]
        complete_lines = np.flatnonzero(~np.isnan(score_matrix).any(axis=1))
        if len(complete_lines):
            positions = {
                "file_name": file_name,
                "line_no": block * block_size + complete_lines,
            }
            yield pd.DataFrame(
                {**positions, "member_scores": list(score_matrix[complete_lines])}
            )
        score_matrix[complete_lines] = np.nan
        pending_indices = np.flatnonzero(~np.isnan(score_matrix))
        if len(pending_indices):
            state.update(
                (pending_indices.tolist(), score_matrix.flat[pending_indices].tolist())
            )
        else:
            state.remove()

    indexed_scores = scores.where(
        F.col("model_name").isin(models) & F.isnotnull("p")
    ).select(
        "file_name",
        F.shiftright("line_no", _BLOCK_BITS).alias("block"),
        F.pmod("line_no", F.lit(block_size)).alias("line"),
        (F.array_position(array_literal(models), F.col("model_name")) - 1).alias(
            "member"
        ),
        "p",
    )
    return indexed_scores.groupBy("file_name", "block").applyInPandasWithState(
        update_block_state,
        outputStructType="file_name string, line_no bigint, member_scores array<double>",
        stateStructType="cells array<int>, scores array<double>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
