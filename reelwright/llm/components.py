"""Local and distributed connected components using union-find."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.columns import prepare_for_skew_join
from reelwright.storage import ScratchDir

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 1_000_000


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component. The unions in each iteration are vectorized."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := parent[parent], parent):
            parent = compressed
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent


def connected_components(
    links: DataFrame, scratch: ScratchDir, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node to its root, the smallest node in its component. Roots have no row of their own.

    ``links`` holds undirected edges with schema ``EDGE_SCHEMA``. Each task contracts its partition to
    star graphs using union-find. Overlapping stars are then merged by hooking and path halving until
    convergence. The edges of a high-degree node are spread across tasks like any others, so no task
    receives many more than ``links_per_task`` edges.
    """
    links = scratch.store(links)
    while True:
        n_partitions = links.count() // links_per_task + 1
        if n_partitions == 1:
            return scratch.store(
                links.coalesce(1).mapInArrow(_contract_to_stars, EDGE_SCHEMA)
            )
        stars_df = scratch.store(
            links.repartitionByRange(n_partitions, "root", "node").mapInArrow(
                _contract_to_stars, EDGE_SCHEMA
            )
        )
        parents_df = prepare_for_skew_join(
            stars_df.groupBy("node").agg(F.min("root").alias("parent")), "node"
        )
        joined_df = stars_df.join(parents_df, "node").join(
            parents_df.toDF("root", "grandparent"), "root", "left"
        )
        updated_edges_df = joined_df.select(
            F.when(F.col("root") == F.col("parent"), F.col("node"))
            .otherwise(F.col("parent"))
            .alias("node"),
            F.coalesce("grandparent", "root").alias("root"),
            ((F.col("root") != F.col("parent")) | F.isnotnull("grandparent")).alias(
                "moved"
            ),
        )
        links = scratch.store(updated_edges_df)
        if links.filter("moved").isEmpty():
            return stars_df


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [np.column_stack([batch["node"], batch["root"]]) for batch in batches]:
        nodes, node_indices = np.unique(np.concatenate(edges), return_inverse=True)
        roots = nodes[union_find(len(nodes), *node_indices.reshape(-1, 2).T)]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
