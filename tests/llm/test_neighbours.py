import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwright.llm.neighbours import SearchParams, ShardLayout, PermutationIndex
from tests.llm import brute_force
from tests.support import get_executed_plan


def table(spark, rows):
    vectors_df = spark.createDataFrame(
        list(rows), "vec_id bigint, embedding array<double>"
    )
    return vectors_df.withColumns(
        {name: F.lit(name) for name in ("vector", "shard", "score", "rank", "row")}
    )


@pytest.mark.parametrize(
    "n_clusters, most_reranked", [(0, 0.3), (60, 0.05)], ids=["uniform", "clustered"]
)
def test_recall_against_brute_force(spark, n_clusters, most_reranked):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6000, 48))
    if n_clusters:
        points += (
            2
            * rng.normal(size=(n_clusters, 48))[
                rng.integers(n_clusters, size=len(points))
            ]
        )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, vectors.items())
    index = PermutationIndex.build(vectors_df, shard_rows=4000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    params = index.effort_for_recall(queries_df, 5, max_queries=60)
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in index.search(queries_df, 5, params).collect()
    }
    nearest = brute_force.nearest(vectors, range(0, len(points), 20), 5)
    expected = {
        (query_id, vec_id): score
        for query_id, neighbours in nearest.items()
        for vec_id, score in neighbours
    }
    assert (
        index.entries.count() == len(points)
        and params.rerank_share < most_reranked
        and len(actual) == len(expected)
    )
    assert len(actual.keys() & expected.keys()) >= 0.9 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14)
        for pair in actual.keys() & expected.keys()
    )


def test_queries_on_clustered_data_probe_few_shards(spark):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(6000, 32))
        + 2 * rng.normal(size=(60, 32))[rng.integers(60, size=6000)]
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, vectors.items())
    index = PermutationIndex.build(vectors_df, n_pivots=256, shard_rows=150)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    params = index.effort_for_recall(queries_df, 5, max_queries=60)
    actual = {
        (row.query_id, row.vec_id)
        for row in index.search(queries_df, 5, params).collect()
    }
    nearest = brute_force.nearest(vectors, range(0, len(points), 20), 5)
    expected = {
        (query_id, vec_id)
        for query_id, neighbours in nearest.items()
        for vec_id, _ in neighbours
    }
    probe_counts = [
        len(index.layout.visits(cells, params.n_cells, 100))
        for cells in np.argsort(-points @ index.pivots.T)
    ]
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
    assert np.mean(probe_counts) < 0.1 * index.layout.n_shards


def test_large_cell_spans_multiple_shards_and_empty_cell_spans_none():
    layout = ShardLayout(np.array([5, 0, 30, 4]), n_shards=4)
    assert layout.visits(np.array([3, 1, 2, 0]), n_cells=2, min_vectors=1) == [(3, 1)]
    assert layout.visits(np.array([3, 1, 2, 0]), n_cells=1, min_vectors=5) == [
        (0, 3),
        (1, 3),
        (2, 3),
        (3, 1),
    ]


def test_duplicate_vectors_are_indexed_without_adding_shards(spark):
    vectors_df = table(
        spark, [(vec_id, [1.0, float(vec_id < 3000)]) for vec_id in range(3002)]
    )
    index = PermutationIndex.build(vectors_df, shard_rows=100)
    result_df = index.search(
        vectors_df.filter("vec_id IN (1, 2999, 3000)"), 2, index.full_effort
    )
    pairs = [(row.query_id, row.vec_id) for row in sorted(result_df.collect())]
    assert pairs == [(1, 0), (1, 2), (2999, 0), (2999, 1), (3000, 3001), (3000, 0)]
    assert (index.entries.count(), index.layout.n_shards) == (3002, 1)
    assert "row_number(), 3, Partial" in get_executed_plan(result_df)


@pytest.mark.parametrize("shard_rows", [2, 150])
def test_skips_invalid_vectors_and_breaks_ties_by_id(spark, shard_rows):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (2, [0.0, 1.0]),
        (2, [3.0, 4.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [
        *enumerate(invalid_vectors, 10),
        *((vec_id, [0.0, -2.0]) for vec_id in range(500, 100, -1)),
    ]
    vectors_df = table(spark, rows)
    index = PermutationIndex.build(vectors_df, shard_rows=shard_rows)
    result_df = index.search(
        vectors_df.filter("vec_id IN (0, 12, 16, 102)"),
        3,
        SearchParams(n_cells=1, rerank_share=0.01),
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 0.6),
        (0, 2, 101, 0.0),
        (0, 3, 102, 0.0),
        (102, 1, 101, 1.0),
        (102, 2, 103, 1.0),
        (102, 3, 104, 1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "no candidate"])
def test_returns_empty_result_without_candidates(spark, rows):
    vectors_df = table(spark, rows)
    index = PermutationIndex.build(vectors_df)
    result_df = index.search(vectors_df, 5, index.effort_for_recall(vectors_df, 5))
    assert (result_df.columns, result_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
