"""Approximate nearest neighbour search by cosine similarity, using a permutation index (Amato and Savino, 2008).

Each vector is represented by an ordered list of its nearest pivots. The nearest pivot defines its cell,
and nearby cells are packed into shards of bounded size. Each task builds an inverted index of its shard,
with one posting list per pivot. A query is routed only to the shards of its nearest cells. There it reads
the posting lists of its own pivots, ranks the entries by Spearman's footrule distance between the pivot
permutations, and reranks the top candidates by exact cosine similarity. The number of cells to probe and
the fraction to rerank depend on the data, so both are calibrated against a brute-force search.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.functions.basics import array_literal
from reelwright.llm.arrays import sizes_to_offsets, expand_ranges, find_run_offsets
from reelwright.llm.columns import add_arrow_columns
from reelwright.llm.sampling import bounded_sample
from reelwright.storage import stored

# Pivots are selected from a sample of this many vectors per pivot.
SAMPLE_PER_PIVOT = 8

_CANDIDATES_PER_NEIGHBOUR = 20
_VECTOR_BATCH_SIZE = 1024
_SAME_DIRECTION_COSINE = 1 - 1e-6


class SearchParams(NamedTuple):
    """The number of cells a query probes, and the fraction of each probed shard that it reranks."""

    n_cells: int
    rerank_share: float


@dataclass(frozen=True)
class ShardLayout:
    """Range partitioning of cells into equal shards by distinct vector count. A large cell spans several shards."""

    cell_sizes: np.ndarray
    n_shards: int

    def shard_of(self, cell: Column, vector: Column) -> Column:
        starts = sizes_to_offsets(self.cell_sizes).tolist()
        sizes = self.cell_sizes.tolist()
        start, size = (
            F.get(array_literal(values, "bigint"), cell) for values in (starts, sizes)
        )
        return F.floor((start + F.pmod(F.xxhash64(vector), size)) / self._shard_size)

    def visits(
        self, cells: np.ndarray, n_cells: int, min_vectors: int
    ) -> list[tuple[int, int]]:
        """Return the shards of the first ``n_cells`` of ``cells``, each with the number of cells probed to reach it.

        More cells are probed if needed to cover at least ``min_vectors`` vectors.
        """
        cells = cells[
            : max(
                n_cells,
                np.searchsorted(self.cell_sizes[cells].cumsum(), min_vectors) + 1,
            )
        ]
        starts = sizes_to_offsets(self.cell_sizes)[cells]
        sizes = self.cell_sizes[cells]
        first_shards = starts // self._shard_size
        counts = ((starts + sizes - 1) // self._shard_size - first_shards + 1) * (
            sizes > 0
        )
        shards, first_indices = np.unique(
            expand_ranges(first_shards, counts), return_index=True
        )
        return list(
            zip(
                shards.tolist(),
                np.repeat(np.arange(1, len(cells) + 1), counts)[first_indices].tolist(),
            )
        )

    @property
    def _shard_size(self) -> int:
        return int(self.cell_sizes.sum()) // self.n_shards + 1


@dataclass(frozen=True)
class PermutationIndex:
    """An index of unit-length ``pivots`` and ``entries`` (``shard``, ``vec_id``, ``vector``, ``nearest_pivots``).

    Rows are excluded from both entries and queries if the id is null, if the vector is null, zero or has
    a null or non-finite component, or if its dimension is not the most common one. Rows that share an id
    count as one item, which is scored by its nearest vector and is never returned as its own neighbour.
    """

    pivots: np.ndarray
    prefix: int
    layout: ShardLayout
    entries: DataFrame
    id_col: str
    vector_col: str

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        n_pivots: int = 1024,
        prefix: int = 96,
        shard_rows: int = 8192,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> "PermutationIndex":
        """Index each row by its ``prefix`` nearest pivots, out of up to ``n_pivots`` (at most 32,767).

        Each shard holds up to roughly ``shard_rows`` distinct vectors, plus their duplicates.
        """
        valid_df = _filter_valid_vectors(vectors, id_col, vector_col)
        dim_counts = (
            valid_df.groupBy(F.size("vector").alias("length"))
            .count()
            .orderBy(F.desc("count"), "length")
        )
        dim, _ = dim_counts.first() or (1, 0)
        valid_df = valid_df.filter(F.size("vector") == dim)
        sample = bounded_sample(
            valid_df.select("vector"), SAMPLE_PER_PIVOT * n_pivots
        ).toArrow()
        candidates = np.unique(
            _to_matrix(sample["vector"].combine_chunks(), dim), axis=0
        )
        pivots = _order_by_greedy_tour(
            _select_farthest_pivots(_l2_normalize(candidates), n_pivots)
        )
        prefix = min(prefix, len(pivots))
        entries = stored(_with_nearest_pivots(valid_df.distinct(), pivots, prefix))

        cell = F.col("nearest_pivots")[0]
        cell_sizes = np.zeros(len(pivots), np.int64)
        for cell_id, size in (
            entries.groupBy(cell).agg(F.count_distinct(F.xxhash64("vector"))).collect()
        ):
            cell_sizes[cell_id] = size
        layout = ShardLayout(cell_sizes, int(cell_sizes.sum()) // shard_rows + 1)
        entries = entries.withColumn("shard", layout.shard_of(cell, F.col("vector")))
        return cls(pivots, prefix, layout, entries, id_col, vector_col)

    def search(self, queries: DataFrame, k: int, params: SearchParams) -> DataFrame:
        """Return each query's top ``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score``.

        Ties are broken by ascending id. With ``full_effort`` this is a brute-force search.
        """
        return self._search(
            _filter_valid_vectors(queries, self.id_col, self.vector_col), k, params
        ).drop(*SearchParams._fields)

    @property
    def full_effort(self) -> SearchParams:
        return SearchParams(len(self.pivots), 1.0)

    def effort_for_recall(
        self, queries: DataFrame, k: int, recall: float = 0.97, max_queries: int = 200
    ) -> SearchParams:
        """Return search parameters that achieve at least ``recall`` on a sample of up to ``max_queries`` queries.

        The allowed misses are split evenly between shards that aren't probed and entries that aren't reranked.
        """
        sample = bounded_sample(
            _filter_valid_vectors(queries, self.id_col, self.vector_col), max_queries
        )
        required_params = (
            self._search(sample, k, self.full_effort)
            .select(*SearchParams._fields)
            .collect()
        )
        n_cells, share = np.quantile(
            required_params or [self.full_effort],
            (1 + recall) / 2,
            axis=0,
            method="higher",
        )
        return SearchParams(int(n_cells), float(share))

    def _search(self, queries: DataFrame, k: int, params: SearchParams) -> DataFrame:
        """Return the neighbours, each with the minimum search parameters needed to find it."""
        queries = queries.filter(F.size("vector") == self.pivots.shape[1]).distinct()
        select_shards = partial(
            self.layout.visits,
            n_cells=params.n_cells,
            min_vectors=_CANDIDATES_PER_NEIGHBOUR * k,
        )
        routed_df = _route_queries(
            queries, self.pivots, self.prefix, select_shards
        ).withColumn("is_query", F.lit(1))
        combined_df = (
            self._contenders(k)
            .withColumn("is_query", F.lit(0))
            .unionByName(routed_df, allowMissingColumns=True)
        )
        shard_results = (
            combined_df.repartitionById(
                self.layout.n_shards, F.col("shard").cast("int")
            )
            .sortWithinPartitions("shard", "is_query", "vec_id")
            .mapInArrow(
                partial(
                    _search_shards,
                    self.pivots.shape,
                    self.prefix,
                    k,
                    params.rerank_share,
                ),
                "query_id bigint, vec_id bigint, score double, rerank_share double, n_cells int",
            )
        )
        min_params = (F.min(name).alias(name) for name in SearchParams._fields)
        scores_df = shard_results.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score"), *min_params
        )
        rank = (
            F.row_number()
            .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
            .alias("rank")
        )
        return scores_df.select(
            "query_id", rank, "vec_id", "score", *SearchParams._fields
        ).filter(F.col("rank") <= k)

    def _contenders(self, k: int) -> DataFrame:
        """Return the entries that can rank in the top ``k``.

        Duplicate vectors tie, so only their ``k`` smallest ids are kept, plus one in case the query is among them.
        Spark applies this limit in each task before the shuffle, so a heavily duplicated vector causes no skew.
        """
        duplicate_rank = F.row_number().over(
            Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
        )
        return (
            self.entries.withColumn("copy_no", duplicate_rank)
            .filter(F.col("copy_no") <= k + 1)
            .drop("copy_no")
        )


class _Shard:
    """An inverted index from pivots to one shard's entries, which are sorted by id."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        nearest_pivots: np.ndarray,
        n_pivots: int,
    ):
        self._ids = ids
        self._vectors = vectors
        self._norms = _norms(vectors)
        self._prefix = nearest_pivots.shape[1]
        self._rows, self._places = np.divmod(
            np.argsort(nearest_pivots.ravel(), kind="stable"), self._prefix
        )
        self._sizes = np.bincount(nearest_pivots.ravel(), minlength=n_pivots)
        self._starts = sizes_to_offsets(self._sizes)

    def footrule(self, nearest_pivots: np.ndarray) -> np.ndarray:
        """Return Spearman's footrule distance to each entry. Pivots missing from a prefix rank just after it."""
        sizes = self._sizes[nearest_pivots]
        postings = expand_ranges(self._starts[nearest_pivots], sizes)
        weights = self._prefix - np.maximum(
            self._places[postings], np.repeat(np.arange(self._prefix), sizes)
        )
        return self._prefix * (self._prefix + 1) - 2 * np.bincount(
            self._rows[postings], weights, len(self._ids)
        )

    def nearest(
        self,
        query_id: int,
        vector: np.ndarray,
        nearest_pivots: np.ndarray,
        k: int,
        share: float,
    ) -> list:
        """Return the top ``k`` as columns: query id, neighbour id, cosine similarity and relative footrule rank."""
        distances = self.footrule(nearest_pivots).astype(
            np.min_scalar_type(self._prefix * (self._prefix + 1))
        )
        ranking = np.argsort(distances, kind="stable")
        n_candidates = max(
            _CANDIDATES_PER_NEIGHBOUR * k, math.ceil(share * len(ranking))
        )
        rows = ranking[self._ids[ranking] != query_id][:n_candidates]
        ids = self._ids[rows]
        scores = (self._vectors[rows] * vector).sum(axis=1) / (
            self._norms[rows] * _norms(vector)
        )
        order = np.lexsort((ids, -scores))
        top_k = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
        return [
            np.full(len(top_k), query_id),
            ids[top_k],
            scores[top_k],
            (top_k + 1) / len(ranking),
        ]


def _search_shards(
    shape: tuple[int, int],
    prefix: int,
    k: int,
    share: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Load each shard's entries, then stream its queries against them."""
    shard_id, entries, shard = None, [], None
    for batch in batches:
        for start, stop in pairwise(
            find_run_offsets(
                2 * batch["shard"].to_numpy() + batch["is_query"].to_numpy()
            )
        ):
            run = batch[start:stop]
            columns = (
                run["vec_id"].to_numpy(),
                _to_matrix(run["vector"], shape[1]),
                _to_matrix(run["nearest_pivots"], prefix),
            )
            if run["shard"][0].as_py() != shard_id:
                shard_id, entries, shard = run["shard"][0].as_py(), [], None
            if not run["is_query"][0].as_py():
                entries.append(columns)
            elif entries:
                shard = shard or _Shard(*map(np.concatenate, zip(*entries)), shape[0])
                results = [shard.nearest(*query, k, share) for query in zip(*columns)]
                n_cells = np.repeat(
                    run["n_cells"].to_numpy(), [len(result[0]) for result in results]
                )
                names = ["query_id", "vec_id", "score", "rerank_share", "n_cells"]
                yield pa.record_batch(
                    [*map(np.concatenate, zip(*results)), n_cells], names
                )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>")
    df = df.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    return df.filter(
        F.isnotnull("vec_id") & (squared_norm > 0) & (squared_norm < math.inf)
    )


def _with_nearest_pivots(df: DataFrame, pivots: np.ndarray, prefix: int) -> DataFrame:
    def compute_prefixes(batches: Iterator[pa.Array]) -> Iterator[list]:
        return (
            [_permutation_prefixes(perms, prefix)]
            for perms in _rank_pivots(batches, pivots)
        )

    return add_arrow_columns(
        df, [F.col("vector")], "nearest_pivots array<smallint>", compute_prefixes
    )


def _route_queries(
    queries: DataFrame,
    pivots: np.ndarray,
    prefix: int,
    select_shards: Callable[[np.ndarray], list],
) -> DataFrame:
    """Explode each query into one row per shard that ``select_shards`` returns for its full pivot permutation."""

    def route(batches: Iterator[pa.Array]) -> Iterator[list]:
        return (
            [_permutation_prefixes(perms, prefix), list(map(select_shards, perms))]
            for perms in _rank_pivots(batches, pivots)
        )

    schema = "nearest_pivots array<smallint>, visits array<struct<shard: bigint, n_cells: int>>"
    return (
        add_arrow_columns(queries, [F.col("vector")], schema, route)
        .select("*", F.inline("visits"))
        .drop("visits")
    )


def _rank_pivots(
    batches: Iterator[pa.Array], pivots: np.ndarray
) -> Iterator[np.ndarray]:
    for vectors in batches:
        for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
            similarities = (
                _l2_normalize(
                    _to_matrix(
                        vectors[start : start + _VECTOR_BATCH_SIZE], pivots.shape[1]
                    )
                )
                @ pivots.T
            )
            yield np.argsort(-similarities, axis=1).astype(np.int16)


def _permutation_prefixes(perms: np.ndarray, prefix: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(perms) + 1) * prefix, perms[:, :prefix].ravel()
    )


def _select_farthest_pivots(candidates: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, so that dense clusters aren't overrepresented."""
    selected = []
    max_similarity = np.full(len(candidates), -np.inf)
    while (
        len(selected) < n_pivots
        and max_similarity.min(initial=1) < _SAME_DIRECTION_COSINE
    ):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, candidates @ candidates[selected[-1]]
        )
    return candidates[selected]


def _order_by_greedy_tour(pivots: np.ndarray) -> np.ndarray:
    """Order pivots by a greedy nearest-neighbour tour, so that each shard holds nearby cells."""
    similarities, order = pivots @ pivots.T, []
    for _ in pivots:
        order.append(similarities[order[-1]].argmax() if order else 0)
        similarities[:, order[-1]] = -np.inf
    return pivots[order]


def _to_matrix(lists: pa.ListArray, n_cols: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), n_cols)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / _norms(vectors)[:, None]).astype(np.float32)
