"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

Documents with identical shingle sets collapse into one node, and nodes whose signatures match in a
band share a bucket. Candidate pairs are not materialized. Instead, nodes are assigned to cells
(comparison groups of bounded size), where a task compares their full shingle sets and returns only
a spanning forest. The search runs in two passes:

1. Each node is assigned to the cell of its most likely match, and to one block of its largest bucket
   if that bucket has multiple blocks. This resolves duplicate groups of any size in linear time.
2. Buckets that still span multiple components are searched exhaustively by comparing pairs of blocks.
   Nodes that provably have too many unique shingles to match, such as those that only share
   boilerplate, are pruned first.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import (
    sizes_to_offsets,
    byte_sizes,
    find_run_offsets,
    slices_by_size,
    text_slices,
)
from reelwright.llm.columns import (
    MAX_DOC_ID,
    ROW_KEY,
    add_arrow_columns,
    pack_rows,
    row_key,
    prepare_for_skew_join,
    unpack_rows,
)
from reelwright.llm.components import (
    EDGE_SCHEMA,
    EDGES_PER_TASK,
    connected_components,
    union_find,
)
from reelwright.llm.superminhash import compute_shingle_sets, compute_minhash_signatures
from reelwright.storage import ScratchDir, stored

# Skip verification for pairs whose signature agreement is this many standard deviations below the threshold.
_SCREEN_DEVIATIONS = 5

# Candidates sharing fewer bands are unlikely to match and are deferred to the second pass.
_LIKELY_BANDS = 3
_MAX_MATRIX_ELEMENTS = 1 << 22
_CELL_MEMBER_TYPE = "struct<cell: bigint, node: bigint>"
_CANDIDATE_COLUMNS = (
    "band",
    "block",
    "partner",
    "node",
    "root",
    "n_shingles",
    "n_shared",
)


@dataclass(frozen=True)
class Matching:
    """Similarity and partitioning settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``min_percent``.
    With the default bands, the false negative rate is below 1 in 100,000 at exactly 75% similarity
    and below 1 in ten billion at 85%. A block holds about ``block_documents`` documents, or fewer if
    their total shingle count reaches ``block_shingles``.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_slots: int = 4
    block_documents: int = 400
    block_shingles: int = 500_000
    links_per_task: int = EDGES_PER_TASK

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots

    @property
    def min_agreement(self) -> float:
        threshold = self.min_percent / 100
        return self.slots * threshold - _SCREEN_DEVIATIONS * math.sqrt(
            self.slots * threshold * (1 - threshold)
        )


def mark_near_duplicates(
    docs: DataFrame,
    matching: Matching = Matching(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` columns.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that
    is the row's own id. Null, empty and blank texts have no shingles and never match. Rows that share
    an id are grouped by their individual texts; the shared id does not connect them.
    """
    rows = pack_rows(docs, *row_key(id_col, text_col)).join(
        _find_duplicate_groups(docs, matching, id_col, text_col), ROW_KEY
    )
    component = F.when(F.col("first.doc") < MAX_DOC_ID, F.col("first.doc")).otherwise(
        F.col("row")[id_col]
    )
    new_columns = {
        "n_shingles": F.col("n_shingles"),
        "component_id": component,
        "kept": F.col("first.doc") == F.col("doc"),
    }
    return unpack_rows(rows, docs, new_columns)


def drop_near_duplicates(
    docs: DataFrame,
    matching: Matching = Matching(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``mark_near_duplicates`` component, choosing one with the smallest id."""
    groups = _find_duplicate_groups(docs, matching, id_col, text_col)
    is_first = F.col("first") == F.struct(*ROW_KEY)
    is_repeated = F.col("n_rows") > 1
    rows = pack_rows(docs, *row_key(id_col, text_col))
    deduped = rows.join(
        stored(groups.filter(~is_first | is_repeated).select(*ROW_KEY)),
        ROW_KEY,
        "left_anti",
    )
    duplicate_keys = groups.filter(is_first & is_repeated)
    if not duplicate_keys.isEmpty():
        deduped = deduped.unionByName(
            rows.join(duplicate_keys, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY)
        )
    return unpack_rows(deduped, docs)


def _find_duplicate_groups(
    docs: DataFrame, matching: Matching, id_col: str, text_col: str
) -> DataFrame:
    """Return each row key's ``n_shingles``, row count (``n_rows``) and smallest key in its component (``first``)."""
    texts = docs.select(
        *row_key(id_col, text_col), F.col(text_col).cast("string").alias("text")
    )
    schema = "n_shingles bigint, fingerprint binary, signature binary"
    with ScratchDir(docs.sparkSession) as scratch:
        signatures = scratch.store(
            add_arrow_columns(
                texts, [F.col("text")], schema, partial(_compute_signatures, matching)
            ).drop("text")
        )
        first = F.min(F.struct(*ROW_KEY, "n_shingles", "signature")).alias("first")
        unique_sets = (
            signatures.filter("n_shingles > 0").groupBy("fingerprint").agg(first)
        )
        nodes = scratch.store(
            unique_sets.select(
                "fingerprint", "first.*", F.monotonically_increasing_id().alias("node")
            )
        )
        roots = _EdgeSearch(nodes, texts, matching, scratch).roots()
        members = _with_root(nodes, roots).select("fingerprint", "root", *ROW_KEY)
        min_keys = prepare_for_skew_join(
            members.groupBy("root").agg(F.min(F.struct(*ROW_KEY)).alias("first")),
            "root",
        )
        labelled = signatures.join(
            members.join(min_keys, "root").select("fingerprint", "first"),
            "fingerprint",
            "left",
        )
        canonical_key = F.coalesce("first", F.struct(*ROW_KEY)).alias("first")
        return stored(
            labelled.groupBy(*ROW_KEY, "n_shingles", canonical_key).agg(
                F.count("*").alias("n_rows")
            )
        )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


class _EdgeSearch:
    """Two-pass search for edges between near-duplicate nodes."""

    def __init__(
        self,
        nodes: DataFrame,
        texts: DataFrame,
        matching: Matching,
        scratch: ScratchDir,
    ):
        self._nodes = nodes
        self._matching = matching
        self._scratch = scratch
        # Per-node weight used to size blocks, measured in shingles.
        self._load = F.greatest(
            "n_shingles", F.lit(matching.block_shingles // matching.block_documents)
        )
        self._n_blocks = self._blocks(F.sum(self._load)).alias("n_blocks")
        self._members = scratch.store(self._bucket_members())
        candidates = nodes.join(self._members.select("node").distinct(), "node").select(
            "node", *ROW_KEY
        )
        self._texts = scratch.store(
            texts.join(candidates, ROW_KEY)
            .select("node", "text")
            .dropDuplicates(["node"])
        )

    def roots(self) -> DataFrame:
        find_roots = partial(
            connected_components,
            scratch=self._scratch,
            links_per_task=self._matching.links_per_task,
        )
        initial_roots = find_roots(self._verified(self._likely_cells()))
        return find_roots(
            initial_roots.unionByName(
                self._verified(self._remaining_cells(initial_roots))
            )
        )

    def _bucket_members(self) -> DataFrame:
        """Return the members of multi-node buckets, with each bucket's smallest node (``pivot``) and block count."""
        band_bytes = 2 * self._matching.band_slots
        band = F.explode(F.sequence(F.lit(0), F.lit(self._matching.bands - 1)))
        bucket = F.xxhash64(
            "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
        )
        banded = self._nodes.withColumn("band", band).select(
            "node", "band", bucket.alias("bucket"), "n_shingles"
        )
        buckets = banded.groupBy("bucket").agg(
            F.min("node").alias("pivot"), F.count("*").alias("size"), self._n_blocks
        )
        return banded.join(
            prepare_for_skew_join(buckets.filter("size > 1").drop("size"), "bucket"),
            "bucket",
        )

    def _blocks(self, load: Column) -> Column:
        return F.ceil(load / self._matching.block_shingles)

    def _likely_cells(self) -> DataFrame:
        """Assign each node to first-pass cells by the pivot it shares the most buckets with and its largest bucket."""
        members = self._members.filter("node != pivot").withColumn(
            "largest", F.struct("n_blocks", "bucket")
        )
        largest = F.max("largest").alias("largest")
        votes = members.groupBy("node", "n_shingles", "pivot").agg(
            F.count("*").alias("votes"), largest
        )
        best_pivot = F.max_by("pivot", F.struct("votes", -F.col("pivot"))).alias(
            "pivot"
        )
        pivots = (
            votes.filter(F.col("votes") >= _LIKELY_BANDS)
            .groupBy("node", "n_shingles")
            .agg(best_pivot, largest)
        )
        assignments = pivots.join(
            prepare_for_skew_join(pivots.groupBy("pivot").agg(self._n_blocks), "pivot"),
            "pivot",
        )

        def assign_cell(key: str, n_blocks: str, node: str) -> Column:
            return F.struct(
                F.xxhash64(key, F.pmod(F.xxhash64(key, "node"), n_blocks)), F.col(node)
            ).cast(_CELL_MEMBER_TYPE)

        bucket_cell = F.when(
            F.col("largest.n_blocks") > 1,
            assign_cell("largest.bucket", "largest.n_blocks", "node"),
        )
        cells = F.array(
            assign_cell("pivot", "n_blocks", "node"),
            assign_cell("pivot", "n_blocks", "pivot"),
            bucket_cell,
        )
        return assignments.select(F.inline(F.array_compact(cells))).distinct()

    def _remaining_cells(self, roots: DataFrame) -> DataFrame:
        """Build second-pass cells from nodes that share a bucket with a similar signature in another component."""
        labelled = _with_root(
            self._members.select("bucket", "band", "node", "n_shingles"), roots
        )
        buckets = labelled.groupBy("bucket").agg(
            _has_multiple_roots(), F.min("n_shingles").alias("smallest")
        )
        unresolved = labelled.join(
            prepare_for_skew_join(
                buckets.filter("spans_groups").drop("spans_groups"), "bucket"
            ),
            "bucket",
        )
        members = self._scratch.store(self._linkable(self._scratch.store(unresolved)))

        block = F.expr(
            "if(root <=> main_root, n_mixed + pmod(xxhash64(node), n_main), pmod(xxhash64(node), n_mixed))"
        )
        paired_block = F.expr(
            "explode(sequence(0, n_mixed + if(block < n_mixed, n_main, 0) - 1))"
        )
        cell = F.xxhash64(
            "bucket",
            "band",
            F.least("block", "partner"),
            F.greatest("block", "partner"),
        )
        cells = (
            members.join(self._layouts(members), "bucket")
            .join(self._nodes.select("node", "signature"), "node")
            .withColumn("block", block)
            .withColumn("partner", paired_block)
            .select(cell.alias("cell"), *_CANDIDATE_COLUMNS, "signature")
        )
        return _map_cells(
            cells, partial(_screen_candidates, self._matching), _CELL_MEMBER_TYPE
        ).distinct()

    def _linkable(self, members: DataFrame) -> DataFrame:
        """Prune members that cannot match a node in another component, and add ``n_shared``.

        ``n_shared`` counts a node's shingles that also occur in a member of another component, giving an
        upper bound on any cross-component intersection. This linear-time step reduces a quadratic search.
        """
        texts = members.select("node", "root").distinct().join(self._texts, "node")
        shingles = texts.mapInArrow(
            partial(_list_shingles, self._matching), f"{EDGE_SCHEMA}, shingle bigint"
        )
        shared = prepare_for_skew_join(
            shingles.groupBy("shingle")
            .agg(_has_multiple_roots())
            .filter("spans_groups"),
            "shingle",
        )
        counts = (
            shingles.join(shared, "shingle", "left_semi")
            .groupBy("node")
            .agg(F.count("*").alias("n_shared"))
        )
        min_union = F.col("n_shingles") + F.greatest(
            F.col("smallest") - F.col("n_shared"), F.lit(0)
        )
        return members.join(counts, "node").filter(
            100 * F.col("n_shared") >= self._matching.min_percent * min_union
        )

    def _layouts(self, members: DataFrame) -> DataFrame:
        """Compute the layout of each multi-component bucket: ``n_mixed`` blocks followed by ``n_main`` blocks.

        If a bucket exceeds one block, its largest component goes in the main blocks, which do not need
        to be compared with each other.
        """
        load = F.sum("load").alias("load")
        groups = (
            members.withColumn("load", self._load)
            .groupBy("bucket", "root")
            .agg(load)
            .groupBy("bucket")
        )
        buckets = groups.agg(
            load, _has_multiple_roots(), F.max(F.struct("load", "root")).alias("main")
        )
        is_split = self._blocks(F.col("load")) > 1
        layouts = buckets.filter("spans_groups").select(
            "bucket",
            F.when(is_split, F.col("main.root")).alias("main_root"),
            self._blocks(F.col("load") - F.col("main.load")).alias("n_mixed"),
            F.when(is_split, self._blocks(F.col("main.load")))
            .otherwise(0)
            .alias("n_main"),
        )
        return prepare_for_skew_join(layouts, "bucket")

    def _verified(self, cells: DataFrame) -> DataFrame:
        return _map_cells(
            cells.join(self._texts, "node"),
            partial(_verify_candidates, self._matching),
            EDGE_SCHEMA,
        )


def _has_multiple_roots() -> Column:
    return (F.min("root") < F.max("root")).alias("spans_groups")


def _map_cells(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete cells, which is much cheaper than one call per small cell."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_cell_start = find_run_offsets(batch["cell"].to_numpy())[-2]
            pending = [batch[last_cell_start:]]
            if last_cell_start:
                yield func(batch[:last_cell_start])
        yield from map(func, pending)

    return (
        df.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(process_partition, schema)
    )


def _compute_signatures(
    matching: Matching, batches: Iterator[pa.Array]
) -> Iterator[list]:
    for texts in text_slices(batches):
        sets = compute_shingle_sets(texts, matching.shingle_words)
        signatures = [
            signature.tobytes()
            for signature in compute_minhash_signatures(sets, matching.slots)
        ]
        yield [
            [len(shingles) for shingles in sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            signatures,
        ]


def _list_shingles(
    matching: Matching, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slices_by_size(byte_sizes(batch["text"])):
            sets = compute_shingle_sets(batch["text"][chunk], matching.shingle_words)
            nodes = (
                batch[chunk]
                .select(["node", "root"])
                .take(np.repeat(np.arange(len(sets)), list(map(len, sets))))
            )
            yield nodes.append_column(
                "shingle", pa.array(np.concatenate(sets).view(np.int64))
            )


def _screen_candidates(matching: Matching, cells: pa.RecordBatch) -> pa.RecordBatch:
    """Reduce cells to clusters of nodes whose signatures are similar enough to need exact verification.

    Each pair is considered only in its first matching band, so it is verified once.
    """
    band, block, paired_block, node, root, size, n_shared = (
        cells[name].to_numpy() for name in _CANDIDATE_COLUMNS
    )
    signatures = np.frombuffer(b"".join(cells["signature"].to_pylist()), "<u2").reshape(
        len(cells), -1
    )
    candidates = {"cell": [], "node": []}
    for start, stop in pairwise(find_run_offsets(cells["cell"].to_numpy())):
        rows = np.arange(start, stop)
        left_rows = rows[block[rows] <= paired_block[rows]]
        right_rows = rows[block[rows] >= paired_block[rows]]
        slot_matches = signatures[left_rows][:, None] == signatures[right_rows]
        is_similar = slot_matches.sum(axis=2, dtype=np.uint16) >= matching.min_agreement
        pairs = np.nonzero(is_similar & (root[left_rows][:, None] != root[right_rows]))
        if not len(pairs[0]):
            continue
        left = left_rows[pairs[0]]
        right = right_rows[pairs[1]]
        first_band = (
            slot_matches[pairs]
            .reshape(-1, matching.bands, matching.band_slots)
            .all(axis=2)
            .argmax(axis=1)
        )
        max_overlap = np.minimum(n_shared[left], n_shared[right])
        can_match = 100 * max_overlap >= matching.min_percent * (
            size[left] + size[right] - max_overlap
        )
        is_candidate = can_match & (first_band == band[start])
        clusters = union_find(
            len(rows), left[is_candidate] - start, right[is_candidate] - start
        )
        for cluster in np.flatnonzero(np.bincount(clusters) > 1):
            members = np.sort(node[rows[clusters == cluster]])
            candidates["cell"] += [xxhash.xxh3_64_intdigest(members) >> 1] * len(
                members
            )
            candidates["node"] += members.tolist()
    return pa.record_batch(
        {name: pa.array(values, pa.int64()) for name, values in candidates.items()}
    )


def _verify_candidates(matching: Matching, cells: pa.RecordBatch) -> pa.RecordBatch:
    """Match nodes within each cell by exact Jaccard similarity and return a spanning forest."""
    node = cells["node"].to_numpy()
    offsets = find_run_offsets(cells["cell"].to_numpy())
    root = node.copy()
    for chunk in slices_by_size(
        np.diff(sizes_to_offsets(byte_sizes(cells["text"]))[offsets])
    ):
        chunk_start = offsets[chunk.start]
        sets = compute_shingle_sets(
            cells["text"][chunk_start : offsets[chunk.stop]], matching.shingle_words
        )
        for start, stop in pairwise(offsets[chunk.start : chunk.stop + 1]):
            cell_sets = sets[start - chunk_start : stop - chunk_start]
            sizes = np.array([len(shingles) for shingles in cell_sets])
            overlaps = _intersection_sizes(cell_sets)
            is_match = 100 * overlaps >= matching.min_percent * (
                sizes[:, None] + sizes - overlaps
            )
            root[start:stop] = node[
                start + union_find(len(cell_sets), *np.nonzero(is_match))
            ]
    return pa.record_batch({"node": node, "root": root}).filter(node != root)


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices. Only off-diagonal entries are valid."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        order
    ]
    frequencies = np.diff(find_run_offsets(elements[order]))
    set_ids = set_ids[np.repeat(frequencies > 1, frequencies)]
    frequencies = frequencies[frequencies > 1]
    offsets = sizes_to_offsets(frequencies)
    chunk_size = max(1, _MAX_MATRIX_ELEMENTS // len(sets))
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(frequencies), chunk_size):
        counts = frequencies[start : start + chunk_size]
        incidence = np.zeros((len(counts), len(sets)), np.float32)
        incidence[
            np.repeat(np.arange(len(counts)), counts),
            set_ids[offsets[start] : offsets[start + len(counts)]],
        ] = 1
        overlaps += (incidence.T @ incidence).astype(np.int64)
    return overlaps
