"""Exact substring deduplication against earlier documents, using blockwise suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. All suffixes that start with the same window must end up
in one suffix array, but shuffling every suffix would move the corpus dozens of times. Instead, each window
is keyed by its *anchor* (a minimizer): the smallest hash of its half-length substrings, which equal windows share.

1. Count anchors across the corpus. A window whose anchor occurs once can't be a duplicate.
2. Partition the remaining windows into shards by anchor, merging consecutive ones into one *snippet* of text.
   Windows with a hot (very frequent) anchor are partitioned by their own hash to avoid skew.
3. Sort each shard's suffixes, one bucket at a time. Equal windows become adjacent, which gives
   the smallest document id that contains each of them.
4. Send the duplicate windows back to the *chunks* of documents that they came from.

Each chunk deduplicates its anchors and snippets before the shuffle. Hashes are only used for
partitioning. Windows are compared byte by byte, so the result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from reelwright.llm.arrays import (
    TextBuffer,
    binary_array,
    sizes_to_offsets,
    expand_ranges,
    merge_ranges,
    find_run_offsets,
    splitmix64,
    slices_by_size,
)
from reelwright.llm.columns import (
    add_arrow_columns,
    pack_rows,
    id_nulls_last,
    unpack_rows,
    sanitize_utf8,
)
from reelwright.llm.difference_cover import SuffixSorter, pack_uint64_windows
from reelwright.storage import ScratchDir, stored

_TILE_BYTES = 1 << 17

_ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "<u8"), ("count", "<u2")])
_MAX_COUNT = 2**16 - 1

# A run of consecutive windows in a chunk, with its document id.
_SNIPPET_DTYPE = np.dtype([("start", "<i4"), ("count", "<i4"), ("doc", "<i8")])

# A run of windows that are duplicates (``like`` is -1), or that inherit the result of the run at offset ``like``.
_MATCH_DTYPE = np.dtype([("start", "<i4"), ("count", "<i4"), ("like", "<i4")])


def _build_message_schema(*payload_cols: str) -> StructType:
    """Build the schema of a message: a row of packed arrays with all data sent between one chunk and one shard."""
    header_fields = [
        StructField(name, LongType()) for name in ("shard", "chunk", "n_snippets")
    ]
    return StructType(
        header_fields + [StructField(name, BinaryType()) for name in payload_cols]
    )


_ANCHOR_MESSAGE_SCHEMA = _build_message_schema("anchors")
_SNIPPET_MESSAGE_SCHEMA = _build_message_schema("snippets", "text", "verdicts")
_MATCH_MESSAGE_SCHEMA = _build_message_schema("verdicts")


@dataclass(frozen=True)
class SpanSearchConfig:
    """The window length, and per-task size limits that don't affect the result.

    A chunk holds up to ``chunk_bytes`` of text, or one longer document. A shard holds about ``shard_bytes``
    of anchors or snippets. Anchors that occur at least ``hot_count`` times are spread across shards.
    """

    min_bytes: int = 50
    chunk_bytes: int = 8 << 20
    shard_bytes: int = 8 << 20
    hot_count: int = 20_000

    def __post_init__(self):
        if self.min_bytes < 8 or not 2 <= self.hot_count <= _MAX_COUNT:
            raise ValueError(
                f"min_bytes must be at least 8, and hot_count between 2 and {_MAX_COUNT}"
            )

    @property
    def anchor_bytes(self) -> int:
        return max(8, self.min_bytes // 2)

    @property
    def anchors_per_window(self) -> int:
        return self.min_bytes - self.anchor_bytes + 1


def mark_repeated_spans(
    docs: DataFrame,
    search: SpanSearchConfig = SpanSearchConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find the UTF-8 bytes covered by any window that also occurs in a document with a smaller id.

    Adds ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (``start`` and exclusive ``end`` byte offsets),
    the remaining ``kept_bytes``, and their decoded ``clean_text``, where truncated characters become U+FFFD.

    Windows never cross documents, and are matched against the input, not the deduplicated output. Null text
    is treated as empty. Duplicates within a document, or among rows that share an id, are kept.
    """
    text = F.col("row")[text_col].cast("string").cast("binary")
    indexed_df = pack_rows(
        docs,
        id_nulls_last(id_col).alias("doc"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    chunking_cols = [F.col("row_no"), F.coalesce(F.octet_length(text), F.lit(0))]
    chunked_df = stored(
        add_arrow_columns(
            indexed_df,
            chunking_cols,
            "chunk bigint, size bigint",
            partial(_assign_chunks, search),
        )
    )
    texts = chunked_df.select("chunk", "row_no", "doc", text.alias("text"))

    def estimate_shard_count(n_bytes: float) -> int:
        return max(
            docs.sparkSession.sparkContext.defaultParallelism,
            int(n_bytes // search.shard_bytes) + 1,
        )

    with ScratchDir(docs.sparkSession) as scratch:
        n_anchors = (
            2
            * (chunked_df.agg(F.sum("size")).first()[0] or 0)
            / (search.anchors_per_window + 1)
        )
        emit_anchors = partial(
            _emit_anchors,
            search,
            estimate_shard_count(n_anchors * _ANCHOR_COUNT_DTYPE.itemsize),
        )
        anchors = texts.select("chunk", "text").mapInArrow(
            emit_anchors, _ANCHOR_MESSAGE_SCHEMA
        )
        shared_anchors = scratch.store(
            anchors.groupBy("shard").applyInArrow(
                _find_shared_anchors, _ANCHOR_MESSAGE_SCHEMA
            )
        )

        n_snippets = shared_anchors.agg(F.sum("n_snippets")).first()[0] or 0
        n_shards = estimate_shard_count(
            n_snippets * (search.min_bytes + search.anchors_per_window / 2)
        )
        snippets = _cogroup_by_chunk(texts, shared_anchors).applyInArrow(
            lambda chunk, parcels: _emit_snippets(search, n_shards, chunk, parcels),
            _SNIPPET_MESSAGE_SCHEMA,
        )
        matches = stored(
            snippets.groupBy("shard").applyInArrow(
                lambda shard: _find_duplicate_windows(search, shard),
                _MATCH_MESSAGE_SCHEMA,
            )
        )

    added_schema = StructType.fromDDL(
        "n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept_bytes binary"
    )
    deduped_df = _cogroup_by_chunk(
        chunked_df.select("chunk", "row_no", "row"), matches
    ).applyInArrow(
        lambda chunk, parcels: _remove_duplicate_spans(
            search, text_col, chunk, parcels
        ),
        StructType([chunked_df.schema["row"], *added_schema]),
    )
    return unpack_rows(
        deduped_df,
        docs,
        {
            **{name: F.col(name) for name in added_schema.names},
            "clean_text": sanitize_utf8("kept_bytes"),
        },
    )


def _cogroup_by_chunk(df: DataFrame, parcels: DataFrame):
    return df.groupBy("chunk").cogroup(parcels.groupBy("chunk"))


def _assign_chunks(
    search: SpanSearchConfig, batches: Iterator[tuple[pa.Array, pa.Array]]
) -> Iterator[list]:
    """Assign rows to chunks by position rather than by value, so duplicate rows can't skew chunk sizes."""
    for row_ids, sizes in batches:
        for part in slices_by_size(sizes.to_numpy(), search.chunk_bytes, len(sizes)):
            yield [
                np.full(part.stop - part.start, row_ids[part.start].as_py()),
                sizes[part],
            ]


def _emit_anchors(
    search: SpanSearchConfig, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = batch["chunk"].to_numpy()
        for start, stop in pairwise(find_run_offsets(chunk_ids)):
            _, _, anchors = _anchor_runs(TextBuffer(batch["text"][start:stop]), search)
            anchors = np.sort(anchors)
            bounds = find_run_offsets(anchors)
            anchor_counts = _build_records(
                _ANCHOR_COUNT_DTYPE,
                anchors[bounds[:-1]],
                np.minimum(np.diff(bounds), _MAX_COUNT),
            )
            shard_groups = _group_indices_by_target(
                splitmix64(anchor_counts["anchor"]) % n_shards
            )
            messages = [
                (
                    shard,
                    chunk_ids[start],
                    len(indices),
                    anchor_counts[indices].tobytes(),
                )
                for shard, indices in shard_groups
            ]
            yield from _to_arrow_table(_ANCHOR_MESSAGE_SCHEMA, messages).to_batches()


def _find_shared_anchors(parcels: pa.Table) -> pa.Table:
    """For each message in ``parcels``, return its anchors that occur more than once, with their corpus-wide counts."""
    anchor_counts, message_ids = _unpack_records(
        parcels["anchors"].to_pylist(), _ANCHOR_COUNT_DTYPE
    )
    anchor_ids = np.unique(anchor_counts["anchor"], return_inverse=True)[1]
    totals = np.bincount(anchor_ids, anchor_counts["count"])[anchor_ids]
    anchor_counts, message_ids, totals = (
        anchor_counts[totals > 1],
        message_ids[totals > 1],
        totals[totals > 1],
    )
    shared = _build_records(
        _ANCHOR_COUNT_DTYPE, anchor_counts["anchor"], np.minimum(totals, _MAX_COUNT)
    )
    chunk_ids = parcels["chunk"].to_numpy()
    responses = [
        (
            None,
            chunk_ids[i],
            anchor_counts["count"][indices].sum(),
            shared[indices].tobytes(),
        )
        for i, indices in _group_indices_by_target(message_ids)
    ]
    return _to_arrow_table(_ANCHOR_MESSAGE_SCHEMA, responses)


def _emit_snippets(
    search: SpanSearchConfig, n_shards: int, chunk: pa.Table, parcels: pa.Table
) -> pa.Table:
    if not len(parcels):
        return _to_arrow_table(_SNIPPET_MESSAGE_SCHEMA, [])
    chunk = chunk.sort_by("row_no")
    buffer = TextBuffer(chunk["text"].combine_chunks())
    chunk_id = chunk["chunk"][0].as_py()
    shared, _ = _unpack_records(parcels["anchors"].to_pylist(), _ANCHOR_COUNT_DTYPE)
    shared = shared[np.argsort(shared["anchor"])]
    starts, counts, anchors = _anchor_runs(buffer, search)
    anchor_counts = shared.take(np.searchsorted(shared["anchor"], anchors), mode="clip")
    is_shared = anchor_counts["anchor"] == anchors
    snippets = _build_records(
        _SNIPPET_DTYPE, starts, counts, chunk["doc"].to_numpy()[buffer.rows_of(starts)]
    )[is_shared]
    anchor_counts = anchor_counts[is_shared]
    local_matches = []

    # Deduplicate first, so that only the distinct snippets of a hot anchor are split into single windows.
    for max_hot_windows in (search.anchors_per_window, 1):
        is_hot = anchor_counts["count"] >= search.hot_count
        snippets, source_indices = _split(
            snippets, np.where(is_hot, max_hot_windows, search.anchors_per_window)
        )
        texts = _extract_snippet_bytes(buffer, snippets, search)
        unique_indices, duplicates = _deduplicate_snippets(snippets, texts)
        snippets, texts, anchor_counts = (
            snippets[unique_indices],
            texts.take(unique_indices),
            anchor_counts[source_indices[unique_indices]],
        )
        local_matches.append(duplicates)

    shard_keys = anchor_counts["anchor"].copy()
    hot_indices = np.flatnonzero(anchor_counts["count"] >= search.hot_count)
    shard_keys[hot_indices] = _window_hashes(
        TextBuffer(texts.take(hot_indices)).data, search.min_bytes, search.min_bytes
    )
    compress = zstandard.ZstdCompressor(1).compress
    messages = [
        (
            shard,
            chunk_id,
            len(indices),
            compress(snippets[indices].tobytes()),
            compress(TextBuffer(texts.take(indices)).data),
            b"",
        )
        for shard, indices in _group_indices_by_target(
            splitmix64(shard_keys) % n_shards
        )
    ]
    # Attach the matches already found within this chunk to one outgoing message.
    message_id = hash((chunk_id,)) % len(messages)
    messages[message_id] = (
        *messages[message_id][:-1],
        np.concatenate(local_matches).tobytes(),
    )
    return _to_arrow_table(_SNIPPET_MESSAGE_SCHEMA, messages)


def _find_duplicate_windows(search: SpanSearchConfig, parcels: pa.Table) -> pa.Table:
    """For each message in ``parcels``, return its windows that also occur in a document with a smaller id."""
    decompress = zstandard.ZstdDecompressor().decompress
    snippets, message_ids = _unpack_records(
        [decompress(payload) for payload in parcels["snippets"].to_pylist()],
        _SNIPPET_DTYPE,
    )
    data = np.frombuffer(
        b"".join(map(decompress, parcels["text"].to_pylist())), np.uint8
    )
    encoded = binary_array(
        data, sizes_to_offsets(snippets["count"] + search.min_bytes - 1)
    ).dictionary_encode()
    buffer = TextBuffer(encoded.dictionary)
    text_ids = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(buffer), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_ids, snippets["doc"])
    first_docs = np.repeat(min_doc_ids, np.diff(buffer.bounds))

    sorter = SuffixSorter(buffer.data)
    for suffixes in sorter.buckets(
        expand_ranges(buffer.bounds[:-1], np.diff(buffer.bounds) - search.min_bytes + 1)
    ):
        is_group_start = ~sorter.shares_prefix(suffixes, search.min_bytes)
        first_docs[suffixes] = np.minimum.reduceat(
            first_docs[suffixes], np.flatnonzero(is_group_start)
        )[np.cumsum(is_group_start) - 1]

    counts = snippets["count"]
    is_duplicate = first_docs[
        expand_ranges(buffer.bounds[text_ids], counts)
    ] < np.repeat(snippets["doc"], counts)
    windows = TextBuffer(
        binary_array(is_duplicate.view(np.uint8), sizes_to_offsets(counts))
    )
    starts, ends = windows.runs(is_duplicate)
    snippet_ids = windows.rows_of(starts)
    matches = _build_records(
        _MATCH_DTYPE,
        snippets["start"][snippet_ids] + starts - windows.bounds[snippet_ids],
        ends - starts,
        -1,
    )
    matches_by_message = np.split(
        matches, np.searchsorted(message_ids[snippet_ids], np.arange(1, len(parcels)))
    )
    responses = zip(
        parcels["chunk"].to_pylist(),
        matches_by_message,
        parcels["verdicts"].to_pylist(),
    )
    return _to_arrow_table(
        _MATCH_MESSAGE_SCHEMA,
        [
            (None, chunk_id, None, new_matches.tobytes() + local_matches)
            for chunk_id, new_matches, local_matches in responses
        ],
    )


def _remove_duplicate_spans(
    search: SpanSearchConfig, text_col: str, chunk: pa.Table, parcels: pa.Table
) -> pa.Table:
    rows = chunk.sort_by("row_no")["row"].combine_chunks()
    buffer = TextBuffer(rows.field(text_col))
    matches, _ = _unpack_records(parcels["verdicts"].to_pylist(), _MATCH_DTYPE)
    duplicates = matches[matches["like"] < 0]
    references = matches[matches["like"] >= 0]
    is_duplicate = np.zeros(len(buffer.data), bool)
    is_duplicate[expand_ranges(duplicates["start"], duplicates["count"])] = True
    targets, sources = (
        expand_ranges(references[field], references["count"])
        for field in ("start", "like")
    )
    # Two passes are needed: a canonical snippet may itself have been split into windows that reference others.
    for _ in range(2):
        is_duplicate[targets] |= is_duplicate[sources]

    starts, ends = buffer.runs(is_duplicate)
    boundaries = np.column_stack(
        merge_ranges(starts, ends + search.min_bytes - 1)
    ).ravel()
    is_removed = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=len(buffer.data)),
    )
    starts, ends = buffer.runs(is_removed)
    span_bounds = np.searchsorted(starts, buffer.bounds)
    removed_bounds = sizes_to_offsets(ends - starts)[span_bounds]
    doc_offsets = buffer.bounds[buffer.rows_of(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return pa.table(
        {
            "row": rows,
            "n_bytes": np.diff(buffer.bounds),
            "n_removed": np.diff(removed_bounds),
            "spans": pa.ListArray.from_arrays(span_bounds, spans),
            "kept_bytes": binary_array(
                buffer.data[~is_removed], buffer.bounds - removed_bounds
            ).cast(pa.binary()),
        }
    )


def _window_hashes(data: np.ndarray, length: int, stride: int = 1) -> np.ndarray:
    words = pack_uint64_windows(data)
    n_starts = max(0, len(data) - length + 1)
    hashes = np.zeros(len(range(0, n_starts, stride)), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes ^= words[offset : offset + n_starts : stride]
        hashes *= 0x9E3779B97F4A7C15
        hashes ^= hashes >> 32
    return hashes


def _anchor_runs(
    buffer: TextBuffer, search: SpanSearchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, window count and anchor of each run of consecutive windows with the same anchor."""
    tail_sizes = np.minimum(np.diff(buffer.bounds), search.min_bytes - 1)
    is_window_start = np.ones(len(buffer.data), bool)
    is_window_start[expand_ranges(buffer.bounds[1:] - tail_sizes, tail_sizes)] = False
    runs = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for tile_start in range(0, len(buffer.data) - search.min_bytes + 1, _TILE_BYTES):
        min_hashes = _window_hashes(
            buffer.data[tile_start : tile_start + _TILE_BYTES + search.min_bytes - 1],
            search.anchor_bytes,
        )
        width = 1
        while step := min(width, search.anchors_per_window - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        # Zero is the sentinel for positions where no window starts.
        min_hashes = (min_hashes | 1) * is_window_start[
            tile_start : tile_start + len(min_hashes)
        ]
        bounds = find_run_offsets(min_hashes)
        valid_runs = np.flatnonzero(min_hashes[bounds[:-1]])
        runs.append(
            (
                tile_start + bounds[valid_runs],
                np.diff(bounds)[valid_runs],
                min_hashes[bounds[valid_runs]],
            )
        )
    return tuple(map(np.concatenate, zip(*runs)))


def _split(
    snippets: np.ndarray, max_windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split snippets into parts of at most ``max_windows`` windows. Return the parts and their source indices."""
    n_parts = -(-snippets["count"] // max_windows)
    source_indices = np.repeat(np.arange(len(snippets)), n_parts)
    parts = snippets[source_indices]
    max_windows = max_windows[source_indices]
    offsets = expand_ranges(np.zeros_like(n_parts), n_parts) * max_windows
    counts = np.minimum(parts["count"] - offsets, max_windows)
    return (
        _build_records(_SNIPPET_DTYPE, parts["start"] + offsets, counts, parts["doc"]),
        source_indices,
    )


def _extract_snippet_bytes(
    buffer: TextBuffer, snippets: np.ndarray, search: SpanSearchConfig
) -> pa.Array:
    sizes = snippets["count"] + search.min_bytes - 1
    max_size = search.anchors_per_window + search.min_bytes - 1
    rows = sliding_window_view(
        np.append(buffer.data, np.zeros(max_size, np.uint8)), max_size
    )[snippets["start"]]
    return binary_array(
        rows[np.arange(max_size) < sizes[:, None]], sizes_to_offsets(sizes)
    )


def _deduplicate_snippets(
    snippets: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each text's canonical snippet (smallest document id), and match records for the rest."""
    text_ids = texts.dictionary_encode().indices.to_numpy()
    order = np.lexsort((snippets["doc"], text_ids))
    unique_indices = order[find_run_offsets(text_ids[order])[:-1]]
    canonical = snippets[unique_indices[text_ids]]
    ref_offsets = np.where(canonical["doc"] < snippets["doc"], -1, canonical["start"])
    return unique_indices, np.delete(
        _build_records(_MATCH_DTYPE, snippets["start"], snippets["count"], ref_offsets),
        unique_indices,
    )


def _build_records(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def _unpack_records(
    payloads: list[bytes], dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize message payloads, returning all records and the message index of each."""
    counts = np.array(
        [len(payload) // dtype.itemsize for payload in payloads], np.int64
    )
    return np.frombuffer(b"".join(payloads), dtype), np.repeat(
        np.arange(len(payloads)), counts
    )


def _group_indices_by_target(targets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct target with the indices where it occurs."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    for start, stop in pairwise(find_run_offsets(targets[order])):
        yield int(targets[order[start]]), order[start:stop]


def _to_arrow_table(schema: StructType, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
