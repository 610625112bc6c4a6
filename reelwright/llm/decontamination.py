"""Detect and remove benchmark contamination in training documents.

Benchmark items are compiled into suffix automata in parallel and then broadcast, so the corpus is
scanned once without a shuffle. A benchmark too large for a single broadcast takes several scans and
one join, with the same result.
"""

import math
import pickle
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import (
    TextBuffer,
    byte_mask,
    byte_sizes,
    merge_ranges,
    slices_by_size,
)
from reelwright.llm.columns import (
    ROW_KEY,
    add_arrow_columns,
    pack_rows,
    row_key,
    unpack_rows,
    sanitize_utf8,
)
from reelwright.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from reelwright.storage import ScratchDir, stored

_WORD_BYTES = byte_mask(string.digits + string.ascii_lowercase, non_ascii=True)
_SPANS_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_PRIOR_MATCHES_TYPE = f"array<struct<longest_match: bigint, item_ids: array<string>, spans: {_SPANS_TYPE}>>"
_SCAN_RESULT_SCHEMA = f"n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>, spans {_SPANS_TYPE}, cut string"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Match thresholds and memory limits for decontamination.

    A match qualifies if it has at least ``match_words`` words or covers the fraction ``item_coverage``
    of an item. Each task compiles about ``compile_bytes`` of item text. The automata broadcast for one
    corpus scan total at most ``broadcast_bytes``, unless a single automaton exceeds that limit.
    """

    match_words: int = 10
    item_coverage: float = 1.0
    compile_bytes: int = 1 << 20
    broadcast_bytes: int = 128 << 20

    def window(self, n_item_words: int) -> int:
        return max(
            1, min(self.match_words, math.ceil(self.item_coverage * n_item_words))
        )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark ``items`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, compared after ASCII lowercasing.
    Adds ``n_words``; ``n_hit``, the number of words in qualifying matches; ``longest_match``, the word
    count of the longest such match; ``item_ids``, as sorted distinct strings; ``spans`` of matched
    words, with word and code point offsets; and ``clean_text``, the text with those spans removed.

    Null and empty texts have no words and are left unchanged. An item without words matches nothing.
    Items with a null id are matched but omitted from ``item_ids``, and items sharing an id are listed
    once. Each document row is evaluated independently, on its full input text.
    """
    matches_df = _match_benchmark_items(docs, items, config, id_col, text_col)
    new_cols = {
        name: F.col(name)
        for name in ("n_words", "n_hit", "longest_match", "item_ids", "spans")
    }
    return unpack_rows(
        matches_df,
        docs,
        {**new_cols, "clean_text": F.coalesce("cut", F.col("row")[text_col])},
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
    *,
    max_hit_share: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from each text, preserving the input columns.

    Drops documents whose fraction of matched words exceeds ``max_hit_share``. Those without words are kept.
    """
    matches_df = _match_benchmark_items(docs, items, config, id_col, text_col).filter(
        F.col("n_hit") <= max_hit_share * F.col("n_words")
    )
    cleaned_row = F.col("row").withField(
        text_col, F.coalesce("cut", F.col("row")[text_col])
    )
    return unpack_rows(matches_df.withColumn("row", cleaned_row), docs)


def _match_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    packed_df = pack_rows(
        docs, *row_key(id_col, text_col), sanitize_utf8(text_col).alias("text")
    )
    no_prior_matches = F.lit(None).cast(_PRIOR_MATCHES_TYPE)
    with ScratchDir(docs.sparkSession) as scratch:
        automata_df = scratch.store(_compile_automata(items, config))
        *prior_groups, last_group = _plan_broadcast_groups(
            automata_df, config.broadcast_bytes
        )
        if not prior_groups:
            return _scan(packed_df, automata_df, last_group, no_prior_matches)
        findings = F.struct("longest_match", "item_ids", "spans").alias("findings")
        partial_dfs = [
            scratch.store(
                _scan(packed_df, automata_df, group, no_prior_matches)
                .filter("n_hit > 0")
                .select(*ROW_KEY, findings)
            )
            for group in prior_groups
        ]
        prior_matches_df = (
            reduce(DataFrame.union, partial_dfs)
            .groupBy(*ROW_KEY)
            .agg(F.collect_set("findings").alias("earlier"))
        )
        return _scan(
            packed_df.join(stored(prior_matches_df), ROW_KEY, "left"),
            automata_df,
            last_group,
            F.col("earlier"),
        )


def _compile_automata(items: DataFrame, config: DecontaminationConfig) -> DataFrame:
    """Hash the items into blocks and return one serialized automaton per block, with its size in bytes."""
    items = items.select(
        F.col("item_id").cast("string"), sanitize_utf8("text").alias("text")
    ).distinct()
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block_id = F.pmod(
        F.xxhash64("item_id", "text"), F.lit(n_bytes // config.compile_bytes + 1)
    )

    def compile_block(table: pa.Table) -> pa.Table:
        tokenized = _TokenizedTexts(table["text"].combine_chunks())
        words_by_item = pa.LargeListArray.from_arrays(
            tokenized.bounds, tokenized.values
        ).to_pylist()
        block_items = [
            BenchmarkItem(item_id, words, config.window(len(words)))
            for item_id, words in zip(table["item_id"].to_pylist(), words_by_item)
        ]
        serialized = cloudpickle.dumps(SuffixAutomaton(block_items))
        return pa.table(
            {
                "block": table["block"][:1],
                "size": [len(serialized)],
                "automaton": [serialized],
            }
        )

    grouped_items = (
        items.filter("text != ''").withColumn("block", block_id).groupBy("block")
    )
    return grouped_items.applyInArrow(
        compile_block, "block bigint, size bigint, automaton binary"
    )


def _plan_broadcast_groups(automata_df: DataFrame, max_bytes: int) -> list[list[int]]:
    """Group the ids of blocks that can be broadcast together. Always returns at least one group."""
    block_sizes = sorted(automata_df.select("block", "size").collect())
    groups = slices_by_size(np.array([row.size for row in block_sizes]), max_bytes)
    return [[row.block for row in block_sizes[group]] for group in groups] or [[]]


def _scan(
    packed_df: DataFrame,
    automata_df: DataFrame,
    block_ids: list[int],
    prior_matches_col: Column,
) -> DataFrame:
    serialized_automata = [
        bytes(row.automaton)
        for row in automata_df.filter(F.col("block").isin(block_ids)).collect()
    ]

    def scan_partition(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[list]:
        automata = [pickle.loads(serialized) for serialized in serialized_automata]
        for texts, prior_matches in batches:
            for chunk in slices_by_size(byte_sizes(texts)):
                yield _scan_texts(texts[chunk], prior_matches[chunk], automata)

    return add_arrow_columns(
        packed_df,
        [F.col("text"), prior_matches_col],
        _SCAN_RESULT_SCHEMA,
        scan_partition,
    )


class _TokenizedTexts:
    """Normalized words for a batch of texts. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array):
        self.block = TextBuffer(pc.ascii_lower(texts))
        self.starts, self.ends = self.block.runs(_WORD_BYTES[self.block.data])
        self.values = self.block.pieces(self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, self.block.bounds)


@dataclass
class _DocumentMatches:
    """Benchmark matches accumulated for one document."""

    longest_match: int = 0
    item_ids: set[str] = field(default_factory=set)
    word_ranges: list[tuple[int, int]] = field(default_factory=list)


def _scan_texts(
    texts: pa.Array, prior_matches: pa.Array, automata: list[SuffixAutomaton]
) -> list:
    tokenized = _TokenizedTexts(texts)
    n_words = np.diff(tokenized.bounds)
    word_to_row = np.repeat(np.arange(len(texts)), n_words)
    matches_by_row = defaultdict(_DocumentMatches)
    for row, findings in enumerate(prior_matches.to_pylist()):
        for finding in findings or ():
            matches_by_row[row].longest_match = max(
                matches_by_row[row].longest_match, finding["longest_match"]
            )
            matches_by_row[row].item_ids.update(finding["item_ids"])
            matches_by_row[row].word_ranges += [
                (span["first_word"], span["end_word"]) for span in finding["spans"]
            ]
    for automaton in automata:
        windows = set()
        for start, end, window, match_length in automaton.occurrences(
            tokenized.values, word_to_row
        ):
            row = int(word_to_row[start])
            matches_by_row[row].longest_match = max(
                matches_by_row[row].longest_match, match_length
            )
            matches_by_row[row].word_ranges.append(
                (start - tokenized.bounds[row], end - tokenized.bounds[row])
            )
            windows.add((row, window))
        for row, window in windows:
            matches_by_row[row].item_ids.update(automaton.items_with(window))
    results = [(0, 0, [], [], None)] * len(texts)
    for row, finding in matches_by_row.items():
        results[row] = _summarize_matches(texts[row].as_py(), row, tokenized, finding)
    return [n_words, *zip(*results)]


def _summarize_matches(
    text: str, row: int, tokenized: _TokenizedTexts, matches: _DocumentMatches
) -> tuple:
    starts, ends = merge_ranges(*np.array(matches.word_ranges).T)
    word_slice = slice(tokenized.bounds[row], tokenized.bounds[row + 1])
    span_offsets = (
        np.column_stack(
            [tokenized.starts[word_slice][starts], tokenized.ends[word_slice][ends - 1]]
        )
        - tokenized.block.bounds[row]
    )
    span_offsets = TextBuffer(pa.array([text])).code_points(
        np.zeros_like(span_offsets), span_offsets
    )
    clean_offsets = [0, *span_offsets.ravel().tolist(), len(text)]
    clean_text = "".join(
        text[start:end] for start, end in zip(clean_offsets[::2], clean_offsets[1::2])
    )
    spans = list(map(tuple, np.column_stack([starts, ends, span_offsets]).tolist()))
    return (
        int((ends - starts).sum()),
        matches.longest_match,
        sorted(matches.item_ids),
        spans,
        clean_text,
    )
