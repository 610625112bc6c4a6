from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelwright.llm.difference_cover import COVER, PERIOD, SuffixSorter
from reelwright.llm.repeated_spans import SpanSearchConfig, mark_repeated_spans
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    collect_in_input_order,
    make_edge_case_documents,
    generate_text,
)

SOURCE_TEXT = generate_text("source", 200, "south")
DIGITS = "".join(map(str, range(100, 140)))


def make_repeated_span_corpus():
    """Build 49- and 50-byte repeats, a repeat split across two documents, and texts sliced from a shared source."""
    rng = Random(0)
    docs = [
        (1, DIGITS * 2),
        (2, f"<{DIGITS[:49]}>"),
        (3, f"[{DIGITS[:50]}]"),
        (4, DIGITS[:30]),
        (5, DIGITS[30:60]),
    ]
    for _ in range(80):
        substrings = [
            SOURCE_TEXT[(start := rng.randrange(1000)) : start + rng.randrange(120)]
            for _ in range(4)
        ]
        docs.append((rng.randrange(10, 70), "".join(substrings * rng.randint(1, 2))))
    return docs + make_edge_case_documents()


@pytest.mark.parametrize(
    "search",
    [
        SpanSearchConfig(),
        SpanSearchConfig(chunk_bytes=2000, shard_bytes=50_000, hot_count=3),
        SpanSearchConfig(min_bytes=9, hot_count=9),
    ],
    ids=["default", "small chunks and hot anchors", "short windows"],
)
def test_removed_spans_match_brute_force(spark, search):
    docs = make_repeated_span_corpus()
    marked_df = mark_repeated_spans(
        make_documents_df(spark, docs).withColumn("spans", F.lit("old")), search
    )
    results = collect_in_input_order(
        marked_df, "n_bytes", "n_removed", "spans", "kept_bytes"
    )
    assert results == brute_force.repeated_spans(docs, search.min_bytes)
    if search.min_bytes == 50:
        assert [spans for _, _, spans, _ in results[:5]] == [[], [], [(1, 51)], [], []]


@pytest.mark.parametrize(
    "docs",
    [[], [(1, None), (2, "short")], [(1, DIGITS)]],
    ids=["empty", "short", "unique"],
)
def test_removes_nothing_without_repeated_spans(spark, docs):
    marked_df = mark_repeated_spans(make_documents_df(spark, docs))
    assert collect_in_input_order(marked_df, "n_removed", "clean_text") == [
        (0, text or "") for _, text in docs
    ]


def test_difference_cover_generates_every_residue():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


repeat_strategy = st.tuples(
    st.sampled_from([b"\0", b"a", b"ab", b"abc", b"\xff"]), st.integers(1, 90)
)


@settings(deadline=None, database=None)
@given(st.lists(repeat_strategy, max_size=6), st.integers(1, 3))
def test_concatenated_buckets_form_suffix_array(repeats, stride):
    data = b"".join(pattern * count for pattern, count in repeats) * 2
    positions = np.arange(0, len(data), stride)
    buckets = SuffixSorter(np.frombuffer(data, np.uint8)).buckets(
        positions, bucket_suffixes=20
    )
    assert [start for bucket in buckets for start in bucket] == sorted(
        positions, key=lambda start: data[start:]
    )
