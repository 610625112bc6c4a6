import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelwright.llm.decontamination import (
    DecontaminationConfig,
    decontaminate,
    find_contamination,
)
from reelwright.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    collect_in_input_order,
    make_edge_case_documents,
    generate_text,
    words,
)

QUESTION = words("question", 30)
ITEMS = [
    (10, " ".join(QUESTION)),
    (9, ", ".join(QUESTION[5:20]).upper()),
    (9, "Two + two?"),
    (None, "la la la"),
    (7, generate_text("shared", 60)),
    (7, generate_text("shared", 60)),
    (6, "élan"),
    (5, None),
    (4, " ... "),
]
DOCS = [
    (1, "Ü: " + "-".join(QUESTION[4:16]) + "! Rest"),
    (2, " ".join(QUESTION[:9])),
    (3, " ".join(QUESTION[9:19])),
    (4, "TWO two two, and two"),
    *make_edge_case_documents(),
]


def make_items_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").withColumn(
        "block", F.lit("extra")
    )


@pytest.mark.parametrize(
    "limits",
    [
        DecontaminationConfig(),
        DecontaminationConfig(compile_bytes=250, broadcast_bytes=1),
    ],
    ids=["one read", "many"],
)
def test_contamination_matches_brute_force(spark, limits):
    result_df = find_contamination(
        make_documents_df(spark, DOCS).withColumn("N_HIT", F.lit("old")),
        make_items_df(spark, ITEMS),
        limits,
    )
    results = collect_in_input_order(
        result_df, "n_words", "n_hit", "item_ids", "longest_match", "clean_text"
    )
    assert [result[:3] for result in results] == brute_force.compute_contamination(
        DOCS, ITEMS
    )
    assert results[0] == (14, 12, ["10", "9"], 12, "Ü: ! Rest")
    assert [result[4] for result in results[1:6]] == [
        DOCS[1][1],
        "",
        ", and two",
        None,
        "",
    ]


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    filler = generate_text("filler", 40)
    docs_df = make_documents_df(
        spark,
        [
            (1, f"{filler} {' '.join(QUESTION)}."),
            (2, " ".join(QUESTION)),
            (3, filler),
            (4, None),
        ],
    )
    cleaned_df = decontaminate(docs_df, make_items_df(spark, ITEMS))
    assert cleaned_df.columns == docs_df.columns
    assert collect_in_input_order(cleaned_df, "doc_id", "text") == [
        (1, f"{filler} ."),
        (3, filler),
        (4, None),
    ]


def test_counts_matches_that_meet_item_coverage_threshold(spark):
    docs_df = make_documents_df(spark, [(1, "a b x"), (2, "x b c d x")])
    items_df = make_items_df(spark, [(1, "a b c d e f")])
    assert collect_in_input_order(
        find_contamination(docs_df, items_df, DecontaminationConfig(item_coverage=0.5)),
        "n_hit",
    ) == [(0,), (3,)]


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_items_df(spark, ITEMS)
        ).collect()
        == []
    )
    assert collect_in_input_order(
        find_contamination(
            make_documents_df(spark, DOCS[:1]), make_items_df(spark, [])
        ),
        "n_words",
        "n_hit",
    ) == [(14, 0)]


sequence_strategy = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(sequence_strategy, st.integers(1, 5)), max_size=4),
    sequence_strategy,
)
def test_automaton_finds_every_window_and_longest_match(item_specs, text):
    items = [
        BenchmarkItem(str(i), item_words, window)
        for i, (item_words, window) in enumerate(item_specs)
    ]
    automaton = SuffixAutomaton(items)
    item_texts = [b"".join(item.words) for item in items]
    occurrences = automaton.occurrences(
        pa.array(text, pa.large_binary()), np.zeros(len(text))
    )
    actual = {
        (start, end, item_id, size)
        for start, end, match_id, size in occurrences
        for item_id in automaton.items_with(match_id)
    }

    def longest_match_ending_at(end):
        return max(
            size
            for size in range(end + 1)
            if any(
                b"".join(text[end - size : end]) in item_text
                for item_text in item_texts
            )
        )

    assert actual == {
        (end - item.window, end, item.item_id, longest_match_ending_at(end))
        for item, item_text in zip(items, item_texts)
        for end in range(item.window, len(text) + 1)
        if b"".join(text[end - item.window : end]) in item_text
    }
