"""Tests for personal data detection. All names, addresses and numbers are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelwright.llm.findings import find_rule_spans
from reelwright.llm.personal_data import (
    RULES,
    find_personal_data,
    fit_personal_data_model,
    label_by_rules,
)
from reelwright.llm.skip_chain import TokenGraph, SkipChainCRF
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    collect_in_input_order,
    make_edge_case_documents,
    generate_text,
    span_texts,
    words,
)


def make_text_with_repeated_name(seed, title="Dr."):
    """Return a name and a text with two distant mentions of it, only the first preceded by a title."""
    name = "".join(words(seed, 2, "north")).capitalize()
    return (
        name,
        f"{generate_text(seed, 30)} ask {title} {name} for {generate_text(-seed, 90)} and {name} said so",
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = Random(0), []
    for seed in range(1, 121):
        phone = f"+1 (555) {rng.randrange(100, 999)}-{rng.randrange(1000, 9999)}"
        ip_address = ".".join(str(rng.randrange(256)) for _ in range(4))
        texts += [
            make_text_with_repeated_name(seed)[1],
            make_text_with_repeated_name(seed + 200, "the")[1],
            f"{generate_text(seed, 40)} in {1900 + seed} version 2.{seed}",
        ]
        texts += [
            f"{generate_text(seed, 20)} {phone} {generate_text(-seed, 20)} u{seed}@example.org {generate_text(seed, 9)} {ip_address} end"
        ]
    return fit_personal_data_model(
        label_by_rules(
            make_documents_df(spark, [*enumerate(texts), *make_edge_case_documents()])
        )
    )


def get_model_spans(spark, model, texts):
    results = collect_in_input_order(
        find_personal_data(make_documents_df(spark, list(enumerate(texts))), model),
        "text",
        "spans",
    )
    return [span_texts(text, spans, False) for text, spans in results]


def test_label_propagates_to_distant_mention_of_unseen_name(spark, model):
    cases = [make_text_with_repeated_name(seed) for seed in range(1000, 1030)]
    texts = [text for _, text in cases]
    model_spans = get_model_spans(
        spark, model, texts + [text.replace("Dr.", "the") for text in texts]
    )
    assert (
        sum(
            spans == [("name", name)] * 2
            for spans, (name, _) in zip(model_spans, cases)
        )
        >= 27
    )
    assert not any(model_spans[30:])


def test_crf_detects_near_matches_missed_by_rules(spark, model):
    texts = [
        f"call +1 (555) 123-4567 or, {generate_text(1, 50)} just 123-4567 today",
        "at 310.20.133.41 now",
        generate_text(2, 300),
    ]
    assert get_model_spans(spark, model, texts) == [
        [("phone", "123-4567")],
        [("ip", "310.20.133.41")],
        [],
    ]


def test_preserves_rule_spans_on_edge_case_rows(spark, model):
    text = "“é” a.b@c.example 10.0.0.256 10.0.0.1 4111-1111 1111 1111, 4111111111111112 +49 (0)30.1234567"
    docs = [
        (1, text),
        (2, "9" * 100_000 + " @ " + "a" * 100_000 + " 1.2.3." + "0" * 5000),
        *make_edge_case_documents(),
    ]
    result_df = find_personal_data(
        make_documents_df(spark, docs).withColumn("spans", F.lit("old")), model
    )
    results = collect_in_input_order(result_df, "text", "spans", "redacted_text")
    assert span_texts(*results[0][:2], True) == [
        ("email", "a.b@c.example"),
        ("ip", "10.0.0.1"),
        ("phone", "+49 (0)30.1234567"),
    ]
    assert results[0][2].startswith("“é” [EMAIL] ")
    assert [span.kind for span in results[1][1] if span.by_rule] == ["ip"]
    assert all(redacted == text for text, spans, redacted in results if not spans)
    assert not any(span.by_rule for _, spans, _ in results[2:] for span in spans)


def test_model_fit_on_empty_input_only_applies_rules(spark):
    empty_model = fit_personal_data_model(label_by_rules(make_documents_df(spark, [])))
    assert find_personal_data(make_documents_df(spark, []), empty_model).collect() == []
    result_df = find_personal_data(
        make_documents_df(spark, [(1, "Dr. Ann 4111 1111 1111 1111 Ann")]), empty_model
    )
    assert collect_in_input_order(result_df, "redacted_text") == [
        ("Dr. Ann [CARD] Ann",)
    ]


@pytest.mark.parametrize(
    "skips, tolerance", [([], 0.005), ([(0, 3)], 0.05)], ids=["chain", "loop"]
)
def test_belief_propagation_matches_exact_marginals(skips, tolerance):
    rng = np.random.default_rng(0)
    crf = SkipChainCRF(3)
    crf.weights[:, :4], crf.pair_weights[:] = rng.normal(size=(3, 4)), rng.normal(
        0, 0.7, (2, 3, 3)
    )
    edges = [[(0, 1), (1, 2), (2, 3)], skips]
    exact = np.zeros((3, 4))
    for labels in product(range(3), repeat=4):
        pairwise_score = sum(
            crf.pair_weights[kind, labels[a], labels[b]]
            for kind in (0, 1)
            for a, b in edges[kind]
        )
        exact[labels, range(4)] += np.exp(
            crf.weights[labels, range(4)].sum() + pairwise_score
        )
    graph = TokenGraph(
        np.arange(4)[None],
        tuple(tuple(np.array(edge_list, int).reshape(-1, 2).T) for edge_list in edges),
    )
    assert np.allclose(crf.marginals(graph), exact / exact.sum(axis=0), atol=tolerance)


pieces = [
    "a",
    "@",
    ".",
    "_",
    "b.c",
    "+",
    "-",
    " ",
    "(",
    "0",
    "25",
    "256",
    "1.2.",
    "4111",
    "1111",
    "000000",
    "é",
    "٣",
]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(pieces), max_size=25).map("".join))
def test_rules_match_reference_regexes(text):
    spans = find_rule_spans(pa.array([text]), RULES)[0]
    assert sorted(span[:3] for span in spans) == sorted(
        brute_force.personal_spans(text)
    )
