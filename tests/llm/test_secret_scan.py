"""All credentials in these tests are fake, generated from random characters."""

import string
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelwright.llm.findings import find_rule_spans
from reelwright.llm.secret_scan import RULES, find_secrets, fit_secret_model
from reelwright.llm.state_merging import infer_automaton
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    collect_in_input_order,
    make_edge_case_documents,
    generate_text,
    span_texts,
)


def key(
    seed, prefix="demo_", characters=string.ascii_letters + string.digits, length=30
):
    return prefix + "".join(Random(seed).choices(characters, k=length))


def test_format_learned_from_assignments_is_detected_in_free_text(spark):
    docs = [
        (doc_id, f'{generate_text(doc_id, 80)} API_KEY: "{key(doc_id)}"')
        for doc_id in range(60)
    ]
    docs += [
        (
            doc_id,
            f"é {key(doc_id)}. {generate_text(doc_id, 80)} /get?k={key(-doc_id * 7)}",
        )
        for doc_id in range(60, 100)
    ]
    docs += [
        (100, f"{'e' * 35} {'ingshouthedlyoneast' * 2:.35} {'1234567' * 5}"),
        *make_edge_case_documents(),
    ]
    docs_df = make_documents_df(spark, docs).withColumn("spans", F.lit("old"))
    results = collect_in_input_order(
        find_secrets(docs_df, fit_secret_model(docs_df)),
        "text",
        "spans",
        "redacted_text",
    )
    model_findings = [span_texts(text, spans, False) for text, spans, _ in results]
    expected_findings = [
        [("assign", key(doc_id)), ("assign", key(-doc_id * 7))]
        for doc_id in range(60, 100)
    ]
    assert (
        sum(
            actual == expected
            for actual, expected in zip(model_findings[60:], expected_findings)
        )
        >= 36
    )
    assert not any(model_findings[:60] + model_findings[100:])
    for text, spans, redacted in results:
        assert [span[:3] for span in spans if span.by_rule] == brute_force.secret_spans(
            text
        )
        assert spans or redacted == text
    assert results[0][2].endswith(' [ASSIGN]"')


def test_model_learns_secret_kinds_from_labelled_credentials(spark):
    tickets = [
        key(seed, "TKT-", string.ascii_uppercase + string.digits, 16)
        for seed in range(101)
    ]
    labelled = [("ticket", ticket) for ticket in tickets[1:]] + [
        (None, tickets[1]),
        ("ticket", None),
        ("rare", key(1)),
    ]
    docs_df = make_documents_df(
        spark,
        [(1, f"{generate_text(1, 200)} {tickets[0]} {tickets[0][::-1]} {key(2)}")],
    )
    model = fit_secret_model(
        docs_df, spark.createDataFrame(labelled, "kind string, value string")
    )
    [(text, spans)] = collect_in_input_order(
        find_secrets(docs_df, model), "text", "spans"
    )
    assert span_texts(text, spans, False) == [("ticket", tickets[0])]


def test_only_rules_apply_when_model_is_fit_on_empty_table(spark):
    model = fit_secret_model(make_documents_df(spark, []))
    assert find_secrets(make_documents_df(spark, []), model).collect() == []
    docs_df = make_documents_df(
        spark, [(1, f"🔑 token = '{'0a' * 12}' AKIA{'X' * 16} secret=short {key(1)}")]
    )
    [(spans, redacted)] = collect_in_input_order(
        find_secrets(docs_df, model), "spans", "redacted_text"
    )
    assert [span[:3] for span in spans] == [
        ("assign", 2, 35),
        ("hex", 11, 35),
        ("access", 37, 57),
    ]
    assert redacted == f"🔑 [ASSIGN]' [ACCESS] secret=short {key(1)}"


def test_state_merging_yields_small_automaton_and_preserves_prefix():
    automaton = infer_automaton(
        key(seed, "id_", "0123456789abcdef") for seed in range(300)
    )
    assert len(automaton.successors) < 12
    assert np.allclose((2**automaton.log_odds).sum(axis=1), 1)
    data = np.frombuffer(b"id_00ff17di_00ff17", np.uint8)
    valid_score, swapped_score = automaton.log_likelihood(
        data, np.array([0, 9]), np.array([9, 18])
    )
    assert valid_score > swapped_score + 15


pieces = [
    "Token",
    "api_\N{KELVIN SIGN}ey",
    "apikey",
    "AKIA",
    "A1B2C3D4",
    "0123abcd",
    *"=: 'é.\n",
]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(pieces), max_size=25).map("".join))
def test_rule_spans_match_brute_force(text):
    assert sorted(
        span[:3] for span in find_rule_spans(pa.array([text]), RULES)[0]
    ) == sorted(brute_force.secret_spans(text))
