import pytest
from pyspark.sql import functions as F

from reelwright.llm.language_id import (
    fit_language_model,
    identify_languages,
    keep_known_languages,
)
from tests.llm.corpora import (
    make_documents_df,
    collect_in_input_order,
    make_edge_case_documents,
    generate_text,
)

# The "nn" label covers two scripts, and "island" has no labelled training data.
LABELS = {"north": "nn", "east": "nn", "south": "ss", "west": "ww"}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 5 + 3 * seed, language), label)
        for seed in range(50)
        for language, label in LABELS.items()
    ]
    mislabelled_rows = [
        (generate_text(seed, 200, "west"), "ss") for seed in range(100, 112)
    ]
    invalid_rows = [(None, "xx"), ("123", "xx"), (generate_text(1, 50, "island"), None)]
    return fit_language_model(
        spark.createDataFrame(
            rows + rows[:9] + mislabelled_rows + invalid_rows, LABELLED_SCHEMA
        )
    )


def test_predicts_language_of_unseen_texts(spark, model):
    cases = [
        (generate_text(seed, 4 + seed % 90, language), label)
        for seed in range(500, 560)
        for language, label in LABELS.items()
    ]
    predictions_df = identify_languages(
        make_documents_df(spark, [(0, text) for text, _ in cases]), model
    )
    assert collect_in_input_order(predictions_df, "lang_pred", "rejected") == [
        (label, False) for _, label in cases
    ]
    assert [
        (language.name, len(language.centroids) > 1) for language in model.languages
    ] == [("nn", True), ("ss", True), ("ww", True)]


def test_texts_far_from_every_centroid_are_rejected(spark, model):
    docs_df = make_documents_df(
        spark,
        [
            (1, generate_text(1, 80, "island")),
            (2, "αβγ δεζ ηθι " * 20),
            (3, generate_text(700, 80)),
            (4, None),
        ],
    )
    assert collect_in_input_order(identify_languages(docs_df, model), "rejected") == [
        (True,),
        (True,),
        (False,),
        (True,),
    ]
    filtered_df = keep_known_languages(docs_df, model)
    assert (filtered_df.columns, collect_in_input_order(filtered_df, "doc_id")) == (
        docs_df.columns,
        [(3,)],
    )


def test_handles_edge_case_rows(spark, model):
    docs = [
        *make_edge_case_documents(),
        (1, generate_text(1, 200, "south") + generate_text(2, 9000, "north")),
    ]
    predictions_df = identify_languages(
        make_documents_df(spark, docs).withColumn("score", F.lit("old")), model
    )
    results = collect_in_input_order(predictions_df, "lang_pred", "score", "rejected")
    assert results[:5] == [("und", 0.0, True)] * 5
    assert all(
        label in LABELS.values() and 0 <= score <= 1 for label, score, _ in results[5:]
    )
    assert results[5] == results[7] == results[8] == results[10]
    assert results[-1][0] == "nn"


def test_handles_empty_inputs(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    empty_model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "word"), (2, "")]), empty_model
    )
    assert collect_in_input_order(predictions_df, "lang_pred", "score", "rejected") == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]
