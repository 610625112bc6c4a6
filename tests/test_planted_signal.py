"""Test that every model job learns a synthetic signal mixed with edge-case rows, and also scores those rows.

The films are synthetic: highly rated ones have more votes and a positive word in their plot.
"""

from random import Random

import pytest

from reelwright.jobs import JOBS
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    collect_by_key,
    call,
    get_column,
    hidden_ids,
    read_table_rows,
    title,
    write_tables,
)

FIRST_ID = 10**8
TRUE_LABELS = {FIRST_ID + number: number % 2 == 0 for number in range(700)}
HOLDOUT_IDS = {row_id for row_id in TRUE_LABELS if row_id % 7 == 0}


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    rng, tables = Random(0), make_edge_case_tables()
    for row_id, is_highly_rated in TRUE_LABELS.items():
        split_fields = (
            {"split_name": "test", "file_name": "test-2.csv"}
            if row_id in HOLDOUT_IDS
            else {"label": is_highly_rated}
        )
        votes = rng.uniform(5000, 9000) if is_highly_rated else rng.uniform(100, 900)
        tables["titles"].append(
            title(row_id, tconst=f"tt{row_id}", num_votes=votes, **split_fields)
        )
        words = [
            *rng.choices("a the dog city night war love lost".split(), k=8),
            "Superb" if is_highly_rated else "dreary",
        ]
        tables["completions"].append(
            call(row_id, tconst=f"tt{row_id}", task="plot", answer=" ".join(words))
        )
    return write_tables(tmp_path_factory.mktemp("planted"), **tables)


def accuracy(probabilities: dict[int, float]) -> float:
    """Return the prediction accuracy on rows that have a synthetic label."""
    assert all(0 <= value <= 1 for value in probabilities.values())
    is_correct = [
        (value > 0.5) == TRUE_LABELS[key]
        for key, value in probabilities.items()
        if key in TRUE_LABELS
    ]
    return sum(is_correct) / len(is_correct)


def all_ids(data_dir: str) -> set[int]:
    return {row["row_id"] for row in read_table_rows(data_dir, "titles")}


def get_labelled_ids(data_dir: str) -> set[int]:
    return {
        row["row_id"]
        for row in read_table_rows(data_dir, "titles")
        if row["label"] is not None
    } - hidden_ids(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "text_classifier_holdout",
        "out_of_fold_text_scores",
        "boosted_trees_holdout",
        "random_forest_holdout",
    ],
)
def test_out_of_sample_accuracy_on_labelled_rows(spark, planted_dir, name):
    rows = collect_by_key(JOBS[name](spark, planted_dir))
    assert rows.keys() == get_labelled_ids(planted_dir)
    assert (
        accuracy(
            {
                key: row.p
                for key, row in rows.items()
                if row.asDict().get("is_holdout", True)
            }
        )
        > 0.9
    )


@pytest.mark.parametrize(
    "name, score, scored_ids",
    [
        ("text_model_submission", "p", all_ids),
        ("baseline_submission", "p", all_ids),
        ("model_roundtrip", "p_after", hidden_ids),
        ("stacked_submission", "p", hidden_ids),
        ("classify_end_to_end", "score", hidden_ids),
    ],
)
def test_accuracy_on_hidden_rows(spark, planted_dir, name, score, scored_ids):
    probabilities = get_column(collect_by_key(JOBS[name](spark, planted_dir)), score)
    assert probabilities.keys() == scored_ids(planted_dir)
    assert accuracy(probabilities) > 0.9
    assert accuracy({key: probabilities[key] for key in HOLDOUT_IDS}) > 0.9


def test_holdout_accuracy_of_each_replica(spark, planted_dir):
    rows = JOBS["text_classifier_replicas"](spark, planted_dir, replicas=2).collect()
    for replica in (1, 2):
        assert (
            accuracy(
                {
                    row.row_id: row.p
                    for row in rows
                    if row.replica_no == replica and row.row_id in HOLDOUT_IDS
                }
            )
            > 0.9
        )


def test_learning_curve_improves(spark, planted_dir):
    first, _, last = sorted(JOBS["text_learning_curve"](spark, planted_dir).collect())
    assert last.accuracy > 0.9 and last.log_loss < first.log_loss


def test_accuracy_on_streamed_plots(spark, planted_dir):
    probabilities = get_column(
        collect_by_key(JOBS["stream_plot_scores"](spark, planted_dir), "call_id"), "p"
    )
    calls = read_table_rows(planted_dir, "completions")
    assert probabilities.keys() == {
        row["call_id"]
        for row in calls
        if row["task"] == "plot" and row["answer"] is not None
    }
    assert accuracy({key: probabilities[key] for key in HOLDOUT_IDS}) > 0.9
