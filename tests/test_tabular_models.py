import math

import numpy as np
import pandas as pd
import pytest

from reelwright.models.linear import RIDGE_PENALTY, score_embeddings
from reelwright.models.tabular import boosted_trees
from reelwright.plans import tabular_models
from reelwright.plans.features_sql import TREE_FEATURES
from reelwright.plans.titles import random_split
from tests.support import (
    collect_by_key,
    get_column,
    copy_data_dir,
    expected_lines,
    read_file_lines,
    hidden_ids,
    accuracy_gain_over_majority_baseline,
    run_sql,
    read_table_rows,
    title,
    write_tables,
)


def compute_ridge_gradient(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the gradient of the L2-regularised logistic loss. The last weight is the intercept."""
    errors = 1 / (1 + np.exp(-x @ weights[:-1] - weights[-1])) - y
    return np.append(
        errors @ x / len(y) + 2 * RIDGE_PENALTY * weights[:-1], errors.mean()
    )


@pytest.mark.parametrize(
    "job", [tabular_models.boosted_trees_holdout, tabular_models.random_forest_holdout]
)
def test_tree_models_beat_baseline_without_label_leakage(
    spark, sample_dir, flipped_dir, held_out, outputs, job
):
    rows = collect_by_key(job(spark, sample_dir, outputs.folder.path))
    assert {key for key, row in rows.items() if row.is_holdout} == held_out.keys()
    assert accuracy_gain_over_majority_baseline(held_out, get_column(rows, "p")) > 0.1
    n_correct = sum(rows[key].prediction == label for key, label in held_out.items())
    assert outputs.read_report("holdout_report")["accuracy"] == pytest.approx(
        n_correct / len(held_out)
    )
    assert get_column(collect_by_key(job(spark, flipped_dir)), "p") == pytest.approx(
        get_column(rows, "p"), abs=1e-12
    )


@pytest.mark.parametrize(
    "labels", [[], [False] * 5, [True] * 5], ids=["none", "only false", "only true"]
)
def test_tree_models_handle_empty_or_single_class_training_data(
    spark, tmp_path, labels
):
    titles = [
        title(-1, split_name="test"),
        *(title(row_id, label=label) for row_id, label in enumerate(labels)),
    ]
    data_dir = write_tables(tmp_path, titles=titles)
    forest_scores_df = tabular_models.random_forest_holdout(spark, data_dir)
    assert [row.p for row in forest_scores_df.collect()] == [
        float(label) for label in labels
    ]
    p = collect_by_key(
        tabular_models.baseline_submission(
            spark, data_dir, learner=boosted_trees(maxIter=2)
        )
    )[-1].p
    assert (p > 0.5) == labels[0] if labels else p == 0.5


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_logistic_weights_minimise_regularised_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    odds_ratios = dict(tabular_models.logistic_weights(spark, data_dir).collect())
    train_pdf = pd.DataFrame(
        run_sql(
            data_dir,
            f"FROM ({TREE_FEATURES}) WHERE split_name = 'train' AND label IS NOT NULL",
        )
    )
    features_pdf = train_pdf.drop(columns=["row_id", "split_name", "label"])
    standardised = (
        ((features_pdf - features_pdf.mean()) / features_pdf.std()).fillna(0).to_numpy()
    )
    weights = np.log([odds_ratios.pop(term) for term in (*features_pdf, "intercept")])
    assert not odds_ratios
    assert compute_ridge_gradient(
        standardised, train_pdf["label"].to_numpy(), weights
    ) == pytest.approx(0, abs=1e-12)


def test_logistic_weights_are_empty_for_single_class_data(spark, tmp_path):
    assert tabular_models.logistic_weights(
        spark, write_tables(tmp_path, titles=[title(1, label=True)])
    ).isEmpty()


def test_embedding_scores_match_reference_gradient_descent(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(40, 2)).astype(np.float32).astype(float) * [4, 1]
    y = x[:, 0] > 1
    weights = np.zeros(3)
    for _ in range(30_000):
        weights -= 0.4 * compute_ridge_gradient(x, y, weights)

    invalid_rows = [
        (vector, True)
        for vector in (None, [1.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0])
    ]
    rows = [*zip(x.tolist(), y.tolist()), (x[0].tolist(), None), *invalid_rows]
    embeddings_df = spark.createDataFrame(
        rows, "embedding array<float>, target boolean"
    )
    expected = (1 / (1 + np.exp(-x @ weights[:-1] - weights[-1]))).tolist()
    actual = [
        row.p
        for row in score_embeddings(
            embeddings_df, "embedding", "target", size=2
        ).collect()
    ]
    assert actual[: -len(invalid_rows)] == pytest.approx(
        [*expected, expected[0]], rel=1e-9
    )
    assert set(actual[-len(invalid_rows) :]) == {None}
    assert {
        row.p
        for row in score_embeddings(
            embeddings_df.where("target"), "embedding", "target", 2
        ).collect()
    } == {None}


def test_leaderboard_ranks_six_model_families(spark, sample_dir):
    leaderboard = (
        tabular_models.model_leaderboard(spark, sample_dir).orderBy("rank_no").collect()
    )
    holdout_flags = [
        row.is_holdout for row in random_split(spark, sample_dir).collect()
    ]
    assert [row.rank_no for row in leaderboard] == [1, 2, 3, 4, 5, 6]
    assert leaderboard == sorted(
        leaderboard, key=lambda row: (-row.balanced_accuracy, row.family)
    )
    assert {(row.n_labelled, row.n_holdout) for row in leaderboard} == {
        (len(holdout_flags), sum(holdout_flags))
    }
    assert all(
        0.6 < row[metric] < 1
        for row in leaderboard
        for metric in ("accuracy", "balanced_accuracy", "f1", "roc_auc")
    )


def test_leaderboard_handles_extreme_values(spark, awkward_dir):
    assert all(
        0 <= row.roc_auc <= 1
        for row in tabular_models.model_leaderboard(spark, awkward_dir).collect()
    )


def test_baseline_scores_every_title_and_writes_hidden_split_predictions(
    spark, sample_dir, outputs
):
    rows = collect_by_key(
        tabular_models.baseline_submission(spark, sample_dir, outputs.folder.path)
    )
    holdout_flags = get_column(
        collect_by_key(random_split(spark, sample_dir)), "is_holdout"
    )
    row_ids = [row["row_id"] for row in read_table_rows(sample_dir, "titles")]
    assert get_column(rows, "is_holdout") == {
        key: holdout_flags.get(key) for key in row_ids
    }
    assert (
        accuracy_gain_over_majority_baseline(
            {key: row.label for key, row in rows.items() if row.is_holdout},
            get_column(rows, "p"),
        )
        > 0.1
    )
    hidden_predictions = {key: rows[key].prediction for key in hidden_ids(sample_dir)}
    assert read_file_lines(outputs.current("labels")) == expected_lines(
        sample_dir, hidden_predictions
    )
    assert outputs.read_report("holdout_report")["n_cases"] == sum(
        holdout_flags.values()
    )


def test_saved_model_reproduces_scores_without_training_data(
    spark, sample_dir, tmp_path, outputs
):
    rows = collect_by_key(
        tabular_models.model_roundtrip(spark, sample_dir, outputs.folder.path)
    )
    original_scores = get_column(rows, "p_before")
    assert rows.keys() == hidden_ids(sample_dir)
    assert get_column(rows, "p_after") == original_scores
    assert min(original_scores.values()) < 0.5 < max(original_scores.values())

    hidden_titles = [
        row for row in read_table_rows(sample_dir, "titles") if row["row_id"] in rows
    ]
    hidden_dir = copy_data_dir(sample_dir, tmp_path / "hidden", titles=hidden_titles)
    rescored_df = tabular_models.score_with_saved_model(
        spark.newSession(), hidden_dir, model_dir=outputs.folder.path
    )
    assert get_column(collect_by_key(rescored_df), "p") == original_scores
