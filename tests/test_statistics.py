"""Test correlations, classifier metrics and approximate statistics against directly computed values."""

from bisect import bisect_left, bisect_right
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelwright.operators import metrics, profiling
from reelwright.operators.correlation import pairwise_correlations
from reelwright.plans.answers_sql import ENRICH_PLOTS_AWARDS
from reelwright.plans.profiles import approx_column_quantiles, approx_key_audit
from reelwright.plans.titles_sql import TITLES_WITH_NUMBERS
from tests.support import run_sql, read_table_rows


def test_correlations_skip_nulls_per_pair(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = np.random.default_rng(0)
    x = np.sort(rng.normal(size=200))
    large_values = 2e9 + np.round(3 * x + rng.normal(size=200))
    pdf = pd.DataFrame({"x": x, "far": large_values, "constant": 0.1, "none": np.nan})
    pdf["late"] = np.where(x > 0.5, rng.normal(size=200), np.nan)
    pdf["constant_where_late"] = np.where(x > 0.5, 0.1, x)
    variables = {name: F.col(name) for name in pdf}
    pairs = pairwise_correlations(
        spark.createDataFrame(pdf).coalesce(3), variables
    ).collect()
    assert sorted((row.name_a, row.name_b) for row in pairs) == sorted(
        product(pdf, repeat=2)
    )
    for a, b, n_pairs, correlation in pairs:
        complete_pairs = pdf[[a, b]].dropna().to_numpy()
        assert n_pairs == len(complete_pairs)
        if len(complete_pairs) and np.ptp(complete_pairs, axis=0).all():
            assert correlation == pytest.approx(
                np.corrcoef(complete_pairs.T)[0, 1], abs=1e-7
            )
        else:
            assert correlation is None


def test_roc_auc_matches_pairwise_computation(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(0)
    labels = rng.random(600) < 0.4
    noisy_scores = rng.normal(size=600) + labels
    scores_by_model = {
        "distinct": noisy_scores,
        "tied": np.round(noisy_scores),
        "constant": np.zeros(600),
    }
    rows = [
        (name, bool(y), float(p))
        for name, scores in scores_by_model.items()
        for y, p in zip(labels, scores)
    ]
    predictions_df = spark.createDataFrame(
        [*rows, ("one class", True, 0.5)], "model string, label boolean, p double"
    )
    expected = {"one class": None}
    for name, scores in scores_by_model.items():
        expected[name] = (
            np.mean(np.sign(scores[labels][:, None] - scores[~labels]) + 1) / 2
        )
    actual = {
        row.model: row.roc_auc
        for row in metrics.score_metrics(predictions_df, ["model"], "p").collect()
    }
    assert actual == pytest.approx(expected)


def test_class_metrics_match_hand_computed_values(spark):
    pairs = [(True, True), (True, True), (False, True), (False, False)]
    predictions_df = spark.createDataFrame(pairs, "label boolean, guess boolean")
    report = metrics.compute_holdout_metrics(predictions_df, F.col("guess"))
    assert report["accuracy"] == 0.75
    assert [cell["n_cases"] for cell in report["confusion_matrix"]] == [1, 1, 0, 2]
    assert list(report["class_scores"][1].values()) == [
        "1",
        pytest.approx(2 / 3),
        1.0,
        0.8,
        2,
    ]


def test_missing_class_has_zero_f1_score(spark):
    report = metrics.compute_holdout_metrics(
        spark.createDataFrame([(True,)], "label boolean"), F.lit(True)
    )
    assert [row["f1_score"] for row in report["class_scores"]] == [0.0, 1.0, 0.5, 1.0]


def test_probability_threshold_is_inclusive(spark):
    predictions_df = spark.createDataFrame(
        [(True, percent / 100) for percent in range(101)], "label boolean, p double"
    )
    counts = metrics.threshold_counts(predictions_df, [], F.col("p")).collect()
    assert {row.threshold_pct: row.true_pos for row in counts} == {
        percent: 101 - percent for percent in range(101)
    }


@pytest.mark.parametrize(
    "values, counts",
    [([0, 9, 10, 40, None], [2, 1, 0, 1]), ([5, 5], [2]), ([None], [])],
)
def test_histogram_edges(spark, values, counts):
    bins_df = profiling.histogram(
        spark.createDataFrame([(value,) for value in values], "x int"), "x", 4
    )
    assert [row.n_values for row in sorted(bins_df.collect())] == counts


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    audit = approx_key_audit(spark, data_dir).collect()
    assert len(audit) == 7
    for row in audit:
        table, column = row.id_column.split(".")
        ids = [entry[column] for entry in read_table_rows(data_dir, table)]
        assert (row.n_rows, row.n_null) == (len(ids), ids.count(None))
        assert row.approx_distinct == pytest.approx(len(set(ids) - {None}), rel=0.05)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    join_sql = f"({TITLES_WITH_NUMBERS}) JOIN ({ENRICH_PLOTS_AWARDS}) USING (row_id)"
    titles = run_sql(data_dir, f"SELECT *, length(plot) AS plot_length FROM {join_sql}")
    quantiles = approx_column_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 3 * 4 * 5
    for split, measure, percent, n_values, estimate in quantiles:
        values = sorted(
            row[measure]
            for row in titles
            if row["split_name"] == split and row[measure] is not None
        )
        target_rank = percent / 100 * n_values
        tolerance = 0.005 * n_values + 1
        assert n_values == len(values) and estimate in values
        assert (
            bisect_left(values, estimate) + 1 - tolerance
            <= target_rank
            <= bisect_right(values, estimate) + tolerance
        )
