"""Test that iterative estimators train on all examples in a small number of partitions, using synthetic titles."""

import pytest
from pyspark.ml.classification import GBTClassifier, LinearSVC, LogisticRegression

from reelwright.models import passes
from reelwright.models.tabular import boosted_trees
from reelwright.plans import ensembles, tabular_models
from tests.support import title, write_tables


@pytest.fixture
def scattered_dir(tmp_path, settings):
    """Return a data directory with 200 labelled titles, configured to be split into 16 partitions."""
    settings({passes.ROWS_PER_TASK_SETTING: "13"})
    titles = [title(row_id, label=row_id % 2 == 1) for row_id in range(200)]
    return write_tables(
        tmp_path,
        titles=[*titles, title(200, split_name="test", file_name="test-1.csv")],
    )


@pytest.fixture
def fits(monkeypatch):
    """Record the partition count and row count of each fit() call on an iterative estimator."""
    fit_calls = []
    for estimator_cls in (GBTClassifier, LinearSVC, LogisticRegression):

        def record_fit(estimator, train_df, original_fit=estimator_cls.fit):
            fit_calls.append((train_df.rdd.getNumPartitions(), train_df.count()))
            return original_fit(estimator, train_df)

        monkeypatch.setattr(estimator_cls, "fit", record_fit)
    return fit_calls


def test_solver_partitions_scale_with_row_count_regardless_of_input_order(
    spark, monkeypatch
):
    monkeypatch.setattr(passes, "ROWS_PER_SOLVER_TASK", 100)

    def get_partition_assignments(n_rows: int, n_partitions: int) -> list:
        df = passes.partition_for_solver(
            spark.range(n_rows, numPartitions=n_partitions), "id", n_rows
        )
        return df.selectExpr("spark_partition_id() AS task", "id").collect()

    for n_rows, n_partitions, expected_tasks in [
        (300, 3, 3),
        (300, 40, 12),
        (2000, 40, 20),
    ]:
        rows = get_partition_assignments(n_rows, n_partitions)
        assert len({row.task for row in rows}) == expected_tasks
        assert sorted(row.id for row in rows) == list(range(n_rows))
    assert get_partition_assignments(2000, 40) == get_partition_assignments(2000, 23)
    unkeyed_df = passes.partition_for_solver(
        spark.range(300, numPartitions=40), "row_id", 300
    )
    assert (unkeyed_df.rdd.getNumPartitions(), unkeyed_df.count()) == (12, 300)


def test_model_selection_limits_training_partitions(spark, scattered_dir, fits):
    ensembles.choose_best_submission(
        spark, scattered_dir, learner=boosted_trees(maxIter=1)
    )
    assert fits == [(12, 160)] * 3


def test_stacking_limits_training_partitions_in_holdout_and_final_fits(
    spark, scattered_dir, fits
):
    ensembles.stacked_submission(spark, scattered_dir, learner=boosted_trees(maxIter=1))
    assert sorted(fits) == [(12, 160), (12, 200)]


def test_boosted_trees_holdout_limits_training_partitions(spark, scattered_dir, fits):
    tabular_models.boosted_trees_holdout(spark, scattered_dir)
    assert fits == [(12, 160)]


def test_model_roundtrip_limits_training_partitions(spark, scattered_dir, fits):
    [row] = tabular_models.model_roundtrip(spark, scattered_dir).collect()
    assert fits == [(12, 200)]
    assert row.p_before == row.p_after


def test_model_leaderboard_limits_training_partitions(spark, scattered_dir, fits):
    row = tabular_models.model_leaderboard(spark, scattered_dir).first()
    assert fits == [(12, 200 - row.n_holdout)] * 3


def test_classify_end_to_end_limits_training_partitions(spark, scattered_dir, fits):
    ensembles.classify_end_to_end(spark, scattered_dir)
    assert fits == [(12, 200)]


def test_saved_blend_limits_training_partitions(spark, scattered_dir, fits):
    [row] = ensembles.score_with_saved_blend(spark, scattered_dir).collect()
    assert fits == [(12, 200)]
    assert row.score == pytest.approx(row.score_before, abs=1e-12)
