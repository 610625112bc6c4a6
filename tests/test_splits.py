import math

import numpy as np
import pytest

from reelwright.operators.splits import (
    exact_holdout_condition,
    assign_group_fold,
    random_holdout_condition,
    shuffle_and_split,
)
from reelwright.plans.titles import random_split, shuffled_split
from tests.support import collect_by_key, read_table_rows


def get_labelled_rows(data_dir):
    rows = read_table_rows(data_dir, "titles")
    return {
        row["row_id"]: row
        for row in rows
        if row["split_name"] == "train" and row["label"] is not None
    }


@pytest.mark.parametrize(
    "n_rows, share, n_train",
    [(0, 0.8, 0), (1, 0.8, 0), (11, 0.8, 8), (100, 0.29, 29), (9, 1, 9)],
)
def test_exact_split_sizes(spark, n_rows, share, n_train):
    df = spark.range(n_rows)
    assert (
        shuffle_and_split(df, "id", share, seed=1).filter("NOT is_holdout").count()
        == n_train
    )
    assert (
        df.filter(~exact_holdout_condition(df, "id", share, seed=1)).count() == n_train
    )


def test_exact_holdout_condition_matches_shuffle_and_split(spark):
    df = spark.range(-50_000, 50_001)
    shuffled_df = shuffle_and_split(df, "id", 0.8, seed=1)
    assert shuffled_df.filter(
        shuffled_df.is_holdout != exact_holdout_condition(df, "id", 0.8, seed=1)
    ).isEmpty()


def test_shuffle_depends_only_on_seed_and_keys(spark):
    def get_positions(df, seed):
        return dict(
            shuffle_and_split(df, "id", 0.8, seed).select("id", "pos").collect()
        )

    baseline = get_positions(spark.range(300), seed=1)
    assert get_positions(spark.range(299, -1, -1).repartition(5), seed=1) == baseline
    assert get_positions(spark.range(300), seed=2) != baseline


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_shuffled_split_permutes_the_labelled_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = collect_by_key(shuffled_split(spark, data_dir))
    expected = get_labelled_rows(data_dir)
    n = len(expected)
    assert {key: row.label for key, row in rows.items()} == {
        key: row["label"] for key, row in expected.items()
    }
    positions = [rows[key].pos for key in sorted(rows)]
    assert sorted(positions) == list(range(n))
    assert all(row.is_holdout == (row.pos >= n * 4 // 5) for row in rows.values())
    assert abs(np.corrcoef(positions, range(n))[0, 1]) < 5 / math.sqrt(n)


def test_random_split_holds_out_a_third_of_every_file_and_label(spark, sample_dir):
    rows = collect_by_key(random_split(spark, sample_dir))
    titles = get_labelled_rows(sample_dir)
    assert rows.keys() == titles.keys()
    for column in ("split_name", "file_name", "label"):
        for value in {title[column] for title in titles.values()}:
            holdout_flags = [
                rows[key].is_holdout
                for key, title in titles.items()
                if title[column] == value
            ]
            assert (
                abs(sum(holdout_flags) - 0.33 * len(holdout_flags))
                <= 2 * math.sqrt(len(holdout_flags)) + 1
            )


def test_split_assignment_is_stable_as_table_grows(spark):
    small_holdout, large_holdout = (
        set(
            spark.range(n)
            .filter(random_holdout_condition("id", 0.33, seed=1))
            .collect()
        )
        for n in (100, 1000)
    )
    assert small_holdout == {row for row in large_holdout if row.id < 100}


def test_folds_keep_groups_together_and_distribute_null_keys(spark):
    df = spark.range(2000).selectExpr("id", "IF(id < 1000, id % 50, NULL) AS film")
    folds = (
        df.select("film", assign_group_fold("film", "id", 5, seed=1).alias("fold"))
        .distinct()
        .collect()
    )
    assert sorted(row.fold for row in folds if row.film is None) == [0, 1, 2, 3, 4]
    assert len(folds) == 5 + 50
