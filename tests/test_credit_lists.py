"""Tests that credit list joins are correct under key skew and do not reshuffle the titles."""

import pytest
from pyspark.sql import DataFrame

from reelwright.operators import joins
from reelwright.operators.checks import DataCheckError
from reelwright.plans import credits
from reelwright.plans.credits_sql import CLEAN_TITLES_WITH_CREDITS
from reelwright.storage import checkpoint
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    get_executed_plan,
    rows_of,
    run_sql,
    read_table_rows,
    title,
    write_tables,
)

# All film and person ids are synthetic.
FILM_IDS = [None, "", "\\N", *(f"tt{i}" for i in range(60))]
PERSON_IDS = ["nm2", None, "nm1", "\\N", "nm2"]

# Case name -> (film ids of extra titles, film ids of extra credits).
SKEW_CASES = {
    "even": ([], []),
    "null titles": ([None] * 50, []),
    "null credits": ([], [None] * 50),
    "unknown film": ([], ["unknown"] * 50),
    "hot on both sides": (["tt1", "tt59", None] * 50, ["tt1", "tt2"] * 50),
}


@pytest.fixture(autouse=True)
def planned_as_if_large(settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)


def write_skewed_tables(data_dir, skew: str) -> str:
    """Write the tables for a skew case, including duplicate film ids, films without credits and duplicate credits."""
    extra_title_ids, extra_credit_ids = SKEW_CASES[skew]
    titles = [
        title(i, tconst=film_id)
        for i, film_id in enumerate([*FILM_IDS, *FILM_IDS[:6], *extra_title_ids])
    ]

    def make_credits(role: str, film_ids: list) -> list[dict]:
        indexed_ids = enumerate([*film_ids, *film_ids, "unknown", *extra_credit_ids])
        rows = [
            {"entry_no": -i, "movie": film_id, role: PERSON_IDS[i % len(PERSON_IDS)]}
            for i, film_id in indexed_ids
        ]
        return rows + rows[:9]

    writing = make_credits("writer", FILM_IDS[:41])
    directing = make_credits("director", FILM_IDS[20:52])
    return write_tables(data_dir, titles=titles, writing=writing, directing=directing)


def last_stage_reads_a_shuffle(executed_df: DataFrame) -> bool:
    leaves = (
        executed_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
    )
    return any(
        leaves.apply(index).nodeName() == "ShuffleQueryStage"
        for index in range(leaves.size())
    )


@pytest.mark.parametrize("skew", SKEW_CASES)
def test_credit_lists_and_id_counts_are_exact(spark, tmp_path, outputs, skew):
    data_dir = write_skewed_tables(tmp_path, skew)
    result = credits.clean_titles_with_credits(spark, data_dir, outputs.folder.path)
    assert_same_rows(rows_of(result), run_sql(data_dir, CLEAN_TITLES_WITH_CREDITS))
    ids = [row["tconst"] for row in read_table_rows(data_dir, "titles")]
    counts = {"total": len(ids), "distinct": len(set(ids))}
    assert outputs.read_report("id_counts") == {
        "titles": counts,
        "with_writers": counts,
        "with_directors": counts,
    }


@pytest.mark.parametrize("skew", ["even", "null titles", "null credits"])
def test_non_skewed_keys_are_not_reshuffled_or_salted(
    spark, tmp_path, monkeypatch, skew
):
    checkpointed_dfs = []
    monkeypatch.setattr(
        credits, "checkpoint", lambda df: checkpointed_dfs.append(df) or checkpoint(df)
    )
    credits.clean_titles_with_credits(spark, write_skewed_tables(tmp_path, skew))
    non_skewed_df, *skewed_dfs = (
        df for df in checkpointed_dfs if "directors" in df.columns
    )
    assert not last_stage_reads_a_shuffle(non_skewed_df)
    assert "_salt" not in get_executed_plan(non_skewed_df)
    assert ["_salt" in get_executed_plan(df) for df in skewed_dfs] == (
        [True] if skew == "null titles" else []
    )


def test_join_fanout_on_hot_key_fails_the_job(spark, tmp_path, monkeypatch):
    def build_lists_with_duplicate_key(*args, build=credits.ordered_lists):
        return build(*args).union(build(*args).filter("tconst = 'tt1'"))

    monkeypatch.setattr(credits, "ordered_lists", build_lists_with_duplicate_key)
    with pytest.raises(DataCheckError):
        credits.clean_titles_with_credits(
            spark, write_skewed_tables(tmp_path, "hot on both sides")
        )


def test_cache_is_released_and_rerun_reads_new_rows(spark, tmp_path):
    data_dir = write_skewed_tables(tmp_path, "even")
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    credits.clean_titles_with_credits(spark, data_dir)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before

    append_parquet_file(data_dir, "titles", [title(1000, tconst="unknown")])
    result = credits.clean_titles_with_credits(spark, data_dir)
    assert_same_rows(rows_of(result), run_sql(data_dir, CLEAN_TITLES_WITH_CREDITS))
