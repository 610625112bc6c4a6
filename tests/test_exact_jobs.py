"""Tests that every job with a SQL equivalent returns the same rows as DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from reelwright.jobs import JOBS
from reelwright.operators import joins, positions, vocabulary
from reelwright.streaming import final_tables_sql
from tests.support import assert_same_rows, get_executed_plan, rows_of, run_sql


def get_sql_statement(name: str) -> str | None:
    sql_module_name = f"{JOBS[name].__module__}_sql"
    sql_module = (
        import_module(sql_module_name)
        if find_spec(sql_module_name)
        else final_tables_sql
    )
    return getattr(sql_module, name.upper(), None)


EXACT_JOBS = [name for name in JOBS if get_sql_statement(name)]

# Jobs that must return rows or run a fit step even on empty input.
JOBS_WITH_TOTALS = [
    "awards_agreement",
    "correlation_matrix",
    "credit_link_audit",
    "enrich_retry_rounds",
    "feature_table",
    "key_audit",
    "model_agreement",
    "plot_length_histogram",
    "score_file_sink",
    "shard_shapes",
    "top_correlated_genres",
]

# Together, these jobs cover every code path specific to large inputs.
JOBS_WITH_LARGE_INPUT_PATHS = [
    "append_delivered_titles",
    "attach_scores",
    "clean_delivered_titles",
    "enrich_retry_rounds",
    "ensemble_evaluation",
    "feature_table",
    "impute_and_scale_per_split",
    "person_label_rates",
    "retry_wait_audit",
    "score_file_audit",
    "tree_features",
]


def assert_matches_sql(spark, name: str, data_dir: str) -> None:
    result = JOBS[name](spark, data_dir)
    assert_same_rows(rows_of(result), run_sql(data_dir, get_sql_statement(name)))
    plan = get_executed_plan(result)
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", JOBS_WITH_TOTALS)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize("name", JOBS_WITH_LARGE_INPUT_PATHS)
def test_matches_sql_on_large_input_code_paths(
    spark, awkward_dir, settings, monkeypatch, name
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(joins, "MIN_SAMPLED_ROWS", 2)
    monkeypatch.setattr(positions, "BLOCK_BITS", 8)
    monkeypatch.setattr(vocabulary, "MAX_INLINE_TAGS", 3)
    assert_matches_sql(spark, name, awkward_dir)
