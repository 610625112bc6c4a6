"""Test that streaming results match batch results regardless of arrival order, micro-batch size and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark.sql import functions as F

from reelwright.jobs import JOBS
from reelwright.models.text import TextModel
from reelwright.sources.tables import read_table
from reelwright.streaming import final_tables_sql
from reelwright.streaming.calls import stream_lookup_upsert
from reelwright.streaming.running import TriggerConfig
from reelwright.streaming.scores import stream_plot_scores, stream_score_blend
from tests.awkward_tables import make_edge_case_tables, make_lookup_body
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    collect_by_key,
    call,
    get_column,
    delete_last_commit,
    rows_of,
    run_sql,
    read_table_rows,
    write_tables,
)


@pytest.mark.parametrize(
    "name", ["stream_lookup_upsert", "stream_call_failures", "stream_score_blend"]
)
def test_out_of_order_stream_matches_batch_after_crash(
    spark, awkward_dir, tmp_path, outputs, name
):
    tables = {
        table: Random(1).sample(rows, len(rows))
        for table, rows in make_edge_case_tables().items()
    }
    data_dir = write_tables(
        tmp_path / "data", **{table: rows[::2] for table, rows in tables.items()}
    )
    JOBS[name](
        spark, data_dir, outputs.folder.path, cadence=TriggerConfig(files_per_batch=1)
    )
    delete_last_commit(outputs.folder.path)
    for table, rows in tables.items():
        append_parquet_file(data_dir, table, rows[1::2])
    result_df = JOBS[name](spark, data_dir, outputs.folder.path)
    assert_same_rows(
        rows_of(result_df),
        run_sql(awkward_dir, getattr(final_tables_sql, name.upper())),
    )
    if keyed_table := {
        "stream_lookup_upsert": "film_responses",
        "stream_call_failures": "hourly_calls",
    }.get(name):
        assert_same_rows(rows_of(outputs.read_table(keyed_table)), rows_of(result_df))


def test_streamed_plot_scores_equal_batch_scores(spark, sample_dir, tmp_path, outputs):
    calls = read_table_rows(sample_dir, "completions")
    data_dir = write_tables(
        tmp_path / "data",
        titles=read_table_rows(sample_dir, "titles"),
        completions=calls[::2],
    )
    stream_plot_scores(spark, data_dir, outputs.folder.path)
    model = TextModel.load(spark, outputs.current("text_model"))
    delete_last_commit(outputs.folder.path)
    append_parquet_file(data_dir, "completions", calls)
    streamed_scores = get_column(
        collect_by_key(
            stream_plot_scores(spark, data_dir, outputs.folder.path), "call_id"
        ),
        "p",
    )

    plots_df = read_table(spark, sample_dir, "completions").filter(
        "task = 'plot' AND answer IS NOT NULL"
    )
    assert streamed_scores == dict(
        plots_df.select("call_id", model.score(spark, F.col("answer"))).collect()
    )
    assert min(streamed_scores.values()) < 0.2 and max(streamed_scores.values()) > 0.8


def test_completed_lines_are_evicted_from_blend_state(spark, tmp_path, outputs):
    model_line_pairs = [("a", 0), ("b", 0), ("a", 5000), ("b", 5000), ("a", 5001)]
    lines = [
        {"model_name": model, "file_name": "f", "line_no": line, "line_text": "0.75"}
        for model, line in model_line_pairs
    ]
    data_dir = write_tables(tmp_path / "data", score_lines=lines)
    blended_df = stream_score_blend(
        spark, data_dir, outputs.folder.path, weights={"a": 0.5, "b": 0.5}
    )
    assert sorted(blended_df.collect()) == [
        ("f", 0, 0.75, "True"),
        ("f", 5000, 0.75, "True"),
    ]
    state_df = spark.read.format("statestore").load(
        (outputs.folder / "blended_scores_progress").path
    )
    assert [row.value.groupState.scores for row in state_df.collect()] == [[0.75]]


def test_job_with_trigger_interval_runs_until_stopped(spark, tmp_path, outputs):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (
            outputs.folder / f"film_responses_progress/commits/{batch_id}"
        ).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    data_dir = write_tables(
        tmp_path / "data", lookup_calls=[call(1, tconst="tt1", body=make_lookup_body())]
    )
    with ThreadPoolExecutor() as pool:
        trigger = TriggerConfig(interval="1 second")
        future = pool.submit(
            stream_lookup_upsert, spark, data_dir, outputs.folder.path, cadence=trigger
        )
        try:
            wait_for_batch(0)
            append_parquet_file(
                data_dir,
                "lookup_calls",
                [call(2, tconst="tt1", body=make_lookup_body())],
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert [row.call_id for row in future.result().collect()] == [2]
