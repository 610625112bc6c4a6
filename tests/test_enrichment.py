"""Tests for live clients, restarts and retries. All clients, responses and credentials are fake."""

import time
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelwright.operators.services import (
    RateLimitConfig,
    ResponseStore,
    create_client_service,
    create_replay_service,
)
from reelwright.outputs import OutputStore
from reelwright.plans.answers import (
    enrich_client_restart,
    enrich_plots_awards,
    enrich_resumable,
    enrich_with_client,
    store_new_answers,
)
from reelwright.plans.call_audits import enrichment_coverage
from reelwright.plans.lookups import (
    award_keyword_flag,
    enrich_lookup,
    enrich_retry_rounds,
)
from reelwright.sources.tables import read_table
from tests.awkward_tables import make_lookup_body
from tests.support import (
    append_parquet_file,
    collect_by_key,
    call,
    read_table_rows,
    title,
    write_tables,
)


@pytest.fixture
def calls(tmp_path):
    """Create a directory where clients running on executors write one file per call."""
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()
    return calls_dir


def logged(calls_dir: Path) -> list[str]:
    return sorted(file.read_text() for file in calls_dir.iterdir())


def test_prompts_are_deduplicated_and_failures_are_isolated(spark, tmp_path, calls):
    def client(prompt, max_tokens, **kwargs):
        (calls / uuid.uuid4().hex).write_text(prompt)
        if "Cursed" in prompt and max_tokens == 128:
            raise PermissionError("key=made-up-secret was refused")
        return "A\nplot" if max_tokens == 128 else "Yes."

    titles = [
        title(i, primary_title=name)
        for i, name in enumerate(["Twin", "Twin", "Cursed", None])
    ]
    data_dir = write_tables(tmp_path / "data", titles=titles)
    output_dir = str(tmp_path / "out")
    result = enrich_with_client(
        spark, data_dir, output_dir, client=client, pacing=RateLimitConfig(chunks=2)
    )
    expected = [
        (0, "A plot", 1, 0),
        (1, "A plot", 1, 0),
        (2, None, 1, 1),
        (3, "A plot", 1, 0),
    ]
    assert sorted(result.collect()) == sorted(result.select("*").collect()) == expected
    assert len(logged(calls)) == len(set(logged(calls))) == 6

    assert (
        sorted(enrich_with_client(spark, data_dir, output_dir, client=client).collect())
        == expected
    )
    assert len(logged(calls)) == 7
    stored_rows = spark.read.parquet(
        f"{output_dir}/model_replies", recursiveFileLookup=True
    ).collect()
    assert {row.error for row in stored_rows} == {None, "PermissionError"}
    assert "made-up-secret" not in str(stored_rows)


def test_rate_limit_applies_across_all_tasks(spark):
    service = create_client_service(
        lambda _: str(time.time()),
        ["id"],
        RateLimitConfig(calls_per_second=20, tasks=4),
    )
    timestamps = sorted(float(row.reply) for row in service(spark.range(40)).collect())
    assert all(
        later - earlier >= 0.95
        for earlier, later in zip(timestamps, timestamps[20 + 3 :])
    )


def test_task_backs_off_after_failure(spark, calls):
    def client(_):
        (calls / uuid.uuid4().hex).write_text(str(time.time()))
        raise TimeoutError

    create_client_service(
        client, ["id"], RateLimitConfig(failure_wait_seconds=0.5, tasks=1)
    )(spark.range(2)).collect()
    first, second = sorted(map(float, logged(calls)))
    assert second - first >= 0.5


def test_non_string_responses_count_as_failures(spark):
    result = create_client_service(lambda i: ["", None, 7, "\ud83d"][i], ["id"])(
        spark.range(4)
    )
    expected = [
        (0, "", None),
        (1, None, "NoReply"),
        (2, None, "AttributeError"),
        (3, "?", None),
    ]
    assert sorted(result.collect()) == expected


def test_interrupted_run_resumes_from_committed_chunks(spark, tmp_path):
    requests = spark.range(60)
    service = create_replay_service(requests.withColumn("reply", F.lit("ok")), ["id"])
    chunks_started = []

    def fail_on_third_chunk(chunk):
        chunks_started.append(chunk.collect())
        if len(chunks_started) == 3:
            uncommitted_df = service(chunk).withColumn("reply", F.lit("half-written"))
            uncommitted_df.write.parquet(str(tmp_path / "store/001003-stopped"))
            raise InterruptedError
        return service(chunk)

    def open_store():
        return ResponseStore(
            OutputStore(spark, tmp_path).commits("store"), requests.schema
        )

    with pytest.raises(InterruptedError):
        open_store().resume(requests, fail_on_third_chunk, RateLimitConfig(chunks=4))
    committed_ids = {row.id for chunk in chunks_started[:2] for row in chunk}
    open_store().resume(requests, service)
    merged_df = open_store().merged().drop("chunk_no")
    assert 0 < len(committed_ids) < 60
    assert sorted(merged_df.collect()) == [
        (i, "ok", 1 if i in committed_ids else 2, 1) for i in range(60)
    ]


def test_capped_runs_process_chunks_round_robin(spark, outputs):
    requests = spark.range(30)
    failing_service = create_replay_service(
        requests.limit(0).withColumn("reply", F.lit("")), ["id"]
    )
    store = ResponseStore(outputs.commits("store"), requests.schema)
    for _ in range(3):
        store.resume(requests, failing_service, RateLimitConfig(chunks=2, max_chunks=1))
    assert sorted(
        store.attempts().select("run_no", "chunk_no").distinct().collect()
    ) == [(1, 1), (2, 2), (3, 1)]


def test_stored_answers_are_not_overwritten(spark, tmp_path):
    initial_calls = [call(5, tconst="tt1", task="plot", answer="first")]
    data_dir = write_tables(
        tmp_path / "data",
        titles=[title(1, tconst="tt1"), title(2)],
        completions=initial_calls,
    )

    def run():
        return sorted(
            enrich_resumable(spark, data_dir, str(tmp_path / "out")).collect()
        )

    assert run() == [("tt1", "awards", None, None, 1), ("tt1", "plot", "first", 1, 1)]
    late_calls = [
        call(i, tconst="tt1", task=task, answer="late")
        for i, task in enumerate(["plot", "awards"])
    ]
    append_parquet_file(data_dir, "completions", late_calls)
    assert (
        run()
        == run()
        == [("tt1", "awards", "late", 2, 2), ("tt1", "plot", "first", 1, 1)]
    )


def test_lookup_uses_client_instead_of_call_log(spark, tmp_path, calls):
    bodies = {"tt1": make_lookup_body(Genre="Noir"), "tt2": "<html>"}

    def client(film_id):
        (calls / uuid.uuid4().hex).write_text(film_id)
        return bodies[film_id]

    titles = [
        title(i, tconst=film_id)
        for i, film_id in enumerate(["tt1", "tt1", "tt2", "tt3", None])
    ]
    rows = collect_by_key(
        enrich_lookup(
            spark, write_tables(tmp_path / "data", titles=titles), client=client
        )
    )
    assert [(rows[key].failed, rows[key].genre) for key in range(5)] == [
        (False, "Noir")
    ] * 2 + [(True, None)] * 3
    assert logged(calls) == ["tt1", "tt2", "tt3"]


def test_live_responses_can_be_appended_to_call_logs(spark, tmp_path):
    data_dir = str(tmp_path)
    body = make_lookup_body(Awards="2 wins")
    append_parquet_file(data_dir, "titles", [title(1, tconst="tt1")])
    enrich_lookup(spark, data_dir, client=lambda film_id: body, log_dir=data_dir)
    assert award_keyword_flag(spark, data_dir).collect() == [(1, "2 wins", 1)]

    enrich_with_client(
        spark, data_dir, client=lambda prompt, **kwargs: "No", log_dir=data_dir
    )
    enrich_with_client(
        spark, data_dir, client=lambda prompt, **kwargs: "Yes\n", log_dir=data_dir
    )
    assert enrich_plots_awards(spark, data_dir).collect() == [(1, "tt1", "Yes ", 1)]
    assert (
        len({row["call_id"] for row in read_table_rows(data_dir, "completions")}) == 4
    )


def test_call_logs_have_one_row_per_request_sent(spark, tmp_path, outputs):
    data_dir = str(tmp_path / "data")
    bodies = {"tt1": make_lookup_body(), "tt2": make_lookup_body()}
    append_parquet_file(
        data_dir, "titles", [title(i, tconst=f"tt{i}") for i in (1, 2, 3)]
    )
    options = {"log_dir": data_dir, "pacing": RateLimitConfig(chunks=2)}

    def awards_only_client(prompt, **kwargs):
        return "Yes" if prompt.startswith("Did") else None

    for _ in range(2):
        enrich_lookup(
            spark, data_dir, outputs.folder.path, client=bodies.get, **options
        )
        enrich_with_client(
            spark, data_dir, outputs.folder.path, client=awards_only_client, **options
        )
    assert sorted(enrichment_coverage(spark, data_dir).collect()) == [
        ("train", "awards", 3, 1, 0, 2, 1),
        ("train", "lookup", 3, 2, 1, 0, 4),
        ("train", "plot", 3, 0, 1, 2, 2),
    ]
    assert [
        len(read_table_rows(data_dir, log)) for log in ("lookup_calls", "completions")
    ] == [4, 3]


def test_restart_only_sends_prompts_without_a_stored_response(
    spark, tmp_path, calls, outputs
):
    def client(prompt, **kwargs):
        (calls / uuid.uuid4().hex).write_text(prompt)
        return None if "Odd" in prompt else "Yes"

    titles = [
        title(i, primary_title=f"{'Odd' if i % 2 else 'Even'} {i % 12}")
        for i in range(24)
    ]
    data_dir = write_tables(tmp_path / "data", titles=titles)
    for rate_limit in (
        RateLimitConfig(chunks=4, max_chunks=2, tasks=1),
        RateLimitConfig(chunks=4, tasks=1),
    ):
        rows = enrich_client_restart(
            spark, data_dir, outputs.folder.path, client=client, pacing=rate_limit
        ).collect()
    assert len(rows) == 24 and {row.chunk_no for row in rows} == {1, 2, 3, 4}
    for row in rows:
        first_run = 1 if row.chunk_no <= 2 else 2
        expected = (
            (None, None, 3 - first_run)
            if "Odd" in row.prompt
            else ("Yes", first_run, 1)
        )
        assert (row.reply, row.stored_in_run, row.times_sent) == expected
    assert logged(calls) == sorted(
        row.prompt for row in rows for _ in range(row.times_sent)
    )
    assert outputs.read_table("titles_with_answers").filter("awards = 1").count() == 12


def test_later_runs_backfill_missing_answers(spark, tmp_path, outputs):
    def ingest_answers(*answers):
        logged_calls = [
            call(call_id, tconst=film_id, task=task, answer=text)
            for call_id, film_id, task, text in answers
        ]
        append_parquet_file(tmp_path, "completions", logged_calls)
        return sorted(
            store_new_answers(
                read_table(spark, tmp_path, "completions"), outputs
            ).collect()
        )

    assert ingest_answers((1, "tt1", "plot", "first")) == [("tt1", "first", None)]
    later_answers = (
        (2, "tt1", "plot", "second"),
        (3, "tt1", "awards", "Yes"),
        (4, "tt2", "plot", "a\nb"),
    )
    assert (
        ingest_answers(*later_answers)
        == ingest_answers()
        == [("tt1", "first", 1), ("tt2", "a b", None)]
    )


def test_retries_stop_after_a_round_with_no_successes(spark, tmp_path, calls):
    valid_body = make_lookup_body()

    def client(film_id):
        (calls / f"{film_id}-{uuid.uuid4().hex}").touch()
        return (
            valid_body
            if len(list(calls.glob(f"{film_id}-*"))) == int(film_id)
            else "{}"
        )

    titles = [
        title(i, tconst=succeeds_on_attempt)
        for i, succeeds_on_attempt in enumerate(["1", "2", "4"])
    ]
    counts = enrich_retry_rounds(
        spark,
        write_tables(tmp_path / "data", titles=titles),
        tmp_path / "out",
        client=client,
    )
    assert sorted(counts.collect()) == [(1, 3, 1, 2), (2, 2, 1, 1), (3, 1, 0, 1)]
    assert OutputStore(spark, tmp_path / "out").read_table("pending_ids").collect() == [
        ("4",)
    ]
