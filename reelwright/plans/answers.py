"""Enrich titles with plots and award flags from a language model.

Responses are replayed from the ``completions`` log unless a job is given a client. A client is called as
``client(prompt, max_tokens=..., temperature=..., ...)`` and returns the response text.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright import presets
from reelwright.functions.basics import array_literal, explode_structs, record
from reelwright.functions.text import flatten_newlines, render_template, yes_flag
from reelwright.operators.grouping import keep_first
from reelwright.operators.joins import join_lookup
from reelwright.operators.services import (
    RateLimitConfig,
    ResponseStore,
    create_client_service,
    create_replay_service,
)
from reelwright.outputs import OutputStore, read_parquet
from reelwright.plans.lookups import CALL_ORDER, get_distinct_film_ids
from reelwright.plans.titles import parse_numeric_columns
from reelwright.sources.tables import read_table
from reelwright.storage import checkpoint

ModelClient = Callable[..., str | None]

# Maps each derived column to its source task and the function that parses the answer.
_ANSWER_COLUMNS = {
    "plot": ("plot", lambda answer: answer),
    "plot_length": ("plot", F.length),
    "awards": ("awards", yes_flag),
}
_REQUEST_SCHEMA = StructType().add("task", "string").add("prompt", "string")


def get_latest_answers(completions: DataFrame, *columns: str) -> DataFrame:
    """Return one row per film with ``plot``, ``plot_length`` or ``awards``, each from its task's latest answer."""
    specs = {name: _ANSWER_COLUMNS[name] for name in columns}
    task = F.col("task")
    answered = completions.dropna(subset=["tconst", "answer"]).filter(
        task.isin([name for name, _ in specs.values()])
    )
    aggregations = [
        F.max_by(
            parse(F.col("answer")), F.when(task == task_name, F.struct(*CALL_ORDER))
        ).alias(name)
        for name, (task_name, parse) in specs.items()
    ]
    latest = answered.groupBy("tconst").agg(*aggregations)
    return (
        latest.withColumn("plot", flatten_newlines(F.col("plot")))
        if "plot" in specs
        else latest
    )


def store_new_answers(completions: DataFrame, outputs: OutputStore) -> DataFrame:
    """Append new answers to ``answers`` and return each film's stored ``plot`` and ``awards``.

    Stored answers are immutable. Each run commits the logged answers that aren't stored yet as a new chunk.
    """
    tasks = list(presets.PROMPTS)
    chunks = outputs.commits("answers")
    logged = get_latest_answers(completions, *tasks)

    def read_stored_answers() -> DataFrame:
        paths = list(chunks.paths().values())
        df = read_parquet(outputs.spark, paths, logged.schema)
        return (
            df
            if len(paths) == 1
            else df.groupBy("tconst").agg(*(F.max(task).alias(task) for task in tasks))
        )

    new_answers = logged
    if chunks.paths():
        stored = read_stored_answers().select(
            "tconst", *(F.isnotnull(task).alias(f"has_{task}") for task in tasks)
        )
        new_cols = (
            F.when(~F.col(f"has_{task}").eqNullSafe(True), F.col(task)).alias(task)
            for task in tasks
        )
        new_answers = (
            logged.join(stored, "tconst", "left")
            .select("tconst", *new_cols)
            .dropna(how="all", subset=tasks)
        )
    chunks.add(new_answers.write.parquet)
    return read_stored_answers()


def read_answers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Apply ``get_latest_answers`` to the ``completions`` log in ``data_dir``."""
    return get_latest_answers(read_table(spark, data_dir, "completions"), *columns)


def with_prompts(titles: DataFrame) -> DataFrame:
    """Add ``plot_prompt`` and ``awards_prompt`` to raw titles."""
    numeric_cols = parse_numeric_columns()
    params = {
        "year": numeric_cols["start_year"],
        "runtime": numeric_cols["runtime_minutes"],
    }
    names = {
        "plot": F.col("primary_title"),
        "awards": F.coalesce("primary_title", "original_title"),
    }
    return titles.withColumns(
        {
            f"{task}_prompt": render_template(text, title=names[task], **params)
            for task, text in presets.PROMPTS.items()
        }
    )


def enrich_with_model(
    titles: DataFrame,
    client: ModelClient,
    outputs: OutputStore,
    pacing: RateLimitConfig = RateLimitConfig(),
) -> DataFrame:
    """Add ``plot``, ``awards`` and ``n_failed`` to raw titles, sending each distinct prompt once.

    Responses and errors are persisted in ``model_replies``. Reading the result makes no calls, and a rerun
    sends only the requests that have no response yet.
    """
    prompts = with_prompts(titles)
    settings = {
        task: {**presets.GENERATION_SETTINGS, "max_tokens": n}
        for task, n in presets.MAX_REPLY_TOKENS.items()
    }
    service = create_client_service(
        lambda task, prompt: client(prompt, **settings[task]),
        ["task", "prompt"],
        pacing,
    )
    store = _get_response_store(outputs)
    store.resume(_build_requests(prompts).drop("tconst").distinct(), service, pacing)

    enriched = prompts
    for task, parse in {"plot": flatten_newlines, "awards": yes_flag}.items():
        prompt_col = f"{task}_prompt"
        responses = (
            store.replies()
            .filter(F.col("task") == task)
            .select("prompt", parse(F.col("reply")))
            .toDF(prompt_col, task)
        )
        enriched = join_lookup(
            enriched, responses, [prompt_col], keys_like=prompts
        ).drop(prompt_col)
    return enriched.withColumn(
        "n_failed", sum(F.isnull(task).cast("int") for task in presets.PROMPTS)
    )


def resume_enrichment(
    titles: DataFrame, completions: DataFrame, outputs: OutputStore, chunks: int = 2
) -> ResponseStore:
    """Start or resume enrichment, requesting each (film, task) pair missing from ``film_answers``.

    The earliest answer in ``completions`` is replayed as the response. Successful responses are committed
    in ``chunks`` batches, and stored answers are immutable.
    """
    requests = get_distinct_film_ids(titles).withColumn(
        "task", F.explode(array_literal(presets.PROMPTS))
    )
    answered = completions.dropna(subset=["tconst", "answer"]).withColumnRenamed(
        "answer", "reply"
    )
    earliest = checkpoint(keep_first(answered, requests.columns, CALL_ORDER))
    store = ResponseStore(outputs.commits("film_answers"), requests.schema)
    store.resume(
        requests,
        create_replay_service(earliest, requests.columns),
        RateLimitConfig(chunks=chunks),
    )
    return store


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the plot and awards prompts for every title. Null values are rendered as ``None``."""
    return with_prompts(read_table(spark, data_dir, "titles")).select(
        "row_id", "plot_prompt", "awards_prompt"
    )


def enrich_plots_awards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the model's latest plot and a 0/1 awards flag to every title. Failed calls leave nulls.

    Writes ``titles_with_answers``, partitioned by split.
    """
    answers = read_answers(spark, data_dir, "plot", "awards")
    enriched = join_lookup(read_table(spark, data_dir, "titles"), answers, ["tconst"])
    stored = OutputStore(spark, output_dir).write_table(
        "titles_with_answers", enriched, per="split_name"
    )
    return stored.select("row_id", "tconst", "plot", "awards")


def enrich_with_client(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    client: ModelClient,
    pacing: RateLimitConfig = RateLimitConfig(),
    log_dir: str | None = None,
) -> DataFrame:
    """Query a live language model for every title's plot and awards, with rate limiting.

    If ``log_dir`` is set, each call is also appended once to its ``completions`` table for downstream
    jobs. A prompt shared by several films is sent as one call and logged under the smallest film ID.
    """
    outputs = OutputStore(spark, output_dir)
    titles = read_table(spark, data_dir, "titles")
    enriched = enrich_with_model(titles, client, outputs, pacing)
    if log_dir:
        film_ids = (
            _build_requests(with_prompts(titles))
            .groupBy(*_REQUEST_SCHEMA.names)
            .agg(F.min("tconst").alias("tconst"))
        )

        def to_completions(attempts: DataFrame) -> DataFrame:
            return attempts.join(
                film_ids, _REQUEST_SCHEMA.names, "left"
            ).withColumnRenamed("reply", "answer")

        _get_response_store(outputs).log(to_completions, log_dir, "completions")
    return enriched.select("row_id", "plot", "awards", "n_failed")


def enrich_client_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    client: ModelClient,
    pacing: RateLimitConfig = RateLimitConfig(),
) -> DataFrame:
    """Start or resume enrichment against a paid API, committing in chunks, and report the attempts per request.

    Pending requests are derived only from the titles and ``model_replies``, which logs every attempt. Writes
    ``titles_with_answers``, partitioned by split. Returns each request's ``reply``, its ``chunk_no``,
    the run that stored it, and ``times_sent``.
    """
    outputs = OutputStore(spark, output_dir)
    enriched = enrich_with_model(
        read_table(spark, data_dir, "titles"), client, outputs, pacing
    )
    outputs.write_table(
        "titles_with_answers", enriched.drop("n_failed"), per="split_name"
    )
    return (
        _get_response_store(outputs)
        .merged()
        .withColumnRenamed("times_asked", "times_sent")
    )


def enrich_resumable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    chunks: int = 2,
) -> DataFrame:
    """Fetch each film's answers, committing in chunks. After an interruption, a rerun requests only missing ones.

    On completion, the chunks of ``film_answers`` are merged into the ``merged_answers`` table.
    """
    outputs = OutputStore(spark, output_dir)
    titles, completions = (
        read_table(spark, data_dir, name) for name in ("titles", "completions")
    )
    store = resume_enrichment(titles, completions, outputs, chunks)
    return outputs.write_table(
        "merged_answers",
        store.merged().drop("chunk_no").withColumnRenamed("reply", "answer"),
    )


def missing_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the titles without a plot and the reason: ``no_id``, ``never_asked`` or ``failed``."""
    calls = read_table(spark, data_dir, "completions").filter(F.col("task") == "plot")
    counts = calls.groupBy("tconst").agg(
        F.count_distinct("call_id").alias("n_calls"),
        F.count("answer").alias("n_answers"),
    )
    titles = join_lookup(
        read_table(spark, data_dir, "titles"), counts, ["tconst"]
    ).fillna(0, ["n_calls", "n_answers"])
    reason = (
        F.when(F.isnull("tconst"), "no_id")
        .when(F.col("n_calls") == 0, "never_asked")
        .otherwise("failed")
    )
    return titles.filter("n_answers = 0").select(
        "row_id", "split_name", "tconst", "n_calls", reason.alias("reason")
    )


def _get_response_store(outputs: OutputStore) -> ResponseStore:
    return ResponseStore(outputs.commits("model_replies"), _REQUEST_SCHEMA)


def _build_requests(prompts: DataFrame) -> DataFrame:
    requests = (
        record(task=task, prompt=F.col(f"{task}_prompt")) for task in presets.PROMPTS
    )
    return prompts.select("tconst", explode_structs(requests))
