"""Streaming jobs over the enrichment services' call logs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.hashing import seeded_bucket
from reelwright.functions.times import hour_start
from reelwright.operators.grouping import keep_last
from reelwright.outputs import OutputStore
from reelwright.plans.lookups import (
    CALL_ORDER,
    filter_complete_responses,
    is_complete,
    parse_responses,
)
from reelwright.sources.tables import stream_table
from reelwright.streaming.running import TriggerConfig, run_stream
from reelwright.streaming.state import deduplicate_stream
from reelwright.streaming.tables import KeyedTable


def stream_lookup_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    parts: int = 16,
    cadence: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Upsert each film's latest complete lookup response into ``film_responses``.

    Failed, partial, older and duplicate calls never overwrite it. The stream itself is stateless. The
    table is hash-partitioned by film ID, with the partition count fixed by ``parts`` on the first run.
    Each micro-batch rewrites only the affected partitions.
    """
    outputs = OutputStore(spark, output_dir)
    responses = filter_complete_responses(
        stream_table(spark, data_dir, "lookup_calls", cadence.files_per_batch)
    )
    if not outputs.has("film_responses_parts"):
        outputs.write_report("film_responses_parts", parts)
    partition_expr = seeded_bucket(
        "tconst", 0, outputs.read_report("film_responses_parts")
    )
    keep_latest = partial(keep_last, keys=["tconst"], order=CALL_ORDER)
    table = KeyedTable(
        outputs, "film_responses", responses.schema, keep_latest, partition_expr
    )
    run_stream(
        responses.writeStream.foreachBatch(table.add),
        outputs,
        "film_responses",
        cadence,
    )
    return table.read()


def stream_call_failures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cadence: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain call and failure counts per service and clock hour in ``hourly_calls``.

    Calls are deduplicated by service and call ID across micro-batches, so none is counted twice.
    The table is partitioned by week, and each micro-batch rewrites only the affected partitions.
    """
    outputs = OutputStore(spark, output_dir)
    lookups, completions = (
        stream_table(spark, data_dir, name, cadence.files_per_batch)
        for name in ("lookup_calls", "completions")
    )
    calls = parse_responses(lookups).select(
        F.lit("lookup").alias("service"),
        "call_id",
        "called_at",
        (~is_complete()).alias("failed"),
    )
    calls = calls.union(
        completions.selectExpr(
            "'completion:' || task", "call_id", "called_at", "answer IS NULL"
        )
    )
    call_counts = deduplicate_stream(calls, ["service", "call_id"]).select(
        "service",
        hour_start(F.col("called_at")).alias("hour_start"),
        F.lit(1).cast("bigint").alias("n_calls"),
        F.col("failed").cast("bigint").alias("n_failed"),
    )
    call_counts = call_counts.withColumn(
        "failure_share", F.col("n_failed").cast("double")
    )
    week = F.floor(F.unix_date(F.col("hour_start").cast("date")) / 7)
    table = KeyedTable(outputs, "hourly_calls", call_counts.schema, _sum_by_hour, week)
    run_stream(
        call_counts.writeStream.foreachBatch(table.add),
        outputs,
        "hourly_calls",
        cadence,
    )
    return table.read()


def _sum_by_hour(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("service", "hour_start").agg(
        *(F.sum(name).alias(name) for name in ("n_calls", "n_failed"))
    )
    return totals.withColumn("failure_share", F.col("n_failed") / F.col("n_calls"))
