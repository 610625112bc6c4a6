"""Audit the coverage, agreement and retries of the enrichment services from their call logs."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwright import presets
from reelwright.functions.basics import explode_structs, record
from reelwright.functions.numbers import total
from reelwright.operators.positions import sort_into_blocks
from reelwright.plans.answers import read_answers
from reelwright.plans.lookups import (
    CALL_ORDER,
    has_win,
    is_complete,
    get_latest_responses,
    parse_responses,
)
from reelwright.sources.tables import read_table

_SERVICES = ("lookup", *presets.PROMPTS)
_VERDICTS = ("yes", "no", "missing")


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answered, failed and never-requested titles, and the calls made, per split and service."""
    lookups = parse_responses(read_table(spark, data_dir, "lookup_calls"))
    completions = read_table(spark, data_dir, "completions").filter(
        F.col("task").isin(*presets.PROMPTS)
    )
    calls = lookups.select(
        "tconst",
        F.lit("lookup").alias("service"),
        "call_id",
        is_complete().alias("succeeded"),
    )
    calls = calls.union(
        completions.select("tconst", "task", "call_id", F.isnotnull("answer"))
    ).distinct()

    aggregations = []
    for service in _SERVICES:
        is_service = F.col("service") == service
        aggregations.append(F.count_if(is_service).alias(f"{service}_calls"))
        aggregations.append(
            F.max(F.when(is_service, F.col("succeeded"))).alias(f"{service}_succeeded")
        )
    calls_per_film = calls.groupBy("tconst").agg(*aggregations)
    rows_per_film = (
        read_table(spark, data_dir, "titles").groupBy("split_name", "tconst").count()
    )

    def aggregate_coverage(service: str) -> Column:
        succeeded = F.col(f"{service}_succeeded")
        return record(
            service=service,
            n_rows=total("count"),
            n_answered=total("count", succeeded),
            n_failed=total("count", ~succeeded),
            n_never_asked=total("count", succeeded.isNull()),
            n_calls=total(f"{service}_calls"),
        )

    film_stats = rows_per_film.join(calls_per_film, "tconst", "left")
    return film_stats.groupBy("split_name").agg(
        explode_structs(map(aggregate_coverage, _SERVICES))
    )


def awards_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the model's and the lookup's award flags, with the share of high ratings per cell."""
    titles = read_table(spark, data_dir, "titles")
    model_flags = read_answers(spark, data_dir, "awards").withColumnRenamed(
        "awards", "model_flag"
    )
    responses = get_latest_responses(
        read_table(spark, data_dir, "lookup_calls"), ["awards"]
    )
    lookup_flags = responses.select(
        "tconst", F.when(F.isnotnull("awards"), has_win()).alias("lookup_flag")
    )
    counts = {
        "n_rows": F.count("*"),
        "n_labelled": F.count("label"),
        "n_true": F.count_if("label"),
    }
    film_counts = titles.groupBy("tconst").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    joined = film_counts.join(model_flags, "tconst", "left").join(
        lookup_flags, "tconst", "left"
    )

    def flag_to_verdict(flag_col: str) -> Column:
        return (
            F.when(F.col(flag_col) == 1, "yes")
            .when(F.col(flag_col) == 0, "no")
            .otherwise("missing")
        )

    verdicts = (
        flag_to_verdict(f"{source}_flag").alias(f"{source}_says")
        for source in ("model", "lookup")
    )
    observed = joined.select(*verdicts, *counts)
    zeros = dict.fromkeys(counts, 0)
    all_cells = explode_structs(
        record(model=a, lookup=b, **zeros) for a, b in product(_VERDICTS, repeat=2)
    )
    cells = observed.union(spark.range(1, numPartitions=1).select(all_cells)).groupBy(
        "model_says", "lookup_says"
    )
    return cells.agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_labelled").alias("n_labelled"),
        F.try_divide(F.sum("n_true"), F.sum("n_labelled")).alias("share_true"),
    )


def retry_wait_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    wait_seconds: float = presets.RETRY_WAIT_SECONDS,
) -> DataFrame:
    """Count retries, retries made too soon after a failure, and calls repeated after a success, per task and day.

    The log may be heavily skewed towards one film, so this avoids sending all its calls to one Spark task.
    The first pass compares calls within segments of bounded size. A second pass, over one summary
    row per segment, resolves the counts that depend on earlier segments.
    """
    calls = read_table(spark, data_dir, "completions").filter(F.isnotnull("tconst"))
    calls = calls.select(
        "tconst", "task", *CALL_ORDER, F.isnull("answer").alias("failed")
    ).distinct()
    min_wait = F.make_dt_interval(secs=F.lit(wait_seconds))
    failed_at = F.when(F.col("failed"), F.col("called_at"))

    request_keys = ["tconst", "task"]
    segment_keys = ["block", "call_date"]
    segment_window = Window.partitionBy(*request_keys, *segment_keys).orderBy(
        *CALL_ORDER
    )
    segmented = sort_into_blocks(calls, [*request_keys, *CALL_ORDER]).withColumn(
        "call_date", F.col("called_at").cast("date")
    )
    annotated_calls = segmented.withColumns(
        {
            "since_failure": F.col("called_at") - F.lag(failed_at).over(segment_window),
            "after_success": F.max(~F.col("failed")).over(
                segment_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "is_last": F.isnull(F.lead("call_id").over(segment_window)),
        }
    )
    segment_stats = annotated_calls.groupBy(*request_keys, *segment_keys).agg(
        F.count("*").alias("n_calls"),
        F.count("since_failure").alias("n_retries"),
        F.count_if(F.col("since_failure") < min_wait).alias("n_too_soon"),
        F.count_if("after_success").alias("n_after_success"),
        F.min("called_at").alias("first_call_at"),
        F.max(F.when(F.col("is_last"), failed_at)).alias("closing_failure_at"),
        F.max(~F.col("failed")).alias("has_success"),
    )

    request_window = Window.partitionBy(*request_keys).orderBy(*segment_keys)
    annotated_segments = segment_stats.withColumns(
        {
            "since_failure": F.col("first_call_at")
            - F.lag("closing_failure_at").over(request_window),
            "after_success": F.max("has_success").over(
                request_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    n_after_success = F.when(F.col("after_success"), F.col("n_calls")).otherwise(
        F.col("n_after_success")
    )
    return annotated_segments.groupBy("task", "call_date").agg(
        F.sum("n_calls").alias("n_calls"),
        (F.sum("n_retries") + F.count("since_failure")).alias("n_retries"),
        (F.sum("n_too_soon") + F.count_if(F.col("since_failure") < min_wait)).alias(
            "n_too_soon"
        ),
        F.sum(n_after_success).alias("n_after_success"),
    )
