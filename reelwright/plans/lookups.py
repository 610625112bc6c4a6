"""Enrich titles with attributes from the film lookup service.

Responses are replayed from the ``lookup_calls`` log unless a job is given a client: a function that
takes a film id and returns the response body.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright import presets
from reelwright.functions.basics import array_literal, with_pushdown_barrier
from reelwright.functions.documents import parse_json_fields
from reelwright.functions.text import keyword_flag
from reelwright.operators.grouping import keep_first, keep_last
from reelwright.operators.joins import join_lookup
from reelwright.operators.services import (
    RateLimitConfig,
    ResponseStore,
    Service,
    create_client_service,
    create_replay_service,
)
from reelwright.outputs import OutputStore
from reelwright.sources.tables import read_table
from reelwright.storage import checkpoint, stored

LookupClient = Callable[[str], str | None]

ATTRIBUTES = tuple(presets.LOOKUP_FIELDS.values())

# Order calls by timestamp, breaking ties by log insertion order.
CALL_ORDER = ("called_at", "call_id")


def parse_responses(calls: DataFrame, body_column: str = "body") -> DataFrame:
    """Add the twelve attributes and ``n_keys``, the count of those present (null unless the body is a JSON object)."""
    parsed = calls.withColumn(
        "response", with_pushdown_barrier(parse_json_fields(F.col(body_column)))
    )
    attributes = {
        name: F.try_element_at("response", F.lit(key))
        for key, name in presets.LOOKUP_FIELDS.items()
    }
    present_keys = F.array_intersect(
        F.map_keys("response"), array_literal(presets.LOOKUP_FIELDS)
    )
    return parsed.withColumns(
        {"n_keys": F.array_size(present_keys), **attributes}
    ).drop("response")


def is_complete() -> Column:
    """Check whether a parsed response has every expected key. Only complete responses are used for enrichment."""
    return F.col("n_keys").eqNullSafe(len(ATTRIBUTES))


def filter_complete_responses(
    calls: DataFrame, attributes: Iterable[str] = ATTRIBUTES
) -> DataFrame:
    """Filter a batch or streaming DataFrame to calls with a non-null id and a complete response."""
    complete = parse_responses(calls.filter(F.isnotnull("tconst"))).filter(
        is_complete()
    )
    return complete.select("tconst", "call_id", "called_at", *attributes)


def get_latest_responses(
    calls: DataFrame, attributes: Iterable[str] = ATTRIBUTES
) -> DataFrame:
    """Return the latest complete response for each id. Only the requested ``attributes`` are shuffled."""
    return keep_last(
        filter_complete_responses(calls, attributes), ["tconst"], CALL_ORDER
    )


def has_win() -> Column:
    return keyword_flag(F.col("awards"), presets.WIN_KEYWORDS)


def get_distinct_film_ids(titles: DataFrame) -> DataFrame:
    """Return the distinct non-null film ids to look up."""
    return titles.select("tconst").dropna().distinct()


def enrich_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    client: LookupClient | None = None,
    pacing: RateLimitConfig = RateLimitConfig(),
    log_dir: str | None = None,
) -> DataFrame:
    """Add the twelve lookup attributes to every title. Rows whose lookup failed are kept with null attributes.

    Each distinct id is looked up once. Responses from ``client`` are cached in ``lookup_replies``, so a rerun
    retries only the failed ids. If ``log_dir`` is set, each call is also logged exactly once to ``lookup_calls``
    in that data directory for downstream jobs. Writes ``titles_with_lookup``, partitioned by split.
    """
    outputs = OutputStore(spark, output_dir)
    titles = read_table(spark, data_dir, "titles")
    if client:
        ids = get_distinct_film_ids(titles)
        store = ResponseStore(outputs.commits("lookup_replies"), ids.schema)
        store.resume(ids, _create_live_lookup_service(client, pacing), pacing)
        responses = parse_responses(store.replies(), "reply")
        if log_dir:
            store.log(
                lambda attempts: attempts.selectExpr("tconst", "reply AS body"),
                log_dir,
                "lookup_calls",
            )
    else:
        responses = get_latest_responses(read_table(spark, data_dir, "lookup_calls"))
    successful_lookups = responses.select(
        "tconst", F.lit(False).alias("failed"), *ATTRIBUTES
    )
    enriched = join_lookup(titles, successful_lookups, ["tconst"]).fillna(
        {"failed": True}
    )
    written = outputs.write_table("titles_with_lookup", enriched, per="split_name")
    return written.select("row_id", "tconst", "failed", *ATTRIBUTES)


def enrich_retry_rounds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    client: LookupClient | None = None,
    pacing: RateLimitConfig = RateLimitConfig(),
) -> DataFrame:
    """Look up every film id and retry failures until none remain or a retry round has no successes.

    Without a ``client``, an id's k-th request replays its k-th logged call. Writes responses to
    ``lookup_replies`` and unresolved ids to ``pending_ids``. Returns the counts for each round.
    """
    outputs = OutputStore(spark, output_dir)
    ids = get_distinct_film_ids(read_table(spark, data_dir, "titles"))
    if client:
        service = _create_live_lookup_service(client, pacing)
    else:
        service = _create_replay_lookup_service(
            read_table(spark, data_dir, "lookup_calls")
        )
        pacing = RateLimitConfig(chunks=1)
    store = ResponseStore(outputs.commits("lookup_replies"), ids.schema)
    outputs.write_table("pending_ids", store.retry(ids, service, pacing))
    by_round = store.attempts().groupBy(F.col("run_no").alias("round_no"))
    return by_round.agg(
        F.count("*").alias("n_asked"),
        F.count_if(F.isnull("error")).alias("n_succeeded"),
        F.count("error").alias("n_pending"),
    )


def expand_lookup_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every logged response into twelve columns, preserving the fields of partial responses.

    ``outcome`` is ``no_body``, ``invalid``, ``no_fields``, ``partial`` or ``complete``.
    """
    calls = (
        read_table(spark, data_dir, "lookup_calls")
        .select("call_id", "tconst", "body")
        .distinct()
    )
    outcome = (
        F.when(F.isnull("body"), "no_body")
        .when(F.isnull("n_keys"), "invalid")
        .when(F.col("n_keys") == 0, "no_fields")
        .when(is_complete(), "complete")
        .otherwise("partial")
    )
    return parse_responses(calls).select(
        "call_id",
        "tconst",
        outcome.alias("outcome"),
        F.coalesce("n_keys", F.lit(0)).alias("n_keys"),
        *ATTRIBUTES,
    )


def award_keyword_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag titles whose awards text from the lookup service contains ``win`` or ``won``."""
    awards = get_latest_responses(
        read_table(spark, data_dir, "lookup_calls"), ["awards"]
    )
    enriched = join_lookup(read_table(spark, data_dir, "titles"), awards, ["tconst"])
    return enriched.select(
        "row_id", F.col("awards").alias("awards_text"), has_win().alias("has_win")
    )


def _create_live_lookup_service(
    client: LookupClient, pacing: RateLimitConfig
) -> Service:
    """Create a service that calls the client and treats incomplete responses as failures."""
    call_client = create_client_service(client, ["tconst"], pacing)

    def service(requests: DataFrame) -> DataFrame:
        return parse_responses(call_client(requests), "reply").select(
            *requests.columns,
            F.when(is_complete(), F.col("reply")).alias("reply"),
            F.when(
                ~is_complete(), F.coalesce("error", F.lit("IncompleteResponse"))
            ).alias("error"),
        )

    return service


def _create_replay_lookup_service(calls: DataFrame) -> Service:
    """Create a service that replays an id's k-th logged call for its k-th request.

    Only the first success matters, and its attempt number is computed by counting, which avoids a per-id sort.
    Responses are stored sorted by attempt number, so each round can skip the files of other rounds.
    """
    first_successes = checkpoint(
        keep_first(filter_complete_responses(calls, ["body"]), ["tconst"], CALL_ORDER)
    )
    attempts = calls.select("tconst", *CALL_ORDER)
    success_at = first_successes.select(
        "tconst", F.struct(*CALL_ORDER).alias("success_at")
    )
    joined = join_lookup(
        attempts.distinct(),
        success_at,
        ["tconst"],
        spread_by="call_id",
        keys_like=attempts,
        how="inner",
    )
    up_to_success = joined.filter(F.struct(*CALL_ORDER) <= F.col("success_at"))
    attempt_counts = up_to_success.groupBy("tconst").agg(F.count("*").alias("run_no"))
    responses = first_successes.join(attempt_counts, "tconst").select(
        "tconst", "run_no", F.col("body").alias("reply")
    )
    return create_replay_service(
        stored(responses.orderBy("run_no", "tconst")), ["tconst", "run_no"]
    )
