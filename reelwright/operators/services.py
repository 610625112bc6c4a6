"""Bulk calls to an external service, with rate limiting, persisted responses, resumable runs and retries.

A *service* is a function that takes a DataFrame of distinct requests and returns the same rows with two
extra columns, ``reply`` and ``error``, of which exactly one is null.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.functions.hashing import seeded_bucket
from reelwright.outputs import CommitLog, read_parquet
from reelwright.sources.tables import append_rows, with_call_ids_and_timestamps
from reelwright.storage import StoragePath, ScratchDir

Service = Callable[[DataFrame], DataFrame]

_NO_RESPONSE_ERROR = "NoReply"

# A chunk's commit ID is ``run_no * _CHUNK_SLOTS + chunk_no``.
_CHUNK_SLOTS = 1000


@dataclass(frozen=True)
class RateLimitConfig:
    """Rate limiting and chunking settings for service calls.

    ``calls_per_second`` is a job-wide limit, divided equally among ``tasks`` (by default one per core).
    After a failed call, a task backs off for ``failure_wait_seconds``. ``chunks`` is the number of
    separately committed chunks, and an interruption loses the calls of at most one. To limit its cost,
    a run can be capped at ``max_chunks`` chunks; the next run resumes from there.
    """

    calls_per_second: float | None = None
    failure_wait_seconds: float = 0.0
    tasks: int | None = None
    chunks: int = 8
    max_chunks: int | None = None


def create_client_service(
    client: Callable[..., str | None],
    arg_cols: Sequence[str],
    rate_limit: RateLimitConfig = RateLimitConfig(),
) -> Service:
    """Create a service that calls ``client`` on the executors with each request's ``arg_cols`` values.

    An exception fails only its own request. Only the exception type is recorded, because error messages
    from HTTP libraries contain the request URL, including credentials.
    """

    def service(requests: DataFrame) -> DataFrame:
        n_tasks = (
            rate_limit.tasks or requests.sparkSession.sparkContext.defaultParallelism
        )
        interval = (
            n_tasks / rate_limit.calls_per_second
            if rate_limit.calls_per_second
            else 0.0
        )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            next_call_at = time.monotonic() + interval
            for batch in batches:
                responses, errors = [], []
                for args in zip(*(batch[name].to_pylist() for name in arg_cols)):
                    if (delay := next_call_at - time.monotonic()) > 0:
                        time.sleep(delay)
                    next_call_at = time.monotonic() + interval
                    response, error = _try_call(client, args)
                    if error:
                        next_call_at = max(
                            next_call_at,
                            time.monotonic() + rate_limit.failure_wait_seconds,
                        )
                    responses.append(response)
                    errors.append(error)
                response_batch = batch.append_column(
                    "reply", pa.array(responses, pa.string())
                )
                yield response_batch.append_column(
                    "error", pa.array(errors, pa.string())
                )

        return requests.repartition(n_tasks, *arg_cols).mapInArrow(
            process_partition, _add_response_fields(requests.schema)
        )

    return service


def create_replay_service(responses: DataFrame, join_keys: Sequence[str]) -> Service:
    """Create a service that replays recorded ``responses`` (at most one per request). Requests without one fail."""

    def service(requests: DataFrame) -> DataFrame:
        error = F.when(F.isnull("reply"), _NO_RESPONSE_ERROR).alias("error")
        return requests.join(responses, list(join_keys), "left").select(
            *requests.columns, "reply", error
        )

    return service


class ResponseStore:
    """Persists service responses in committed chunks that survive an interruption.

    Each chunk stores its responses in an ``answered=true`` partition and its failures in ``answered=false``.
    Rows contain the request columns, ``run_no``, ``chunk_no``, ``reply`` and ``error``.
    """

    def __init__(self, commits: CommitLog, request_schema: StructType):
        self.commits = commits
        self.keys = request_schema.names
        base_schema = (
            StructType(list(request_schema))
            .add("run_no", "integer")
            .add("chunk_no", "integer")
        )
        self.schema = _add_response_fields(base_schema)

    def attempts(self) -> DataFrame:
        """Return every request sent in a committed chunk, with its response or error."""
        return self._read(list(self.commits.paths().values()))

    def replies(self) -> DataFrame:
        """Return the successful attempts. Successful requests are never resent, so each appears only once."""
        return self.attempts().filter(F.isnull("error"))

    def unanswered(self, requests: DataFrame) -> DataFrame:
        return requests.join(self.replies(), self.keys, "left_anti")

    def run(
        self, requests: DataFrame, service: Service, rate_limit: RateLimitConfig
    ) -> DataFrame:
        """Send ``requests``, which must be distinct, and return this run's attempts.

        A request hashes to the same chunk in every run. Each chunk is committed before the next starts, so
        an interruption loses the calls of at most one chunk.
        """
        if not 1 <= rate_limit.chunks < _CHUNK_SLOTS:
            raise ValueError(f"chunks must be from 1 to {_CHUNK_SLOTS - 1}")
        last_run, last_chunk = divmod(
            max(self.commits.paths(), default=0), _CHUNK_SLOTS
        )
        run_no = last_run + 1
        chunk_expr = seeded_bucket(F.struct(*self.keys), 0, rate_limit.chunks) + 1
        chunked_requests, chunk_ids = requests.select(
            *self.keys, chunk_expr.alias("chunk_no")
        ), [1]
        paths = []
        with ScratchDir(requests.sparkSession) as scratch:
            if rate_limit.chunks > 1:
                chunked_requests = scratch.store(chunked_requests, per="chunk_no")
                chunk_ids = sorted(
                    chunk_id
                    for (chunk_id,) in chunked_requests.select("chunk_no")
                    .distinct()
                    .collect()
                )
            if rate_limit.max_chunks:
                # Resume after the last committed chunk, so failures in early chunks cannot starve later ones.
                chunk_ids = (
                    [chunk_id for chunk_id in chunk_ids if chunk_id > last_chunk]
                    or chunk_ids
                )[: rate_limit.max_chunks]
            for chunk_id in chunk_ids:
                chunk_df = chunked_requests.filter(
                    F.col("chunk_no") == chunk_id
                ).withColumn("run_no", F.lit(run_no))
                writer = (
                    service(chunk_df)
                    .withColumn("answered", F.isnotnull("reply"))
                    .write.partitionBy("answered")
                )
                paths.append(
                    self.commits.add(writer.parquet, run_no * _CHUNK_SLOTS + chunk_id)
                )
        return self._read(paths)

    def resume(
        self,
        requests: DataFrame,
        service: Service,
        rate_limit: RateLimitConfig = RateLimitConfig(),
    ) -> None:
        """Send the requests that have no stored response."""
        self.run(self.unanswered(requests), service, rate_limit)

    def retry(
        self,
        requests: DataFrame,
        service: Service,
        rate_limit: RateLimitConfig = RateLimitConfig(),
    ) -> DataFrame:
        """Retry failed requests until none remain or a run has no successful calls.

        Returns the requests that still have no response. Each run reads the previous run's output from
        storage, so the query plan doesn't grow.
        """
        pending = self.unanswered(requests)
        while True:
            attempts = self.run(pending, service, rate_limit)
            # An Observation would avoid this extra job, but Spark 4.1 can't serialise MLlib models after using one.
            n_attempted, n_succeeded = attempts.agg(
                F.count("*"), F.count("reply")
            ).first()
            if n_succeeded in (0, n_attempted):
                return self.unanswered(requests)
            pending = attempts.filter(F.isnull("reply")).select(*self.keys)

    def log(
        self, to_log_rows: Callable[[DataFrame], DataFrame], data_dir: str, table: str
    ) -> None:
        """Append all unlogged attempts, including failures, to a call log. ``to_log_rows`` builds its rows.

        Call IDs are assigned in a staging copy next to the store. If an interruption causes that copy to be
        appended twice, the log holds identical rows with the same ID, which all its readers deduplicate.
        """
        spark = self.commits.folder.spark
        path = self.commits.folder.path
        staged, appended = (
            CommitLog(StoragePath(spark, f"{path}_{suffix}"))
            for suffix in ("calls", "logged")
        )

        def append_staged_calls() -> None:
            appended_paths = appended.paths()
            for commit_id, staged_path in staged.paths().items():
                if commit_id not in appended_paths:
                    appended.add(
                        lambda _: append_rows(
                            spark.read.parquet(staged_path), data_dir, table
                        ),
                        commit_id,
                    )

        append_staged_calls()
        last_staged_id = max(staged.paths(), default=0)
        if new_chunks := {
            commit_id: chunk_path
            for commit_id, chunk_path in self.commits.paths().items()
            if commit_id > last_staged_id
        }:
            staged.add(
                with_call_ids_and_timestamps(
                    to_log_rows(self._read(list(new_chunks.values()))), data_dir, table
                ).write.parquet,
                max(new_chunks),
            )
            append_staged_calls()

    def merged(self) -> DataFrame:
        """Return one row per attempted request, with ``reply``, ``chunk_no``, ``stored_in_run`` and ``times_asked``.

        ``reply`` and ``stored_in_run`` are null if no attempt succeeded.
        """
        successful_run_no = F.when(F.isnotnull("reply"), F.col("run_no"))
        by_request = self.attempts().groupBy(*self.keys)
        return by_request.agg(
            F.min_by("reply", successful_run_no).alias("reply"),
            F.max_by("chunk_no", "run_no").alias("chunk_no"),
            F.min(successful_run_no).alias("stored_in_run"),
            F.count("*").cast("int").alias("times_asked"),
        )

    def _read(self, paths: list[str]) -> DataFrame:
        return read_parquet(self.commits.folder.spark, paths, self.schema)


def _try_call(
    client: Callable[..., str | None], args: tuple
) -> tuple[bytes | None, str | None]:
    try:
        response = client(*args)
        return (
            (None, _NO_RESPONSE_ERROR)
            if response is None
            else (response.encode(errors="replace"), None)
        )
    except Exception as error:
        return None, type(error).__name__


def _add_response_fields(schema: StructType) -> StructType:
    return StructType(list(schema)).add("reply", "string").add("error", "string")
