"""DuckDB queries for the expected contents of the streaming jobs' tables after all input is processed."""

from reelwright.plans.features_sql import FEATURE_TABLE
from reelwright.plans.ingest_sql import ACCEPTED_TITLE_RECORDS
from reelwright.plans.lookups_sql import LATEST_RESPONSES, PARSED_CALLS
from reelwright.plans.score_files_sql import BLENDED_POSITIONS

STREAM_SHARD_INGEST = f"""
SELECT split_name, file_name, tconst, primary_title, original_title, start_year, end_year, runtime_minutes,
    num_votes, label
FROM ({ACCEPTED_TITLE_RECORDS})
"""

STREAM_FEATURE_ROWS = f"SELECT * FROM ({FEATURE_TABLE}) WHERE split_name <> 'train'"

STREAM_LOOKUP_UPSERT = LATEST_RESPONSES

STREAM_CALL_FAILURES = f"""
WITH calls AS (
    SELECT 'lookup' AS service, call_id, called_at, n_keys < 12 AS failed FROM ({PARSED_CALLS})
    UNION
    SELECT 'completion:' || task, call_id, called_at, answer IS NULL FROM completions
)
SELECT service, date_trunc('hour', called_at) AS hour_start, count(*) AS n_calls,
    count(*) FILTER (failed) AS n_failed, n_failed / n_calls AS failure_share
FROM calls GROUP BY service, hour_start
"""

STREAM_SCORE_BLEND = f"SELECT file_name, line_no, score, prediction FROM ({BLENDED_POSITIONS}) WHERE n_scores = 5"
