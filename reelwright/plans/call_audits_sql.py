"""DuckDB SQL equivalents of the ``call_audits`` jobs."""

from reelwright.plans.answers_sql import ENRICH_PLOTS_AWARDS
from reelwright.plans.lookups_sql import AWARD_KEYWORD_FLAG, PARSED_CALLS

ENRICHMENT_COVERAGE = f"""
WITH calls AS (
    SELECT 'lookup' AS service, tconst, call_id, n_keys = 12 AS succeeded FROM ({PARSED_CALLS})
    UNION ALL
    SELECT task, tconst, call_id, answer IS NOT NULL FROM completions WHERE task IN ('plot', 'awards')
)
SELECT split_name, service, count(DISTINCT row_id) AS n_rows,
    count(DISTINCT row_id) FILTER (succeeded) AS n_answered,
    count(DISTINCT row_id) FILTER (call_id IS NOT NULL) - count(DISTINCT row_id) FILTER (succeeded) AS n_failed,
    count(*) FILTER (call_id IS NULL) AS n_never_asked,
    count(DISTINCT call_id) AS n_calls
FROM (SELECT *, unnest(['lookup', 'plot', 'awards']) AS service FROM titles) LEFT JOIN calls USING (service, tconst)
GROUP BY split_name, service
"""

AWARDS_AGREEMENT = f"""
WITH classified AS (
    SELECT row_id, label,
        CASE awards WHEN 1 THEN 'yes' WHEN 0 THEN 'no' ELSE 'missing' END AS model_says,
        CASE WHEN awards_text IS NULL THEN 'missing' WHEN has_win = 1 THEN 'yes' ELSE 'no' END AS lookup_says
    FROM titles JOIN ({ENRICH_PLOTS_AWARDS}) USING (row_id) JOIN ({AWARD_KEYWORD_FLAG}) USING (row_id)
), cells AS (
    SELECT model_says, unnest(['yes', 'no', 'missing']) AS lookup_says
    FROM (SELECT unnest(['yes', 'no', 'missing']) AS model_says)
)
SELECT model_says, lookup_says, count(row_id) AS n_rows, count(label) AS n_labelled, avg(label::INTEGER) AS share_true
FROM cells LEFT JOIN classified USING (model_says, lookup_says) GROUP BY model_says, lookup_says
"""

RETRY_WAIT_AUDIT = """
SELECT task, called_at::DATE AS call_date, count(*) AS n_calls,
    count(*) FILTER (follows_failure) AS n_retries,
    count(*) FILTER (follows_failure AND gap < INTERVAL 10 SECOND) AS n_too_soon,
    count(*) FILTER (earlier_successes > 0) AS n_after_success
FROM (
    SELECT task, called_at,
        lag(answer IS NULL) OVER film AS follows_failure,
        called_at - lag(called_at) OVER film AS gap,
        count(answer) OVER (film ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_successes
    FROM (SELECT DISTINCT * FROM completions WHERE tconst IS NOT NULL)
    WINDOW film AS (PARTITION BY tconst, task ORDER BY called_at, call_id)
)
GROUP BY task, call_date
"""
