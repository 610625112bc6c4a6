"""DuckDB SQL equivalents of the ``lookups`` jobs."""

from reelwright import presets

_ATTRIBUTES = ", ".join(presets.LOOKUP_FIELDS.values())

PARSED_CALLS = f"""
WITH documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END::JSON AS document FROM lookup_calls
), objects AS (
    SELECT *, CASE WHEN json_type(document) = 'OBJECT' THEN document END AS response FROM documents
)
SELECT call_id, called_at, tconst, body, response,
    coalesce(len(list_intersect(json_keys(response), {list(presets.LOOKUP_FIELDS)})), 0)::INTEGER AS n_keys,
    {", ".join(f"response ->> '{key}' AS {name}" for key, name in presets.LOOKUP_FIELDS.items())}
FROM objects
"""

LATEST_RESPONSES = f"""
SELECT tconst, call_id, called_at, {_ATTRIBUTES} FROM ({PARSED_CALLS}) WHERE n_keys = 12 AND tconst IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY called_at DESC, call_id DESC) = 1
"""

ENRICH_LOOKUP = f"""
SELECT row_id, tconst, call_id IS NULL AS failed, {_ATTRIBUTES}
FROM titles LEFT JOIN ({LATEST_RESPONSES}) USING (tconst)
"""

EXPAND_LOOKUP_FIELDS = f"""
SELECT call_id, tconst,
    CASE WHEN body IS NULL THEN 'no_body' WHEN response IS NULL THEN 'invalid'
         WHEN n_keys = 0 THEN 'no_fields' WHEN n_keys = 12 THEN 'complete' ELSE 'partial' END AS outcome,
    n_keys, {_ATTRIBUTES}
FROM ({PARSED_CALLS})
"""

AWARD_KEYWORD_FLAG = f"""
SELECT row_id, awards AS awards_text, coalesce(awards LIKE '%win%' OR awards LIKE '%won%', false)::INTEGER AS has_win
FROM ({ENRICH_LOOKUP})
"""

ENRICH_RETRY_ROUNDS = f"""
WITH turns AS (
    SELECT tconst, n_keys, row_number() OVER (PARTITION BY tconst ORDER BY called_at, call_id) AS turn
    FROM ({PARSED_CALLS})
), ids AS (
    SELECT min(turn) FILTER (n_keys = 12) AS succeeds_in
    FROM (SELECT DISTINCT tconst FROM titles WHERE tconst IS NOT NULL) LEFT JOIN turns USING (tconst) GROUP BY tconst
), counts AS (
    SELECT round_no::INTEGER AS round_no, count(*) AS n_asked, count(*) FILTER (succeeds_in = round_no) AS n_succeeded
    FROM (SELECT unnest(range(1, count(DISTINCT succeeds_in) + 2)) AS round_no FROM ids)
    JOIN ids ON succeeds_in IS NULL OR succeeds_in >= round_no GROUP BY round_no
)
SELECT *, n_asked - n_succeeded AS n_pending FROM counts
WHERE round_no <= ALL (SELECT round_no FROM counts WHERE n_succeeded = 0)
"""
