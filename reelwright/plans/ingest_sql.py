"""DuckDB SQL equivalents of the ``ingest`` jobs."""

from reelwright.plans.titles_sql import parse_double_sql

_FIELDS = "tconst, primary_title, original_title, start_year, end_year, runtime_minutes, num_votes, label"

CSV_RECORDS = r"""
WITH files AS (
    SELECT file_name, modified_at, [
        regexp_replace(line, '\r?\n$', '')
        FOR line IN regexp_extract_all(file_text, '(?:"[^"]*"|[^"\n])+\n?') IF line <> chr(13) || chr(10)
    ] AS records
    FROM delivered_files WHERE file_name LIKE '%.csv'
), records AS (
    SELECT file_name, modified_at, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record
    FROM files
)
SELECT file_name, modified_at, record_no, [
    nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)
] AS fields
FROM records
"""

ACCEPTED_TITLE_RECORDS = f"""
SELECT *, split_part(file_name, '-', 1) AS split_name,
    fields[2] AS tconst, fields[3] AS primary_title, fields[4] AS original_title,
    fields[5] AS start_year, fields[6] AS end_year, fields[7] AS runtime_minutes,
    CASE WHEN isfinite({parse_double_sql("fields[8]")}) THEN {parse_double_sql("fields[8]")} END AS num_votes,
    CASE lower(fields[9]) WHEN 'true' THEN true WHEN 'false' THEN false END AS label
FROM ({CSV_RECORDS})
WHERE record_no > 0 AND len(fields) = CASE split_part(file_name, '-', 1)
    WHEN 'train' THEN 9 WHEN 'validation' THEN 8 WHEN 'test' THEN 8 END
"""

LOAD_TRAIN_SHARDS = f"SELECT file_name, {_FIELDS} FROM ({ACCEPTED_TITLE_RECORDS}) WHERE split_name = 'train'"

SHARD_SHAPES = f"""
WITH shards AS (
    SELECT file_name, 1::BIGINT AS n_files,
        count(*) FILTER (record_no > 0 AND len(fields) = 9) AS n_rows,
        count(*) FILTER (record_no > 0 AND len(fields) <> 9) AS n_rejected,
        coalesce(max(len(fields)) FILTER (record_no = 0), 0)::INTEGER AS n_columns
    FROM delivered_files LEFT JOIN ({CSV_RECORDS}) USING (file_name)
    WHERE file_name LIKE 'train-%.csv' GROUP BY file_name
)
SELECT * FROM shards
UNION ALL
SELECT 'ALL', count(*), coalesce(sum(n_rows), 0)::BIGINT, coalesce(sum(n_rejected), 0)::BIGINT, 8 FROM shards
"""

_INFERRED_TYPE = r"""
CASE WHEN count(field) = 0 THEN 'empty'
     WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+'))
        AND count(TRY_CAST(field AS INTEGER)) = count(field) THEN 'int'
     WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+'))
        AND count(TRY_CAST(field AS BIGINT)) = count(field) THEN 'bigint'
     WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?|NaN')) THEN 'double'
     WHEN bool_and(lower(field) IN ('true', 'false')) THEN 'boolean'
     ELSE 'string' END
"""

SHARD_COLUMN_TYPES = f"""
WITH cells AS (
    SELECT file_name, (generate_subscripts(fields, 1) - 1)::INTEGER AS column_no, unnest(fields) AS field
    FROM ({ACCEPTED_TITLE_RECORDS}) WHERE split_name = 'train'
), shards AS (
    SELECT file_name, column_no, count(field) AS n_filled, {_INFERRED_TYPE} AS inferred_type
    FROM cells GROUP BY file_name, column_no
), overall AS (
    SELECT column_no, {_INFERRED_TYPE} AS overall_type FROM cells GROUP BY column_no
)
SELECT shards.*, overall_type, inferred_type <> overall_type AS differs FROM shards JOIN overall USING (column_no)
"""

_STORED_TRAIN_ROWS = """
SELECT * REPLACE (CASE WHEN NOT isnan(num_votes) THEN num_votes END AS num_votes) FROM titles WHERE split_name = 'train'
"""

APPEND_DELIVERED_TITLES = f"""
SELECT *, count(*) OVER (PARTITION BY tconst) AS n_same_id
FROM (
    SELECT 'stored' AS origin, file_name, {_FIELDS} FROM ({_STORED_TRAIN_ROWS})
    UNION ALL
    SELECT 'delivered', * FROM ({LOAD_TRAIN_SHARDS})
)
"""

UPSERT_TRAIN_TITLES = f"""
WITH stored AS (
    SELECT {_FIELDS}, file_name FROM ({_STORED_TRAIN_ROWS}) WHERE tconst IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY row_id DESC) = 1
), delivered AS (
    SELECT {_FIELDS}, file_name FROM ({ACCEPTED_TITLE_RECORDS}) WHERE split_name = 'train' AND tconst IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY modified_at DESC, file_name DESC, record_no DESC) = 1
)
SELECT *, 'kept' AS outcome FROM stored WHERE tconst NOT IN (SELECT tconst FROM delivered)
UNION ALL
SELECT *, CASE WHEN tconst IN (SELECT tconst FROM stored) THEN 'updated' ELSE 'inserted' END FROM delivered
"""

_JSON_DOCUMENTS = """
SELECT file_name, CASE WHEN json_valid(file_text) THEN file_text END::JSON AS document FROM delivered_files
"""

JSON_RECORDS_SCAN = f"""
WITH files AS (
    SELECT file_name, json_extract(document, '$[*]') AS entries FROM ({_JSON_DOCUMENTS})
    WHERE file_name LIKE 'writing-%.json' AND json_type(document) = 'ARRAY'
), entries AS (
    SELECT file_name, generate_subscripts(entries, 1) - 1 AS entry_no, unnest(entries) AS entry FROM files
    WHERE len([entry FOR entry IN entries IF json_type(entry) IS DISTINCT FROM 'OBJECT']) = 0
)
SELECT file_name, entry_no, entry ->> 'movie' AS tconst, entry ->> 'writer' AS writer FROM entries
"""

JSON_COLUMNS_SCAN = f"""
WITH files AS (
    SELECT file_name,
        (document -> 'movie')::MAP(VARCHAR, VARCHAR) AS movies,
        (document -> 'director')::MAP(VARCHAR, VARCHAR) AS directors
    FROM ({_JSON_DOCUMENTS})
    WHERE file_name LIKE 'directing-%.json'
        AND json_type(document, '$.movie') = 'OBJECT' AND json_type(document, '$.director') = 'OBJECT'
)
SELECT file_name, row_key, tconst, director
FROM (SELECT file_name, unnest(map_keys(movies)) AS row_key, unnest(map_values(movies)) AS tconst FROM files)
FULL JOIN (
    SELECT file_name, unnest(map_keys(directors)) AS row_key, unnest(map_values(directors)) AS director FROM files
)
USING (file_name, row_key)
"""
