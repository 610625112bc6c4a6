"""DuckDB SQL equivalents of the ``credits`` jobs."""

from reelwright.plans.ingest_sql import (
    ACCEPTED_TITLE_RECORDS,
    JSON_COLUMNS_SCAN,
    JSON_RECORDS_SCAN,
)
from reelwright.plans.titles_sql import TITLES_WITH_NUMBERS

_CREDITS = """
SELECT 'writer' AS credit_role, entry_no, movie, writer AS person_id FROM writing
UNION ALL
SELECT 'director', entry_no, movie, director FROM directing
"""

_NORMALIZED_TITLE_COLUMNS = """
translate(lower(primary_title), 'áéớú', 'aeou') AS primary_title,
translate(lower(original_title), 'áéớú', 'aeou') AS original_title
"""

CLEAN_TITLES_WITH_CREDITS = f"""
SELECT row_id, split_name, tconst, {_NORMALIZED_TITLE_COLUMNS},
    (SELECT list(writer ORDER BY entry_no) FROM writing WHERE movie = tconst) AS writers,
    (SELECT list(director ORDER BY entry_no) FROM directing WHERE movie = tconst) AS directors
FROM titles
"""

CLEAN_DELIVERED_TITLES = f"""
WITH writing AS (
    SELECT tconst, list(writer ORDER BY file_name, entry_no) AS writers FROM ({JSON_RECORDS_SCAN}) GROUP BY tconst
), directing AS (
    SELECT tconst, list(director ORDER BY file_name, length(row_key), row_key) AS directors
    FROM ({JSON_COLUMNS_SCAN}) GROUP BY tconst
)
SELECT file_name, record_no, tconst, {_NORMALIZED_TITLE_COLUMNS}, writers, directors
FROM ({ACCEPTED_TITLE_RECORDS}) LEFT JOIN writing USING (tconst) LEFT JOIN directing USING (tconst)
WHERE split_name = 'train'
"""

CREDIT_LINK_AUDIT = rf"""
WITH credits AS ({_CREDITS})
SELECT roles.credit_role,
    count(entry_no) AS n_entries,
    count(entry_no) FILTER (movie IS NULL) AS n_no_film,
    count(movie) FILTER (movie NOT IN (SELECT tconst FROM titles WHERE tconst IS NOT NULL)) AS n_unknown_film,
    count(entry_no) FILTER (person_id IS NULL OR person_id = '\N') AS n_no_person,
    count(entry_no) - count(DISTINCT [movie, person_id]) FILTER (entry_no IS NOT NULL) AS n_repeats,
    (SELECT count(*) FROM titles WHERE NOT EXISTS (
        SELECT 1 FROM credits AS c WHERE c.credit_role = roles.credit_role AND c.movie = tconst
    )) AS n_titles_without
FROM (VALUES ('writer'), ('director')) AS roles (credit_role) LEFT JOIN credits USING (credit_role)
GROUP BY roles.credit_role
"""

PERSON_LABEL_RATES = rf"""
SELECT credit_role, person_id, count(DISTINCT movie) AS n_films, count(label) AS n_labelled,
    avg(label::INTEGER) AS share_true, min(start_year) AS first_year, max(start_year) AS last_year
FROM (SELECT DISTINCT credit_role, person_id, movie FROM ({_CREDITS}) WHERE movie IS NOT NULL AND person_id <> '\N')
LEFT JOIN ({TITLES_WITH_NUMBERS}) ON movie = tconst
GROUP BY credit_role, person_id
"""
