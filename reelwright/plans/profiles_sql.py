"""DuckDB SQL equivalents of the ``profiles`` jobs, excluding the approximate ones."""

from reelwright.plans.answers_sql import ENRICH_PLOTS_AWARDS
from reelwright.plans.titles_sql import TITLES_WITH_NUMBERS

_FILM_IDS = {
    "titles": "tconst",
    "writing": "movie",
    "directing": "movie",
    "lookup_calls": "tconst",
    "completions": "tconst",
}

_TEXT_COLUMNS = (
    "tconst",
    "primary_title",
    "original_title",
    "start_year",
    "end_year",
    "runtime_minutes",
)
_MISSING_VALUE_CHECKS = (
    *((name, "string", rf"{name} = '\N'") for name in _TEXT_COLUMNS),
    ("num_votes", "double", "isnan(num_votes)"),
    ("label", "boolean", "false"),
)

KEY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_distinct,
        coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS n_null, coalesce(max(n), 0) AS max_rows_per_id,
        coalesce(max(n), 0) <= 1 AS is_unique
    FROM (SELECT {key} AS id, count(*) AS n FROM {table} GROUP BY id)
    """ for table, key in _FILM_IDS.items())

REPEATED_TITLE_IDS = """
SELECT tconst, count(*) AS n_rows, count(DISTINCT file_name) AS n_files, count(DISTINCT split_name) AS n_splits,
    min(row_id) AS first_row_id, count(DISTINCT label) = 2 AS label_conflict
FROM titles WHERE tconst IS NOT NULL GROUP BY tconst HAVING count(*) > 1
"""

NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT split_name, '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
        count({name}) AS n_not_null, count(*) FILTER ({is_sentinel}) AS n_marked
    FROM titles GROUP BY split_name
    """ for name, data_type, is_sentinel in _MISSING_VALUE_CHECKS)

SPLIT_COLUMN_STATS = f"""
SELECT split_name, column_name, count(v) AS n_values, avg(v) AS mean_value, trunc(avg(v))::INTEGER AS mean_truncated,
    min(v) AS min_value, max(v) AS max_value, stddev_samp(v) AS sample_sd
FROM ({TITLES_WITH_NUMBERS})
UNPIVOT INCLUDE NULLS (v FOR column_name IN (start_year, end_year, runtime_minutes, num_votes))
GROUP BY split_name, column_name
"""

PLOT_LENGTH_HISTOGRAM = f"""
WITH lengths AS (
    SELECT length(plot) AS n, min(length(plot)) OVER () AS low, max(length(plot)) OVER () AS high
    FROM ({ENRICH_PLOTS_AWARDS}) JOIN titles USING (row_id) WHERE split_name = 'train' AND plot IS NOT NULL
), bins AS (
    SELECT low, high, unnest(range(CASE WHEN low = high THEN 1 ELSE 20 END)) AS bin_no
    FROM (SELECT DISTINCT low, high FROM lengths)
), binned AS (
    SELECT n, least(20 * (n - low) // greatest(high - low, 1), 19) AS bin_no FROM lengths
)
SELECT bin_no::INTEGER AS bin_no, low + bin_no * (high - low) / 20 AS lower_edge, count(n) AS n_plots,
    low::INTEGER AS min_length, high::INTEGER AS max_length
FROM bins LEFT JOIN binned USING (bin_no) GROUP BY bins.bin_no, low, high
"""

PREVIEW_ROWS = """
SELECT row_number() OVER (ORDER BY row_id) - 1 AS pos, row_id, file_name, split_name, tconst, primary_title
FROM titles QUALIFY pos BETWEEN 100 AND 119
"""
