"""DuckDB SQL equivalents of the ``features`` jobs."""

from reelwright import presets
from reelwright.plans.answers_sql import ENRICH_PLOTS_AWARDS
from reelwright.plans.catalog_sql import TAGGED_TITLES, canonical_genre
from reelwright.plans.lookups_sql import AWARD_KEYWORD_FLAG, ENRICH_LOOKUP
from reelwright.plans.titles_sql import TITLES_WITH_NUMBERS, parse_integer_sql

_YEAR_FLAGS = {
    f"year_{low}_{high}": f"coalesce(start_year BETWEEN {low} AND {high}, false)::INTEGER"
    for low, high in presets.YEAR_RANGES
}
_YEAR_COLUMNS = ", ".join(f"{flag} AS {name}" for name, flag in _YEAR_FLAGS.items())
_GENRE_COLUMNS = ", ".join(
    f"list_contains(tags, '{tag}')::INTEGER AS genre_{tag.replace('-', '_')}"
    for tag in presets.KEPT_GENRES
)

_ROW_TAGS = f"""
SELECT DISTINCT * FROM (SELECT row_id, split_name, label, unnest(tags) AS tag FROM ({TAGGED_TITLES}))
WHERE tag NOT IN {presets.STOP_TAGS}
"""


def _impute_and_scale_sql(window_clause: str) -> str:
    return f"""
    WITH filled AS (
        SELECT row_id, split_name,
            coalesce(runtime_minutes, trunc(avg(runtime_minutes) {window_clause})::INTEGER) AS runtime_minutes,
            coalesce(num_votes, min(num_votes) {window_clause}) AS num_votes
        FROM ({TITLES_WITH_NUMBERS})
    )
    SELECT *, CASE WHEN num_votes IS NOT NULL THEN coalesce(
        (num_votes - avg(num_votes) {window_clause}) / nullif(stddev_samp(num_votes) {window_clause}, 0), 0
    ) END AS votes_scaled
    FROM filled
    """


_OVER_TRAIN_ROWS = "FILTER (split_name = 'train') OVER ()"

YEAR_RANGE_INDICATORS = (
    f"SELECT row_id, start_year, {_YEAR_COLUMNS} FROM ({TITLES_WITH_NUMBERS})"
)

IMPUTE_AND_SCALE = (
    f"SELECT * EXCLUDE (split_name) FROM ({_impute_and_scale_sql(_OVER_TRAIN_ROWS)})"
)

IMPUTE_AND_SCALE_PER_SPLIT = _impute_and_scale_sql("OVER (PARTITION BY split_name)")

TAG_VOCABULARY = f"""
SELECT tag, (row_number() OVER (ORDER BY tag) - 1)::INTEGER AS tag_index, count(*) AS n_rows
FROM ({_ROW_TAGS}) WHERE split_name = 'train' GROUP BY tag
"""

RETAG_WITH_CUSTOM_RULES = f"""
WITH row_tags AS (
    SELECT DISTINCT row_id, split_name, unnest(string_split({canonical_genre(presets.EXAMPLE_GENRE_RULES)}, ',')) AS tag
    FROM ({TAGGED_TITLES})
), retagged AS (
    SELECT tag, (row_number() OVER (ORDER BY tag) - 1)::INTEGER AS new_index,
        count(*) FILTER (split_name = 'train') AS n_new, count(*) FILTER (split_name <> 'train') AS n_hidden
    FROM row_tags WHERE tag NOT IN {presets.EXAMPLE_STOP_TAGS} GROUP BY tag HAVING n_new > 0
)
SELECT tag, tag_index AS old_index, new_index, coalesce(n_rows, 0) AS n_old, coalesce(n_new, 0) AS n_new,
    coalesce(n_hidden, 0) AS n_hidden
FROM ({TAG_VOCABULARY}) FULL JOIN retagged USING (tag)
"""

_ENCODED_ROWS = f"""
SELECT row_id,
    coalesce(list(tag_index ORDER BY tag_index) FILTER (tag_index IS NOT NULL), []) AS hot_indices,
    coalesce(list(tag ORDER BY tag) FILTER (tag_index IS NOT NULL), []) AS known_tags,
    (count(tag) - count(tag_index))::INTEGER AS n_unseen
FROM titles LEFT JOIN ({_ROW_TAGS}) USING (row_id) LEFT JOIN ({TAG_VOCABULARY}) USING (tag)
GROUP BY row_id
"""

GENRE_MULTI_HOT = f"""
SELECT row_id, (SELECT count(*) FROM ({TAG_VOCABULARY}))::INTEGER AS n_indicators, hot_indices, n_unseen
FROM ({_ENCODED_ROWS})
"""

TOP_CORRELATED_GENRES = f"""
WITH indicators AS (
    SELECT tag, label::INTEGER AS label, list_contains(tags, tag)::INTEGER AS has_tag
    FROM (
        SELECT label, tags, unnest((SELECT list(tag) FROM ({TAG_VOCABULARY}))) AS tag
        FROM ({TAGGED_TITLES}) WHERE split_name = 'train' AND label IS NOT NULL
    )
), correlations AS (
    SELECT tag, corr(has_tag, label) AS correlation, sum(has_tag)::BIGINT AS n_rows FROM indicators
    GROUP BY tag HAVING min(has_tag) < max(has_tag) AND min(label) < max(label)
)
SELECT (row_number() OVER (ORDER BY round(abs(correlation), 9) DESC, tag))::INTEGER AS rank_no, *
FROM correlations QUALIFY rank_no <= 7
"""

TAG_DRIFT = f"""
SELECT tag, count(*) FILTER (split_name = 'train') AS n_train, count(*) FILTER (split_name <> 'train') AS n_hidden,
    n_train / (SELECT nullif(count(*), 0) FROM titles WHERE split_name = 'train') AS share_train,
    n_hidden / (SELECT nullif(count(*), 0) FROM titles WHERE split_name <> 'train') AS share_hidden,
    n_train = 0 AS is_unseen
FROM ({_ROW_TAGS}) GROUP BY tag
"""

FEATURE_TABLE = f"""
SELECT row_id, split_name, tconst, title_key, start_year, scaled.runtime_minutes, votes_scaled,
    label::INTEGER AS label, [{", ".join(_YEAR_FLAGS.values())}] AS year_flags, known_tags AS tags
FROM ({TAGGED_TITLES}) JOIN ({IMPUTE_AND_SCALE}) AS scaled USING (row_id) JOIN ({_ENCODED_ROWS}) USING (row_id)
"""

TREE_FEATURES = f"""
SELECT row_id, split_name, label::INTEGER AS label, scaled.runtime_minutes, votes_scaled, coalesce(awards, 0) AS awards,
    {_YEAR_COLUMNS}, {_GENRE_COLUMNS}
FROM ({TAGGED_TITLES}) JOIN ({IMPUTE_AND_SCALE}) AS scaled USING (row_id) JOIN ({ENRICH_PLOTS_AWARDS}) USING (row_id)
"""

BASELINE_FEATURES = f"""
SELECT row_id, label::INTEGER AS label,
    coalesce({parse_integer_sql("start_year")}, 2012) AS start_year,
    coalesce({parse_integer_sql("runtime_minutes")}, 0) AS runtime_minutes,
    coalesce(TRY_CAST(trunc(num_votes) AS INTEGER), 0) AS num_votes,
    has_win AS awards,
    coalesce({parse_integer_sql("translate(boxoffice, '$,', '')", "BIGINT")}, 0) AS boxoffice
FROM titles JOIN ({ENRICH_LOOKUP}) USING (row_id) JOIN ({AWARD_KEYWORD_FLAG}) USING (row_id)
"""

CORRELATION_MATRIX = f"""
WITH wide AS (
    SELECT row_id, COLUMNS(* EXCLUDE (row_id, split_name))::DOUBLE
    FROM ({TREE_FEATURES}) JOIN (SELECT row_id, start_year FROM ({TITLES_WITH_NUMBERS})) USING (row_id)
    WHERE split_name = 'train'
), cells AS (
    -- A row of nulls keeps every pair in the result when there are no train rows.
    FROM (FROM wide UNION ALL BY NAME SELECT NULL AS row_id)
    UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.v + b.v) AS n_pairs,
    CASE WHEN isfinite(corr(a.v, b.v)) THEN corr(a.v, b.v) END AS correlation
FROM cells AS a JOIN cells AS b ON a.row_id IS NOT DISTINCT FROM b.row_id GROUP BY a.name, b.name
"""
