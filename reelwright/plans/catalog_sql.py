"""DuckDB SQL equivalents of the ``catalog`` jobs."""

from functools import reduce

from reelwright import presets
from reelwright.plans.titles_sql import TITLES_WITH_NUMBERS, join_key_sql


def canonical_genre(rules: tuple[tuple[str, str], ...]) -> str:
    base_expr = "coalesce(lower(genre), 'unknown')"
    return reduce(
        lambda expr, rule: f"replace({expr}, '{rule[0]}', '{rule[1]}')",
        rules,
        base_expr,
    )


_CANONICAL_GENRE = canonical_genre(presets.GENRE_RULES)

_ENTRIES = f"""
SELECT {join_key_sql("title")} AS title_key, entry_no, release_year AS start_year, genre
FROM film_catalog WHERE title IS NOT NULL
"""

_KEYED_TITLES = f"SELECT *, {join_key_sql('primary_title')} AS title_key FROM ({TITLES_WITH_NUMBERS})"

PREPARE_CATALOG = f"""
SELECT *, count(*) OVER (PARTITION BY title_key) AS n_entries FROM ({_ENTRIES})
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY title_key)
"""

TAGGED_TITLES = f"""
SELECT *, string_split({_CANONICAL_GENRE}, ',') AS tags
FROM ({_KEYED_TITLES}) LEFT JOIN ({PREPARE_CATALOG}) USING (title_key, start_year)
"""

CATALOG_TITLE_SEARCH = f"""
SELECT entry_no, title, release_year, genre, entry_no = max(entry_no) OVER () AS is_kept
FROM film_catalog WHERE {join_key_sql("title")} = 'untitled'
"""

CATALOG_GENRE_TAGS = f"""
SELECT entry_no, {_CANONICAL_GENRE} AS canonical, string_split(canonical, ',') AS tags FROM film_catalog
"""

CATALOG_CSV_ROUNDTRIP = """
SELECT entry_no, release_year, nullif(title, '') AS title, nullif(genre, '') AS genre, nullif(plot, '') AS plot
FROM film_catalog
"""

ATTACH_CATALOG_GENRES = f"SELECT row_id, tconst, title_key, start_year, entry_no, genre FROM ({TAGGED_TITLES})"

ATTACH_GENRES_KEEP_REMAKES = f"""
SELECT row_id, count(candidate.entry_no) AS n_candidates, max(candidate.entry_no) AS entry_no,
    first(candidate.genre ORDER BY candidate.entry_no DESC) AS genre,
    count(candidate.entry_no) > 0 AND count(title.entry_no) = 0 AS recovered
FROM ({TAGGED_TITLES}) AS title LEFT JOIN ({_ENTRIES}) AS candidate USING (title_key, start_year)
GROUP BY row_id
"""

CATALOG_MATCH_REPORT = f"""
WITH entries AS ({_ENTRIES}), classified AS (
    SELECT split_name, CASE
        WHEN title_key IS NULL OR start_year IS NULL THEN 'no_key'
        WHEN entry_no IS NOT NULL THEN 'matched'
        WHEN EXISTS (FROM entries AS e WHERE e.title_key = t.title_key AND e.start_year = t.start_year)
            THEN 'lost_to_dedup'
        WHEN EXISTS (FROM entries AS e WHERE e.title_key = t.title_key) THEN 'other_year'
        ELSE 'absent' END AS outcome
    FROM ({TAGGED_TITLES}) AS t
)
SELECT split_name, outcome, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY split_name) AS share_of_split
FROM classified GROUP BY split_name, outcome
"""

DISTINCT_GENRES = f"""
SELECT genre, count(*) AS n_rows, count(*) OVER () AS n_distinct
FROM ({TAGGED_TITLES}) WHERE split_name = 'train' GROUP BY genre
"""

KEPT_GENRE_SLOTS = f"""
SELECT row_id, len(kept)::INTEGER AS n_kept, {", ".join(f"kept[{index + 1}] AS genre_{index}" for index in range(7))}
FROM (
    SELECT row_id,
        list_filter(tags, lambda tag, place: tag IN {presets.KEPT_GENRES} AND list_position(tags, tag) = place) AS kept
    FROM ({TAGGED_TITLES})
)
"""
