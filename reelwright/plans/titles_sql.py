"""DuckDB SQL equivalents of the ``titles`` jobs, plus expressions shared with other queries."""


def parse_integer_sql(expr: str, data_type: str = "INTEGER") -> str:
    return rf"TRY_CAST(regexp_extract({expr}, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS {data_type})"


def parse_double_sql(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS DOUBLE) END"


def join_key_sql(expr: str) -> str:
    unaccented = f"""array_to_string([
        CASE WHEN unicode(c) BETWEEN 192 AND 591 OR unicode(c) BETWEEN 7680 AND 7935 THEN strip_accents(c)
             WHEN unicode(c) BETWEEN 768 AND 879 THEN ''
             ELSE c END
        FOR c IN string_split(lower({expr}), '')], '')"""
    translated = f"translate({unaccented}, 'øłđðı', 'olddi')"
    return f"replace(replace(replace(replace({translated}, 'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe'), 'þ', 'th')"


_REPAIRED_YEAR = r"coalesce(nullif(start_year, '\N'), end_year)"

TITLES_WITH_NUMBERS = f"""
SELECT * REPLACE (
    {parse_integer_sql(_REPAIRED_YEAR)} AS start_year,
    {parse_integer_sql("end_year")} AS end_year,
    {parse_integer_sql("runtime_minutes")} AS runtime_minutes,
    TRY_CAST(trunc(num_votes) AS INTEGER) AS num_votes)
FROM titles
"""

TITLES_WITH_LINE_NUMBERS = """
SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY row_id) - 1 AS line_no FROM titles
"""

TYPED_TITLES = f"SELECT row_id, start_year, end_year, runtime_minutes, num_votes FROM ({TITLES_WITH_NUMBERS})"

TITLE_MATCH_KEYS = f"""
SELECT row_id, {join_key_sql("primary_title")} AS title_key, {join_key_sql("original_title")} AS original_key FROM titles
"""
