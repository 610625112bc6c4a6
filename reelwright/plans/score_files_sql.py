"""DuckDB SQL equivalents of the ``score_files`` jobs."""

from reelwright.plans.titles_sql import TITLES_WITH_LINE_NUMBERS, parse_double_sql

_ENSEMBLE_MEMBERS = ("text_1", "text_2", "text_3", "text_4", "tree")
_WEIGHTED_TEXT_SUM = "0.125 * text_1 + 0.125 * text_2 + 0.125 * text_3 + 0.125 * text_4"


def probability(expr: str) -> str:
    return f"CASE WHEN {parse_double_sql(expr)} BETWEEN 0 AND 1 THEN {parse_double_sql(expr)} END"


_SCORES = f"SELECT model_name, file_name, line_no, {probability('line_text')} AS p FROM score_lines"

BLENDED_POSITIONS = f"""
SELECT *, {_WEIGHTED_TEXT_SUM} + 0.5 * tree AS score,
    CASE WHEN score > 0.5 THEN 'True' WHEN score <= 0.5 THEN 'False' END AS prediction
FROM (
    SELECT file_name, line_no, count(p)::INTEGER AS n_scores,
        {", ".join(f"max(p) FILTER (model_name = '{name}') AS {name}" for name in _ENSEMBLE_MEMBERS)}
    FROM ({_SCORES}) WHERE model_name IN {_ENSEMBLE_MEMBERS} GROUP BY file_name, line_no
)
"""

ATTACH_SCORES = f"""
SELECT row_id, file_name, line_no, tconst, p
FROM ({TITLES_WITH_LINE_NUMBERS}) LEFT JOIN (FROM ({_SCORES}) WHERE model_name = 'text_1') USING (file_name, line_no)
"""

ENSEMBLE_SUBMISSION = f"""
SELECT row_id, file_name, line_no, tconst, coalesce(n_scores, 0) AS n_scores, score, prediction
FROM ({TITLES_WITH_LINE_NUMBERS}) LEFT JOIN ({BLENDED_POSITIONS}) USING (file_name, line_no)
WHERE split_name <> 'train'
"""

SCORE_FILE_AUDIT = f"""
WITH files AS (
    SELECT model_name, file_name FROM score_lines
    UNION
    SELECT unnest({list(_ENSEMBLE_MEMBERS)}), file_name FROM titles WHERE split_name <> 'train'
), sized AS (
    SELECT *, (SELECT count(*) FROM titles WHERE titles.file_name = files.file_name) AS n_titles FROM files
)
SELECT model_name, file_name, n_titles, count(line_no) AS n_lines,
    count(line_no) FILTER (p IS NULL) AS n_invalid,
    count(*) FILTER (line_no < 0 OR line_no >= n_titles) AS n_surplus,
    n_titles - (n_lines - n_surplus) AS n_missing,
    count(*) FILTER (p > 0.5) AS n_above_half,
    n_invalid = 0 AND n_surplus = 0 AND n_missing = 0 AS is_ok
FROM sized LEFT JOIN ({_SCORES}) USING (model_name, file_name) GROUP BY model_name, file_name, n_titles
"""

ENSEMBLE_EVALUATION = f"""
WITH cases AS (
    SELECT label, {", ".join(_ENSEMBLE_MEMBERS)}, score AS blend, {_WEIGHTED_TEXT_SUM} + 0.5 * (tree > 0.5)::DOUBLE AS blend_hard_tree
    FROM ({TITLES_WITH_LINE_NUMBERS}) JOIN ({BLENDED_POSITIONS}) USING (file_name, line_no)
    WHERE label IS NOT NULL AND n_scores = 5
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY scorer ORDER BY p) + (count(*) OVER (PARTITION BY scorer, p) - 1) / 2 AS midrank
    FROM cases UNPIVOT (p FOR scorer IN (COLUMNS(* EXCLUDE (label))))
)
SELECT scorer, count(*) AS n_cases, avg(((p > 0.5) = label)::INTEGER) AS accuracy,
    avg(-ln(greatest(CASE WHEN label THEN p ELSE 1 - p END, 1e-15))) AS log_loss,
    (avg(midrank) FILTER (label) - (count(*) FILTER (label) + 1) / 2)
        / nullif(count(*) FILTER (NOT label), 0) AS roc_auc
FROM ranked GROUP BY scorer
"""

THRESHOLD_SWEEP = f"""
WITH cases AS (
    SELECT model_name, label, p, unnest(range(101))::INTEGER AS threshold_pct
    FROM ({TITLES_WITH_LINE_NUMBERS}) JOIN ({_SCORES}) USING (file_name, line_no)
    WHERE label IS NOT NULL AND p IS NOT NULL
)
SELECT model_name, threshold_pct,
    count(*) FILTER (passes AND label) AS true_pos, count(*) FILTER (passes AND NOT label) AS false_pos,
    count(*) FILTER (NOT passes AND NOT label) AS true_neg, count(*) FILTER (NOT passes AND label) AS false_neg,
    avg((passes = label)::INTEGER) AS accuracy
FROM (SELECT *, p >= threshold_pct::DOUBLE / 100 AS passes FROM cases) GROUP BY model_name, threshold_pct
"""

MODEL_AGREEMENT = f"""
WITH valid AS (FROM ({_SCORES}) WHERE p IS NOT NULL)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_shared,
    avg(((a.p > 0.5) = (b.p > 0.5))::INTEGER) AS share_same_class, avg(abs(a.p - b.p)) AS mean_abs_diff,
    CASE WHEN min(a.p) < max(a.p) AND min(b.p) < max(b.p) THEN corr(a.p, b.p) END AS correlation
FROM valid AS a JOIN valid AS b USING (file_name, line_no) WHERE a.model_name < b.model_name
GROUP BY a.model_name, b.model_name
"""
