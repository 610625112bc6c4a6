"""DuckDB SQL equivalents of the ``logits`` jobs."""

from reelwright.plans.titles_sql import TITLES_WITH_LINE_NUMBERS

_LOGIT_PAIRS = """
SELECT DISTINCT row_id, model_name, epoch_no,
    CASE WHEN usable THEN logits[1]::DOUBLE END AS a, CASE WHEN usable THEN logits[2]::DOUBLE END AS b
FROM (SELECT *, len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2]) AS usable FROM epoch_logits)
"""

_LABELLED_PREDICTIONS = f"""
SELECT model_name, epoch_no, label::INTEGER AS actual, (b > a)::INTEGER AS predicted,
    CASE WHEN label THEN a - b ELSE b - a END AS wrong_way
FROM ({_LOGIT_PAIRS}) JOIN titles USING (row_id) WHERE a IS NOT NULL AND label IS NOT NULL
"""

LOGITS_TO_SCORES = f"""
SELECT row_id, model_name, epoch_no,
    CASE WHEN a - b > 700 OR 1 / (1 + exp(a - b)) < 1e-300 THEN 0 ELSE 1 / (1 + exp(a - b)) END AS p,
    (b > a)::INTEGER AS predicted
FROM ({_LOGIT_PAIRS})
"""

EPOCH_METRICS = f"""
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY round(log_loss, 9), epoch_no) = 1 AS is_best
FROM (
    SELECT model_name, epoch_no, count(*) AS n_cases, avg((actual = predicted)::INTEGER) AS accuracy,
        avg(CASE WHEN wrong_way > 40 THEN wrong_way ELSE ln(1 + exp(wrong_way)) END) AS log_loss
    FROM ({_LABELLED_PREDICTIONS}) GROUP BY model_name, epoch_no
)
"""

CONFUSION_MATRIX = f"""
SELECT model_name, epoch_no, (cell // 2)::INTEGER AS actual, (cell % 2)::INTEGER AS predicted,
    count(*) FILTER (cell = own_cell) AS n_cases
FROM (SELECT model_name, epoch_no, 2 * actual + predicted AS own_cell, unnest(range(4)) AS cell FROM ({_LABELLED_PREDICTIONS}))
GROUP BY model_name, epoch_no, cell
"""

CLASSIFICATION_REPORT = f"""
WITH counts AS (
    SELECT model_name, epoch_no, class, count(*) FILTER (actual = class AND predicted = class) AS hits,
        count(*) FILTER (predicted = class) AS predictions, count(*) FILTER (actual = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({_LABELLED_PREDICTIONS})) GROUP BY model_name, epoch_no, class
), classes AS (
    SELECT model_name, epoch_no, class::VARCHAR AS report_row,
        coalesce(hits / nullif(predictions, 0), 0) AS precision_score,
        coalesce(hits / nullif(support, 0), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
        support
    FROM counts
)
SELECT * FROM classes
UNION ALL
SELECT model_name, epoch_no, 'macro', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY model_name, epoch_no
UNION ALL
SELECT model_name, epoch_no, 'weighted', sum(precision_score * support) / sum(support),
    sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name, epoch_no
"""

SCORE_FILE_SINK = f"""
WITH models AS (SELECT model_name, max(epoch_no) AS epoch_no FROM epoch_logits GROUP BY model_name), slots AS (
    SELECT row_id, file_name, line_no, unnest((SELECT list(model_name) FROM models)) AS model_name
    FROM ({TITLES_WITH_LINE_NUMBERS}) WHERE split_name <> 'train'
)
SELECT model_name, file_name, line_no, p, CASE predicted WHEN 1 THEN 'True' WHEN 0 THEN 'False' END AS prediction
FROM slots JOIN models USING (model_name) LEFT JOIN ({LOGITS_TO_SCORES}) USING (row_id, model_name, epoch_no)
"""
