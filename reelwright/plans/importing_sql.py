"""DuckDB SQL equivalent of the ``importing`` job."""

from reelwright.plans.ingest_sql import ACCEPTED_TITLE_RECORDS, CSV_RECORDS

IMPORT_DELIVERED_FILES = f"""
SELECT row_number() OVER (ORDER BY file_name, record_no) - 1 AS row_id, file_name,
    split_part(file_name, '-', 1) AS split_name, tconst, primary_title, original_title, start_year, end_year,
    runtime_minutes, num_votes, label
FROM ({CSV_RECORDS}) LEFT JOIN ({ACCEPTED_TITLE_RECORDS}) accepted USING (file_name, record_no)
WHERE record_no > 0 AND split_part(file_name, '-', 1) IN ('train', 'validation', 'test')
    AND (accepted.record_no IS NOT NULL OR split_part(file_name, '-', 1) <> 'train')
"""
