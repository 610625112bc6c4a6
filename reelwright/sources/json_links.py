"""Parse link tables from record-oriented or column-oriented JSON files.

Both parsers take one row per file (``file_name``, ``file_text``). A file that does not fully match the
expected schema, such as a truncated file, is never partially parsed: it produces a single row with
``is_readable`` set to false.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.basics import with_pushdown_barrier
from reelwright.functions.documents import parse_strict_json


def parse_json_records(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse files like ``[{"a": ..., "b": ...}, ...]`` into rows, with the array index as ``entry_no``."""
    fields = ", ".join(f"`{key}` string" for key in keys)
    entries = _explode_documents(
        files,
        f"array<struct<{fields}>>",
        F.posexplode_outer("document"),
        F.forall("document", F.isnotnull),
    )
    return entries.select(
        "file_name",
        "is_readable",
        F.col("place").cast("bigint").alias("entry_no"),
        "entry.*",
    )


def parse_json_columns(files: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Parse files like ``{"a": {"0": ...}, "b": {"0": ...}}`` into rows, matching values on ``row_key``."""
    left_map = F.col("document")[left_col]
    right_map = F.col("document")[right_col]
    pairs = F.map_zip_with(
        left_map,
        right_map,
        lambda _, a, b: F.struct(a.alias(left_col), b.alias(right_col)),
    )
    schema = (
        f"struct<`{left_col}` map<string,string>, `{right_col}` map<string,string>>"
    )
    entries = _explode_documents(
        files,
        schema,
        F.explode_outer(pairs),
        left_map.isNotNull() & right_map.isNotNull(),
    )
    return entries.select(
        "file_name", "is_readable", F.col("place").alias("row_key"), "entry.*"
    )


def _explode_documents(
    files: DataFrame, schema: str, explode_expr: Column, is_valid: Column
) -> DataFrame:
    documents = files.select(
        "file_name",
        with_pushdown_barrier(parse_strict_json(F.col("file_text"), schema)).alias(
            "document"
        ),
    )
    documents = documents.withColumn("document", F.when(is_valid, F.col("document")))
    exploded = documents.withColumn("is_readable", F.isnotnull("document")).select(
        "file_name", "is_readable", explode_expr.alias("place", "entry")
    )
    return exploded.filter("place IS NOT NULL OR NOT is_readable")
