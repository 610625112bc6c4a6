"""Import raw files into a data directory that downstream jobs can read."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelwright.concurrency import run_concurrently
from reelwright.operators.positions import number_rows_globally
from reelwright.outputs import OutputStore
from reelwright.plans.catalog import read_catalog_csv
from reelwright.plans.credits import CREDIT_TABLES
from reelwright.plans.ingest import read_delivered_credits, ingest_title_files
from reelwright.sources.tables import SCHEMAS, create_table, has_table, read_table


def import_delivered_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    catalog_csv: str | None = None,
    catalog_schema: str = SCHEMAS["film_catalog"],
) -> DataFrame:
    """Create a data directory from raw title and credit files, and return its ``titles`` table.

    Writes ``titles``, ``writing``, ``directing`` and, if ``catalog_csv`` is given, ``film_catalog`` to
    the output directory. Rows are numbered from 0 by file name and position in the file. Invalid records
    are listed in ``rejected_titles``. Each table is published only once it is complete and is never
    overwritten, so a rerun creates only the missing tables.
    """
    outputs = OutputStore(spark, output_dir)

    def save_table(table_name: str, df: DataFrame) -> None:
        if "entry_no" in df.columns:
            df, _ = number_rows_globally(
                df.withColumnRenamed("entry_no", "place"), ["place"], "entry_no"
            )
        create_table(df, outputs.folder.path, table_name)

    def is_table_missing(table_name: str) -> bool:
        return not has_table(spark, outputs.folder.path, table_name)

    tables = {}
    if is_table_missing("titles"):
        tables["titles"] = ingest_title_files(spark, data_dir, outputs, landing_dir)
    if missing_roles := [
        role
        for role, table_name in CREDIT_TABLES.items()
        if is_table_missing(table_name)
    ]:
        credits_by_role = read_delivered_credits(spark, data_dir, outputs, landing_dir)
        for role in missing_roles:
            tables[CREDIT_TABLES[role]] = credits_by_role[role].withColumnsRenamed(
                {"tconst": "movie", "person_id": role}
            )
    if catalog_csv and is_table_missing("film_catalog"):
        tables["film_catalog"] = read_catalog_csv(spark, catalog_csv, catalog_schema)
    run_concurrently(
        spark,
        (partial(save_table, table_name, df) for table_name, df in tables.items()),
    )
    return read_table(spark, outputs.folder.path, "titles")
