"""Ingestion jobs for delivered files: CSV title shards and JSON credits.

Every job reads the ``delivered_files`` table, or the files in ``landing_dir`` if provided.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.numbers import (
    parse_finite_double,
    nan_to_null,
    total,
    parse_boolean,
)
from reelwright.functions.text import matches_glob
from reelwright.operators.checks import require_unique
from reelwright.operators.grouping import keep_last
from reelwright.operators.joins import join_lookup
from reelwright.operators.positions import number_rows_globally
from reelwright.outputs import OutputStore
from reelwright.plans.titles import is_train
from reelwright.sources.csv_records import (
    compatible_type_mask,
    narrowest_type,
    read_records,
    split_records,
)
from reelwright.sources.folders import read_folder
from reelwright.sources.json_links import parse_json_columns, parse_json_records
from reelwright.sources.tables import read_table
from reelwright.storage import checkpoint

TRAIN_SHARDS = "train-*.csv"
TITLE_FILES = "{train,validation,test}{-,_}*.csv"

# Each record starts with an unused row index, followed by these fields. Only train files include the label.
TEXT_FIELDS = (
    "tconst",
    "primary_title",
    "original_title",
    "start_year",
    "end_year",
    "runtime_minutes",
)
TITLE_FIELDS = (*TEXT_FIELDS, "num_votes", "label")

# Sort key that orders a film's versions from oldest to newest. Stored rows sort before any delivery,
# and are ordered among themselves only by ``record_no``, which is their row id.
_VERSION_COLUMNS = ("is_delivered", "modified_at", "delivery_name", "record_no")


def parse_title_records(records: DataFrame) -> DataFrame:
    """Add ``split_name``, the title fields and ``status``, which is ``accepted``, ``rejected`` or ``header``.

    The split is taken from the file name prefix. A record is rejected if it has the wrong number
    of fields. Only rejected records retain their raw text in ``record``.
    """
    split_name = F.regexp_extract("file_name", "^[a-z]*", 0)
    n_fields = len(TITLE_FIELDS) + F.col("file_name").startswith("train").cast("int")
    status = (
        F.when(F.coalesce("record_no", F.lit(0)) == 0, "header")
        .when(F.size("fields") == n_fields, "accepted")
        .otherwise("rejected")
    )
    values = {
        name: F.nullif(F.get("fields", index), F.lit(""))
        for index, name in enumerate(TITLE_FIELDS, 1)
    }
    values["num_votes"] = parse_finite_double(values["num_votes"])
    values["label"] = parse_boolean(values["label"])
    raw_text = F.when(status == "rejected", F.col("record"))
    return records.withColumns(
        {"split_name": split_name, "status": status, "record": raw_text, **values}
    )


def select_title_rows(records: DataFrame) -> DataFrame:
    """Return the accepted and rejected records in their storage schema, excluding headers."""
    return parse_title_records(records).filter("record_no > 0").drop("fields")


def ingest_title_files(
    spark: SparkSession, data_dir: str, outputs: OutputStore, landing_dir: str | None
) -> DataFrame:
    """Build the title table from CSV files named after their split, such as ``train-1.csv`` or ``test_new.csv``.

    Rejected records are set aside in ``rejected_titles``, with their file and place. Those of train
    files give no row. Any other stays as a row of nulls, so that files of predictions keep one line per record.
    """
    rows = checkpoint(
        select_title_rows(_read_records(spark, data_dir, landing_dir, TITLE_FILES))
    )
    is_accepted = F.col("status") == "accepted"
    outputs.write_table(
        "rejected_titles",
        rows.filter(~is_accepted).select("file_name", "record_no", "record"),
    )
    values = (F.when(is_accepted, F.col(name)).alias(name) for name in TITLE_FIELDS)
    titles = rows.filter(is_accepted | ~is_train()).select(
        "file_name", "record_no", "split_name", *values
    )
    numbered, _ = number_rows_globally(titles, ["file_name", "record_no"], "row_id")
    return numbered.select("row_id", "file_name", "split_name", *TITLE_FIELDS)


def read_delivered_rows(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> DataFrame:
    """Read the accepted train records with their source file and version columns."""
    accepted = select_title_rows(_read_records(spark, data_dir, landing_dir)).filter(
        "status = 'accepted'"
    )
    versioned = accepted.withColumns(
        {"is_delivered": F.lit(True), "delivery_name": F.col("file_name")}
    )
    return versioned.select(*TITLE_FIELDS, "file_name", *_VERSION_COLUMNS)


def read_delivered_credits(
    spark: SparkSession, data_dir: str, outputs: OutputStore, landing_dir: str | None
) -> dict[str, DataFrame]:
    """Return credits by role as ``tconst``, ``person_id`` and an ``entry_no`` that sorts by file and position."""
    writers = json_records_scan(
        spark, data_dir, outputs.folder.path, landing_dir=landing_dir
    )
    directors = json_columns_scan(
        spark, data_dir, outputs.folder.path, landing_dir=landing_dir
    )
    return {
        "writer": writers.selectExpr(
            "struct(file_name, entry_no) AS entry_no", "tconst", "writer AS person_id"
        ),
        "director": directors.selectExpr(
            "struct(file_name, length(row_key), row_key) AS entry_no",
            "tconst",
            "director AS person_id",
        ),
    }


def load_train_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None
) -> DataFrame:
    """Read all training shards with a common schema and write them to a single table.

    Writes ``train_records``, partitioned by status (accepted, rejected or header),
    and ``shard_counts``, the row counts per shard and in total. Returns the accepted rows.
    """
    outputs = OutputStore(spark, output_dir)
    parsed = parse_title_records(_read_records(spark, data_dir, landing_dir))
    stored = outputs.write_table(
        "train_records", _with_field_count(parsed).drop("fields"), per="status"
    )
    outputs.write_table("shard_counts", _summarize_shard_shapes(stored))
    return stored.filter("status = 'accepted'").select("file_name", *TITLE_FIELDS)


def shard_shapes(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Count each training shard's rows, rejected records and columns, with a total row named ``ALL``."""
    return _summarize_shard_shapes(
        _with_field_count(
            parse_title_records(_read_records(spark, data_dir, landing_dir))
        )
    )


def shard_column_types(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Infer each shard's column types and compare them with the types inferred across all shards.

    A mismatch means that per-shard schema inference would produce incompatible schemas.
    """
    accepted = parse_title_records(_read_records(spark, data_dir, landing_dir)).filter(
        "status = 'accepted'"
    )
    fields = accepted.select(
        "file_name", F.posexplode("fields").alias("column_no", "field")
    )
    per_shard = checkpoint(
        fields.groupBy("file_name", "column_no").agg(
            F.count_if(F.col("field") != "").alias("n_filled"),
            F.bit_and(compatible_type_mask(F.col("field"))).alias("types"),
        )
    )
    # Safe to broadcast: one row per field position, so at most nine rows.
    overall = per_shard.groupBy("column_no").agg(
        narrowest_type(F.bit_and("types")).alias("overall_type")
    )
    typed = per_shard.join(F.broadcast(overall), "column_no").select(
        "file_name",
        "column_no",
        "n_filled",
        narrowest_type(F.col("types")).alias("inferred_type"),
        "overall_type",
    )
    return typed.withColumn("differs", F.col("inferred_type") != F.col("overall_type"))


def append_delivered_titles(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Append the delivered shards to the stored train rows and add the row count per id.

    Rows are not deduplicated. Null ids are counted as a single group.
    """
    stored = _read_stored_rows(spark, data_dir)
    rows = checkpoint(
        stored.unionByName(read_delivered_rows(spark, data_dir, landing_dir))
    )
    # Wrap the join key in a struct to make the join null-safe.
    keyed = rows.withColumn("id", F.struct("tconst"))
    id_counts = keyed.groupBy("id").agg(F.count("*").alias("n_same_id"))
    with_counts = join_lookup(
        keyed, id_counts, ["id"], spread_by=F.struct("file_name", "record_no")
    )
    origin = F.when(F.col("is_delivered"), "delivered").otherwise("stored")
    return with_counts.select(
        origin.alias("origin"), "file_name", *TITLE_FIELDS, "n_same_id"
    )


def upsert_train_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered shards into ``train_titles``, keeping the latest record for each id.

    The first run initializes the table from the stored train rows. Each row tracks its source delivery,
    so the upsert is idempotent: reprocessing the same or older files is a no-op. Rows with a null id are
    quarantined in ``rows_without_id``.
    """
    outputs = OutputStore(spark, output_dir)
    has_id = F.isnotnull("tconst")
    delivered = checkpoint(read_delivered_rows(spark, data_dir, landing_dir))
    without_id = delivered.filter(~has_id)
    if outputs.has("train_titles"):
        target = outputs.read_table("train_titles")
    else:
        stored = _read_stored_rows(spark, data_dir)
        without_id = without_id.unionByName(stored.filter(~has_id))
        initial = keep_last(
            stored.filter(has_id), ["tconst"], _VERSION_COLUMNS
        ).withColumn("was_stored", F.lit(True))
        target = outputs.write_table("train_titles", initial)
    outputs.write_table("rows_without_id", without_id)

    versions = target.withColumnRenamed("was_stored", "in_store").unionByName(
        delivered.filter(has_id).withColumn("in_store", F.lit(False))
    )
    latest = keep_last(
        versions, ["tconst"], _VERSION_COLUMNS, was_stored=F.max("in_store")
    ).drop("in_store")
    merged = outputs.write_table(
        "train_titles", latest, check=lambda table: require_unique(table, "tconst")
    )
    outcome = (
        F.when(~F.col("is_delivered"), "kept")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return merged.select(*TITLE_FIELDS, "file_name", outcome.alias("outcome"))


def json_records_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None
) -> DataFrame:
    """Load writer credits from ``writing-*.json`` files, each containing one array of records.

    Writes ``writer_credits``, with unreadable files listed in a separate partition.
    """
    rows = parse_json_records(
        _read_files(spark, data_dir, landing_dir, "writing-*.json"), ["movie", "writer"]
    )
    return _store_credits(OutputStore(spark, output_dir), "writer_credits", rows)


def json_columns_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None
) -> DataFrame:
    """Load director credits from column-oriented ``directing-*.json`` files.

    Writes ``director_credits``, with unreadable files listed in a separate partition.
    """
    rows = parse_json_columns(
        _read_files(spark, data_dir, landing_dir, "directing-*.json"),
        "movie",
        "director",
    )
    return _store_credits(OutputStore(spark, output_dir), "director_credits", rows)


def _read_files(
    spark: SparkSession, data_dir: str, landing_dir: str | None, pattern: str
) -> DataFrame:
    if landing_dir:
        return read_folder(spark, landing_dir, pattern)
    return read_table(spark, data_dir, "delivered_files").filter(
        matches_glob(F.col("file_name"), pattern)
    )


def _read_records(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None,
    pattern: str = TRAIN_SHARDS,
) -> DataFrame:
    if landing_dir:
        return read_records(spark, landing_dir, pattern)
    return split_records(_read_files(spark, data_dir, None, pattern))


def _with_field_count(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("n_fields", F.coalesce(F.array_size("fields"), F.lit(0)))


def _summarize_shard_shapes(parsed: DataFrame) -> DataFrame:
    status = F.col("status")
    shards = checkpoint(
        parsed.groupBy("file_name").agg(
            F.count_if(status == "header").alias("n_files"),
            F.count_if(status == "accepted").alias("n_rows"),
            F.count_if(status == "rejected").alias("n_rejected"),
            F.max(F.when(status == "header", F.col("n_fields"))).alias("n_columns"),
        )
    )
    sums = map(total, ["n_files", "n_rows", "n_rejected"])
    return shards.union(shards.select(F.lit("ALL"), *sums, F.lit(len(TITLE_FIELDS))))


def _read_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "titles").filter("split_name = 'train'")
    versioned = train.withColumns(
        {
            "num_votes": nan_to_null(F.col("num_votes")),
            "is_delivered": F.lit(False),
            "modified_at": F.lit(None).cast("timestamp_ntz"),
            "delivery_name": F.lit(None).cast("string"),
            "record_no": F.col("row_id"),
        }
    )
    return versioned.select(*TITLE_FIELDS, "file_name", *_VERSION_COLUMNS)


def _store_credits(outputs: OutputStore, table_name: str, rows: DataFrame) -> DataFrame:
    status = F.when(F.col("is_readable"), "read").otherwise("unreadable")
    credits = (
        rows.withColumn("status", status)
        .drop("is_readable")
        .withColumnRenamed("movie", "tconst")
    )
    return (
        outputs.write_table(table_name, credits, per="status")
        .filter("status = 'read'")
        .drop("status")
    )
