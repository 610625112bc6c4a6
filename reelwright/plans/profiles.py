"""Data profiling for the input tables: key uniqueness, missing values, distributions and row previews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright import presets
from reelwright.operators import profiling
from reelwright.operators.grouping import union_with_source
from reelwright.operators.joins import join_lookup
from reelwright.operators.positions import rows_between
from reelwright.plans.answers import read_answers
from reelwright.plans.titles import NUMBER_COLUMNS, is_train, with_numeric_columns
from reelwright.sources.tables import read_table

_FILM_IDS = (
    ("titles", "tconst"),
    ("writing", "movie"),
    ("directing", "movie"),
    ("lookup_calls", "tconst"),
    ("completions", "tconst"),
)
_PERSON_IDS = (("writing", "writer"), ("directing", "director"))


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and distinct film id counts and the maximum rows per id for every table with film ids."""
    audits = {
        table: profiling.key_counts(read_table(spark, data_dir, table), key)
        for table, key in _FILM_IDS
    }
    return union_with_source(audits, "source_table")


def approx_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of film and person ids in every table without shuffling the ids."""
    audits = {
        f"{table}.{key}": profiling.approx_key_counts(
            read_table(spark, data_dir, table), key
        )
        for table, key in (*_FILM_IDS, *_PERSON_IDS)
    }
    return union_with_source(audits, "id_column")


def repeated_title_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate film ids and whether their rows span splits or have conflicting labels."""
    by_film = (
        read_table(spark, data_dir, "titles")
        .filter(F.isnotnull("tconst"))
        .groupBy("tconst")
    )
    return by_film.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("file_name").alias("n_files"),
        F.count_distinct("split_name").alias("n_splits"),
        F.min("row_id").alias("first_row_id"),
        F.coalesce(F.min("label") != F.max("label"), F.lit(False)).alias(
            "label_conflict"
        ),
    ).filter("n_rows > 1")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, non-null count and missing-value sentinel count of each raw title column, per split."""
    titles = read_table(spark, data_dir, "titles")
    columns = titles.drop("row_id", "file_name", "split_name").columns
    return profiling.missing_value_profile(
        titles, "split_name", columns, presets.NULL_SENTINEL
    )


def split_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the statistics used for imputation and scaling per split, to show distribution shift between splits."""
    titles = with_numeric_columns(read_table(spark, data_dir, "titles"))
    return profiling.column_statistics(titles, "split_name", NUMBER_COLUMNS)


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of year, runtime, votes and plot length per split."""
    titles = with_numeric_columns(_read_titles_with_plot_lengths(spark, data_dir))
    measures = ("start_year", "runtime_minutes", "num_votes", "plot_length")
    return profiling.approx_quantiles(
        titles, "split_name", measures, (1, 25, 50, 75, 99)
    )


def plot_length_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 20
) -> DataFrame:
    """Build a histogram of train plot lengths in characters, with equal-width bins from minimum to maximum."""
    counts = profiling.histogram(
        _read_titles_with_plot_lengths(spark, data_dir).filter(is_train()),
        "plot_length",
        bins,
    )
    return counts.withColumnsRenamed(
        {"n_values": "n_plots", "low": "min_length", "high": "max_length"}
    )


def preview_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = 100,
    stop: int = 120,
    first_column: int = 0,
    n_columns: int = 5,
) -> DataFrame:
    """Return a page of titles in file order, with the row index ``pos`` and a positional slice of the columns."""
    titles = read_table(spark, data_dir, "titles")
    page = rows_between(titles, "row_id", start, stop, "pos")
    return page.select(
        F.col("pos").cast("bigint"),
        *titles.columns[first_column : first_column + n_columns],
    )


def _read_titles_with_plot_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_lookup(
        read_table(spark, data_dir, "titles"),
        read_answers(spark, data_dir, "plot_length"),
        ["tconst"],
    )
