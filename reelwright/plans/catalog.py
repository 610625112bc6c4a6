"""Join titles to the external film catalog. They share no ID, so films are matched by name and year."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright import presets
from reelwright.functions.tags import normalize_tags, filter_tags, split_tags
from reelwright.functions.text import match_key
from reelwright.functions.transliteration import transliterate
from reelwright.operators.checks import require_equal
from reelwright.operators.grouping import keep_last
from reelwright.operators.joins import join_lookup
from reelwright.outputs import OutputStore, create_partitioned_writer
from reelwright.plans.titles import is_train, with_numeric_columns
from reelwright.sources.csv_records import read_records
from reelwright.sources.csv_tables import read_csv, write_csv
from reelwright.sources.tables import SCHEMAS, read_table
from reelwright.storage import checkpoint

KeyFunction = Callable[[Column], Column]

_JOIN_KEYS = ("title_key", "start_year")


@dataclass(frozen=True)
class GenreConfig:
    """Configuration for extracting features from free-text genres.

    ``rules`` are ordered literal replacements that produce comma-separated tags. ``stop_tags`` are excluded
    from the vocabulary, and each ``named`` tag gets its own 0/1 indicator column.
    """

    rules: Sequence[Sequence[str]] = presets.GENRE_RULES
    stop_tags: Sequence[str] = presets.STOP_TAGS
    named: Sequence[str] = presets.KEPT_GENRES


def select_catalog_entries(
    catalog: DataFrame, key_fn: KeyFunction = match_key
) -> DataFrame:
    """Select the entries with a non-null title, renaming columns to match the titles table."""
    return catalog.filter(F.isnotnull("title")).select(
        key_fn(F.col("title")).alias("title_key"),
        "entry_no",
        F.col("release_year").alias("start_year"),
        "genre",
    )


def get_latest_entry_per_title(
    catalog: DataFrame, key_fn: KeyFunction = match_key
) -> DataFrame:
    """Return the entry with the highest ``entry_no`` and the entry count per title key, regardless of year."""
    return keep_last(
        select_catalog_entries(catalog, key_fn),
        ["title_key"],
        ["entry_no"],
        n_entries=F.count("*"),
    )


def join_titles_to_catalog(
    titles: DataFrame, entries: DataFrame, key_fn: KeyFunction = match_key
) -> DataFrame:
    """Parse the raw titles' numeric columns and left join the catalog entries on title key and year.

    ``entries`` must be unique on those join keys.
    """
    return join_lookup(_with_join_keys(titles, key_fn), entries, _JOIN_KEYS)


def filter_entries_by_titles(entries: DataFrame, titles: DataFrame) -> DataFrame:
    """Semi-join the entries to a small set of titles. A left join would shuffle the whole catalog."""
    title_keys = titles.select(
        match_key(F.col("primary_title")).alias("title_key")
    ).distinct()
    return entries.join(title_keys, "title_key", "left_semi")


def canonical_genre(genres: GenreConfig = GenreConfig()) -> Column:
    return normalize_tags(F.col("genre"), genres.rules, presets.UNKNOWN_GENRE)


def tag_titles(
    titles: DataFrame, entries: DataFrame, genres: GenreConfig = GenreConfig()
) -> DataFrame:
    """Apply ``join_titles_to_catalog`` and add genre ``tags``. Titles without a genre are tagged ``unknown``."""
    return join_titles_to_catalog(titles, entries).withColumn(
        "tags", split_tags(canonical_genre(genres))
    )


def read_tagged_titles(
    spark: SparkSession, data_dir: str, genres: GenreConfig = GenreConfig()
) -> DataFrame:
    """Apply ``tag_titles`` to the titles and the deduplicated catalog in ``data_dir``."""
    return tag_titles(
        read_table(spark, data_dir, "titles"), prepare_catalog(spark, data_dir), genres
    )


def read_catalog_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a catalog from a CSV file with a header, or a directory of them. Large files are read in parallel.

    ``schema`` declares the files' columns in order and must include ``release_year``, ``title`` and
    ``genre``. If it has no ``entry_no``, the file name and record number are used instead.
    """
    records = read_records(spark, path, "*.csv").filter("record_no > 0")
    typed_columns = {
        field.name: F.nullif(F.get("fields", index), F.lit("")).try_cast(field.dataType)
        for index, field in enumerate(StructType.fromDDL(schema))
    }
    catalog = records.withColumns(
        {"entry_no": F.struct("file_name", "record_no"), **typed_columns}
    )
    return catalog.select(
        "entry_no", F.col("release_year").try_cast("int"), "title", "genre"
    )


def prepare_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalog by normalised title, keeping the latest entry and the entry count."""
    return get_latest_entry_per_title(read_table(spark, data_dir, "film_catalog"))


def catalog_title_search(
    spark: SparkSession, data_dir: str, *, text: str = "Úntitled"
) -> DataFrame:
    """Find catalog entries by title, ignoring case and accents, and flag the one that deduplication keeps."""
    catalog = read_table(spark, data_dir, "film_catalog").select(
        "entry_no", "title", "release_year", "genre"
    )
    matches = catalog.filter(match_key(F.col("title")) == match_key(F.lit(text)))
    return matches.withColumn(
        "is_kept", F.col("entry_no") == matches.agg(F.max("entry_no")).scalar()
    )


def catalog_genre_tags(
    spark: SparkSession, data_dir: str, *, genres: GenreConfig = GenreConfig()
) -> DataFrame:
    """Normalise each entry's free-text genre with the genre rules and split it into tags."""
    catalog = read_table(spark, data_dir, "film_catalog")
    normalized = catalog.select("entry_no", canonical_genre(genres).alias("canonical"))
    return normalized.withColumn("tags", split_tags(F.col("canonical")))


def catalog_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalog as standard CSV to ``catalog_csv`` and read it back.

    Quotes, line breaks and very long plots are preserved. The only change is that empty strings become null.
    """
    catalog = read_table(spark, data_dir, "film_catalog")
    export_path = OutputStore(spark, output_dir).publish(
        "catalog_csv", lambda path: write_csv(catalog.write, path)
    )
    return read_csv(spark, export_path, SCHEMAS["film_catalog"])


def attach_catalog_genres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add to each title the genre of the latest catalog entry with its title key, if the years match.

    Validates that the join preserves the row count, and writes ``titles_with_genre`` as CSV, partitioned by split.
    """
    titles = read_table(spark, data_dir, "titles")
    matched = join_titles_to_catalog(titles, prepare_catalog(spark, data_dir))
    matched = checkpoint(
        matched.select(*titles.columns, "title_key", "entry_no", "genre")
    )
    require_equal("Rows after matching the catalog", titles.count(), matched.count())
    writer = create_partitioned_writer(matched, "split_name")
    OutputStore(spark, output_dir).publish(
        "titles_with_genre", lambda path: write_csv(writer, path)
    )
    return matched.select("row_id", "tconst", *_JOIN_KEYS, "entry_no", "genre")


def attach_genres_keep_remakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join titles to the latest entry per title key *and year*, so that a remake doesn't replace the original.

    ``recovered`` flags the rows that would be unmatched after deduplicating by title key alone.
    """
    return _read_titles_with_candidates(spark, data_dir, "genre").select(
        "row_id",
        F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
        "entry_no",
        "genre",
        F.coalesce(F.col("entry_no") != F.col("kept_entry_no"), F.lit(False)).alias(
            "recovered"
        ),
    )


def attach_genres_transliterated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join titles to the catalog on their ASCII transliteration and year.

    Unlike ``match_key``, this also handles non-Latin scripts and typographic apostrophes and dashes. A
    title that transliterates to an empty string, such as one made of emoji, never matches.
    """
    titles, catalog = (
        read_table(spark, data_dir, name) for name in ("titles", "film_catalog")
    )

    def build_ascii_key(title: Column) -> Column:
        return F.explode_outer(F.array_remove(F.array(transliterate(title)), ""))

    matched = join_titles_to_catalog(
        titles,
        checkpoint(get_latest_entry_per_title(catalog, build_ascii_key)),
        build_ascii_key,
    )
    return matched.select("row_id", "tconst", *_JOIN_KEYS, "entry_no", "genre")


def catalog_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles by split and catalog match outcome.

    The outcomes are ``no_key``, ``matched``, ``lost_to_dedup`` (superseded by a later entry with the same
    title key), ``other_year`` (listed only under a different year) and ``absent``.
    """
    outcome = (
        F.when(F.isnull("title_key") | F.isnull("start_year"), "no_key")
        .when(F.col("entry_no") == F.col("kept_entry_no"), "matched")
        .when(F.isnotnull("entry_no"), "lost_to_dedup")
        .when(F.isnotnull("kept_entry_no"), "other_year")
        .otherwise("absent")
    )
    grouped = _read_titles_with_candidates(spark, data_dir).groupBy(
        "split_name", outcome.alias("outcome")
    )
    counts = grouped.agg(F.count("*").alias("n_rows"))
    return counts.withColumn(
        "share_of_split",
        F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("split_name")),
    )


def distinct_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw genre value in the train split, to show which normalisation rules are needed."""
    train = read_tagged_titles(spark, data_dir).filter(is_train())
    counts = checkpoint(train.groupBy("genre").agg(F.count("*").alias("n_rows")))
    return counts.withColumn("n_distinct", F.lit(counts.count()).cast("bigint"))


def kept_genre_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each title's tags to ``KEPT_GENRES`` and expand them into positional columns, preserving order."""
    filtered = read_tagged_titles(spark, data_dir).withColumn(
        "kept", filter_tags(F.col("tags"), presets.KEPT_GENRES)
    )
    genre_columns = (
        F.get("kept", index).alias(f"genre_{index}")
        for index in range(len(presets.KEPT_GENRES))
    )
    return filtered.select("row_id", F.size("kept").alias("n_kept"), *genre_columns)


def _with_join_keys(titles: DataFrame, key_fn: KeyFunction = match_key) -> DataFrame:
    return with_numeric_columns(titles).withColumn(
        "title_key", key_fn(F.col("primary_title"))
    )


def _read_titles_with_candidates(
    spark: SparkSession, data_dir: str, *entry_columns: str
) -> DataFrame:
    """Join titles to the latest entry per title key and year, adding ``kept_entry_no``, the latest for any year."""
    titles = _with_join_keys(read_table(spark, data_dir, "titles"))
    entries = select_catalog_entries(read_table(spark, data_dir, "film_catalog"))
    entries = entries.select(*_JOIN_KEYS, "entry_no", *entry_columns)
    candidates = keep_last(entries, _JOIN_KEYS, ["entry_no"], n_candidates=F.count("*"))
    latest_per_title = entries.groupBy("title_key").agg(
        F.max("entry_no").alias("kept_entry_no")
    )
    return join_lookup(
        join_lookup(titles, candidates, _JOIN_KEYS),
        latest_per_title,
        ["title_key"],
        keys_like=titles,
    )
