"""Split definitions, numeric parsing and name normalisation for the titles table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright import presets
from reelwright.functions.numbers import truncated_int, whole_number
from reelwright.functions.text import match_key
from reelwright.functions.transliteration import transliterate
from reelwright.models.passes import partition_for_training
from reelwright.operators.positions import number_rows
from reelwright.operators.splits import (
    exact_holdout_condition,
    random_holdout_condition,
    shuffle_and_split,
)
from reelwright.sources.tables import read_table

NUMBER_COLUMNS = ("start_year", "end_year", "runtime_minutes", "num_votes")


def is_train() -> Column:
    """Return a predicate for the training split, the only one used for fitting. All other splits are hidden."""
    return F.col("split_name") == "train"


def is_labelled() -> Column:
    """Return a predicate for training rows with a non-null label."""
    return is_train() & F.isnotnull("label")


def parse_numeric_columns() -> dict[str, Column]:
    """Parse the four numeric columns as integers. A missing start year falls back to the end year."""
    start_year = F.col("start_year")
    end_year = F.col("end_year")
    return {
        "start_year": whole_number(
            F.when(start_year != presets.NULL_SENTINEL, start_year).otherwise(end_year)
        ),
        "end_year": whole_number(end_year),
        "runtime_minutes": whole_number(F.col("runtime_minutes")),
        "num_votes": truncated_int(F.col("num_votes")),
    }


def with_numeric_columns(titles: DataFrame) -> DataFrame:
    return titles.withColumns(parse_numeric_columns())


def with_line_numbers(titles: DataFrame) -> DataFrame:
    """Add ``line_no``, the row's index in its title file, used to align positional score and label files.

    The input must include all rows of each file, regardless of split.
    """
    return number_rows(titles, ["file_name"], "row_id", "line_no")


def to_training_examples(labelled: DataFrame, titles: DataFrame) -> DataFrame:
    """Partition the labelled rows of ``titles``, including any joined columns, for training."""
    return partition_for_training(
        labelled, "row_id", titles.filter(is_labelled()).count()
    )


def in_last_fifth(titles: DataFrame) -> Column:
    """Return a predicate on labelled rows that selects the ``shuffled_split`` holdout."""
    return exact_holdout_condition(
        titles.filter(is_labelled()),
        "row_id",
        presets.TRAIN_FRACTION,
        presets.SHUFFLE_SEED,
    )


def is_random_holdout() -> Column:
    """Return a predicate on labelled rows that selects the ``random_split`` holdout."""
    return random_holdout_condition(
        "row_id", presets.RANDOM_HOLDOUT_FRACTION, presets.RANDOM_SPLIT_SEED
    )


def typed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each title's years, runtime and votes as integers. Decimals are truncated; invalid values become null."""
    return with_numeric_columns(read_table(spark, data_dir, "titles")).select(
        "row_id", *NUMBER_COLUMNS
    )


def title_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build join keys from primary and original titles, ignoring case and Latin accents so spelling variants match."""
    return read_table(spark, data_dir, "titles").select(
        "row_id",
        match_key(F.col("primary_title")).alias("title_key"),
        match_key(F.col("original_title")).alias("original_key"),
    )


def transliterate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate primary and original titles to lower-case ASCII, including non-Latin scripts and punctuation.

    This normalises more than ``match_key``: ``Москва – “Río”`` becomes ``moskva - "rio"``.
    """
    titles = read_table(spark, data_dir, "titles")
    return titles.select(
        "row_id",
        "primary_title",
        transliterate(F.col("primary_title")).alias("title_ascii"),
        "original_title",
        transliterate(F.col("original_title")).alias("original_ascii"),
    )


def shuffled_split(
    spark: SparkSession,
    data_dir: str,
    *,
    train_share: float = presets.TRAIN_FRACTION,
    seed: int = presets.SHUFFLE_SEED,
) -> DataFrame:
    """Shuffle and renumber the labelled rows, holding out exactly the last 20% by default. Shared by all models."""
    labelled = (
        read_table(spark, data_dir, "titles")
        .filter(is_labelled())
        .select("row_id", "label")
    )
    return shuffle_and_split(labelled, "row_id", train_share, seed)


def random_split(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_share: float = presets.RANDOM_HOLDOUT_FRACTION,
    seed: int = presets.RANDOM_SPLIT_SEED,
) -> DataFrame:
    """Hold out about a third of the labelled rows by default. Split assignments are stable as the table grows."""
    labelled = read_table(spark, data_dir, "titles").filter(is_labelled())
    return labelled.select(
        "row_id",
        "label",
        random_holdout_condition("row_id", holdout_share, seed).alias("is_holdout"),
    )
