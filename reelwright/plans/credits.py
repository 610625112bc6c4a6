"""Writer and director credits: joins to titles, referential integrity audit, and per-person aggregates."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright import presets
from reelwright.functions.basics import explode_structs, record
from reelwright.functions.numbers import total
from reelwright.functions.text import substitute_chars
from reelwright.operators.checks import require_equal
from reelwright.operators.grouping import ordered_lists, union_with_source
from reelwright.operators.joins import (
    join_lookup,
    compute_hot_key_salts,
    split_off_hot_keys,
)
from reelwright.operators.profiling import key_counts
from reelwright.outputs import OutputStore
from reelwright.plans.ingest import read_delivered_credits, read_delivered_rows
from reelwright.plans.titles import with_numeric_columns
from reelwright.sources.tables import read_table
from reelwright.storage import DiskCache, checkpoint

# Each role is also the name of the person column in its table.
CREDIT_TABLES = {"writer": "writing", "director": "directing"}


def read_credits(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read each role's credits with the columns ``entry_no``, ``tconst`` and ``person_id``."""
    return {
        role: read_table(spark, data_dir, table_name).withColumnsRenamed(
            {"movie": "tconst", role: "person_id"}
        )
        for role, table_name in CREDIT_TABLES.items()
    }


def attach_credit_lists(
    titles: DataFrame, credits_by_role: Mapping[str, DataFrame], outputs: OutputStore
) -> DataFrame:
    """Add an array column of person ids for each role, null for a film without credits.

    Writes the total and distinct id counts at each step to the ``id_counts`` report, and fails if they change.
    """
    # Rows stay partitioned by film across the joins. Salting would undo that, so hot keys are joined separately.
    salts = compute_hot_key_salts(titles, ["tconst"])
    title_parts = split_off_hot_keys(titles, ["tconst"], salts)
    steps = {"titles": titles}
    joined_df, joined_parts = titles, title_parts
    with DiskCache() as cache:
        # ``key_counts`` starts with the same aggregation, so Spark reuses this cached result for the titles audit.
        film_counts = cache.keep(titles.groupBy("tconst").count())
        for step_no, (role, credits_df) in enumerate(credits_by_role.items(), start=1):
            # Drop credits with a null or unmatched film id first, to avoid building lists that are never used.
            # Filter out null keys before the join, which would otherwise treat null as a hot key.
            non_null_df = credits_df.filter(F.isnotnull("tconst"))
            matched_df = join_lookup(
                non_null_df,
                film_counts,
                ["tconst"],
                spread_by="entry_no",
                how="left_semi",
            )
            credit_lists = cache.keep(
                ordered_lists(matched_df, "tconst", "person_id", "entry_no", f"{role}s")
            )
            list_parts = split_off_hot_keys(credit_lists, ["tconst"], salts)
            # Checkpoint the last step, because the result must outlive the cache.
            persist = checkpoint if step_no == len(credits_by_role) else cache.keep
            joined_parts = [
                persist(
                    join_lookup(
                        joined_part, list_part, ["tconst"], keys_like=title_part
                    )
                )
                for joined_part, list_part, title_part in zip(
                    joined_parts, list_parts, title_parts
                )
            ]
            joined_df = steps[f"with_{role}s"] = reduce(
                DataFrame.unionByName, joined_parts
            )

        audit_df = union_with_source(
            {step: key_counts(df, "tconst") for step, df in steps.items()}, "step"
        )
        id_counts = {
            row.step: {"total": row.n_rows, "distinct": row.n_distinct}
            for row in audit_df.collect()
        }
    outputs.write_report("id_counts", id_counts)
    for step, actual_counts in id_counts.items():
        require_equal(f"Ids {step}", id_counts["titles"], actual_counts)
    return joined_df.select(*titles.columns, *(f"{role}s" for role in credits_by_role))


def clean_titles_with_credits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize the primary and original titles, and attach writers and directors in credit order.

    Fails if a join changes the row count or the distinct id count.
    """
    titles = read_table(spark, data_dir, "titles").select(
        "row_id", "split_name", "tconst", *_normalize_title_columns()
    )
    return attach_credit_lists(
        titles, read_credits(spark, data_dir), OutputStore(spark, output_dir)
    )


def clean_delivered_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Run the cleaning job directly on raw files: CSV training shards, and credits in both JSON layouts.

    Credit lists are ordered by source file name, then by position or row key within the file.
    """
    outputs = OutputStore(spark, output_dir)
    raw_df = read_delivered_rows(spark, data_dir, landing_dir)
    titles = checkpoint(
        raw_df.select(
            F.struct("file_name", "record_no").alias("row_id"),
            "tconst",
            *_normalize_title_columns(),
        )
    )
    credits_by_role = read_delivered_credits(spark, data_dir, outputs, landing_dir)
    return (
        attach_credit_lists(titles, credits_by_role, outputs)
        .select("row_id.*", "*")
        .drop("row_id")
    )


def credit_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each role, count orphaned credits, credits without a person, duplicates, and titles without credits.

    Titles and credits are unioned and grouped by film instead of being joined.
    """
    titles = read_table(spark, data_dir, "titles").select(
        "tconst", F.lit(None).cast("string").alias("person_id")
    )
    credits_by_role = {
        role: df.drop("entry_no") for role, df in read_credits(spark, data_dir).items()
    }
    pair_counts = (
        union_with_source({"title": titles, **credits_by_role}, "source")
        .groupBy("source", "tconst", "person_id")
        .count()
    )

    source = F.col("source")
    agg_exprs = [total("count", source == "title").alias("n_titles")]
    for role in credits_by_role:
        agg_exprs += [
            total("count", source == role).alias(f"{role}_entries"),
            total("count", (source == role) & ~_has_person_id()).alias(
                f"{role}_nameless"
            ),
            F.count_if(source == role).alias(f"{role}_pairs"),
        ]
    film_counts = pair_counts.groupBy("tconst").agg(*agg_exprs)

    def build_audit_struct(role: str) -> Column:
        n_entries = F.col(f"{role}_entries")
        is_null_key = F.isnull("tconst")
        return record(
            credit_role=role,
            n_entries=total(n_entries),
            n_no_film=total(n_entries, is_null_key),
            n_unknown_film=total(n_entries, ~is_null_key & (F.col("n_titles") == 0)),
            n_no_person=total(f"{role}_nameless"),
            n_repeats=total(n_entries - F.col(f"{role}_pairs")),
            n_titles_without=total("n_titles", is_null_key | (n_entries == 0)),
        )

    return film_counts.agg(explode_structs(map(build_audit_struct, credits_by_role)))


def person_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the film count, share of highly rated titles and release year range for each writer and director."""
    titles = with_numeric_columns(read_table(spark, data_dir, "titles"))
    film_stats = titles.groupBy("tconst").agg(
        F.count("label").alias("n_labelled"),
        F.count_if("label").alias("n_true"),
        F.min("start_year").alias("first_year"),
        F.max("start_year").alias("last_year"),
    )
    credits_df = union_with_source(read_credits(spark, data_dir), "credit_role").drop(
        "entry_no"
    )
    credits_df = credits_df.filter(F.isnotnull("tconst") & _has_person_id())
    filmographies = join_lookup(
        credits_df.distinct(),
        film_stats,
        ["tconst"],
        spread_by="person_id",
        keys_like=credits_df,
    )
    return filmographies.groupBy("credit_role", "person_id").agg(
        F.count("*").alias("n_films"),
        total("n_labelled").alias("n_labelled"),
        F.try_divide(F.sum("n_true"), F.sum("n_labelled")).alias("share_true"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )


def _normalize_title_columns() -> list[Column]:
    column_names = ("primary_title", "original_title")
    return [
        substitute_chars(F.lower(name), presets.TITLE_SUBSTITUTIONS).alias(name)
        for name in column_names
    ]


def _has_person_id() -> Column:
    return F.isnotnull("person_id") & (F.col("person_id") != presets.NULL_SENTINEL)
