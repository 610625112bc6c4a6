import pytest
from pyspark.sql import functions as F

from reelwright.operators import joins
from reelwright.operators.grouping import keep_first, keep_last, ordered_lists
from reelwright.operators.joins import join_lookup, join_summary, compute_hot_key_salts
from tests.support import get_executed_plan

N_ROWS = 300_000


@pytest.fixture
def shuffled_joins(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and a third have a null key."""
    return spark.range(N_ROWS).selectExpr(
        "id AS row_id", "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, N_ROWS, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(skewed, lookup, shuffled_joins, how):
    salted_df = join_lookup(skewed, lookup, ["key"], how=how)
    unsalted_df = skewed.join(lookup, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert salted_df.count() == unsalted_df.count()
    assert salted_df.exceptAll(unsalted_df).isEmpty()


def test_hot_and_null_keys_are_distributed_across_partitions(
    skewed, lookup, shuffled_joins
):
    partition_sizes = (
        join_lookup(skewed, lookup, ["key"])
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < N_ROWS / 4


def test_mismatched_join_key_types_raise(skewed, lookup):
    with pytest.raises(TypeError):
        join_lookup(skewed, lookup.withColumn("key", F.col("key").cast("int")), ["key"])


def test_only_hot_keys_are_salted(skewed):
    salts = compute_hot_key_salts(skewed, ["key"])
    assert len(salts) == 2
    assert compute_hot_key_salts(skewed, ["row_id"]) == {}


def test_salts_cover_all_hot_keys_and_are_cached(spark, settings):
    settings({"spark.sql.shuffle.partitions": "2000"})

    def create_df():
        return spark.range(3_000_000).selectExpr("id AS row_id", "id % 300 AS key")

    salts = compute_hot_key_salts(create_df(), ["key"])
    assert len(salts) == 300 and min(salts.values()) > 20
    assert compute_hot_key_salts(create_df(), ["key"]) is salts


@pytest.mark.parametrize("limit, is_broadcast", [(10_000, True), (10, False)])
def test_summary_is_broadcast_only_within_size_limit(
    skewed, shuffled_joins, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    df = skewed.withColumn("side", F.col("row_id") % 2)
    joined_df = join_summary(df, df.groupBy("side").count(), ["side"])
    assert ("BroadcastHashJoin [side" in get_executed_plan(joined_df)) == is_broadcast
    assert dict(joined_df.groupBy("count").agg(F.count("*")).collect()) == {
        N_ROWS // 2: N_ROWS
    }


def test_deduplication_takes_all_values_from_selected_row(spark):
    rows = [
        ("a", 1, 2, "old"),
        ("a", 2, 1, "middle"),
        ("a", 2, 2, None),
        (None, 0, 0, "keyless"),
    ]
    df = spark.createDataFrame(rows, "key string, day int, turn int, value string")
    latest_df = keep_last(df, ["key"], ["day", "turn"], n=F.count("*"))
    assert set(latest_df.collect()) == {
        ("a", 2, 2, None, 3),
        (None, 0, 0, "keyless", 1),
    }
    assert set(keep_first(df, ["key"], ["day", "turn"]).collect()) == {rows[0], rows[3]}
    assert "partial_max_by" in get_executed_plan(latest_df)


def test_ordered_lists_preserve_order_nulls_and_duplicates(spark):
    df = spark.createDataFrame(
        [("a", 3, "x"), ("a", 1, "x"), ("a", 2, None)],
        "key string, place int, value string",
    )
    assert ordered_lists(df, "key", "value", "place", "values").collect() == [
        ("a", ["x", None, "x"])
    ]
