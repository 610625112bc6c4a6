from collections import Counter

from pyspark.sql import functions as F

from reelwright.llm.columns import add_arrow_columns, prepare_for_skew_join
from reelwright.llm.sampling import bounded_sample
from tests.support import get_executed_plan


def test_sample_is_bounded_per_stratum_and_deterministic(spark):
    df = spark.range(3000).selectExpr(
        "if(id < 5, 'rare', 'common') AS kind", "if(id > 2000, 7, id) AS row"
    )
    sample = sorted(bounded_sample(df, 50, per="kind").collect())
    assert Counter(kind for kind, _ in set(sample)) == {"rare": 5, "common": 50}
    assert sorted(bounded_sample(df.repartition(5), 50, per="kind").collect()) == sample


def test_sample_keeps_distinct_rows_of_heavily_duplicated_stratum(spark):
    df = spark.range(100_000).selectExpr(
        "if(id < 9, NULL, 'copied') AS kind", "id % 3 AS value"
    )
    assert sorted(bounded_sample(df, 10, per="kind").collect()) == [
        ("copied", 0),
        ("copied", 1),
        ("copied", 2),
    ]


def test_sample_handles_many_strata(spark):
    df = spark.range(2000).selectExpr("id % 1000 AS kind", "id")
    assert bounded_sample(df, 2, per="kind").count() == 2000


def test_skew_join_splits_hot_key_when_joining_with_own_aggregate(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    df = spark.range(30_000, numPartitions=4).selectExpr(
        "id", "if(id % 9 > 0, 0, id) AS key"
    )
    joined_df = df.join(prepare_for_skew_join(df.groupBy("key").count(), "key"), "key")
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_filter_on_arrow_column_does_not_evaluate_udf_twice(spark):
    def double_ids(batches):
        return ([2 * ids.to_numpy()] for ids in batches)

    df = add_arrow_columns(
        spark.range(3), [F.col("id")], "twice bigint", double_ids
    ).filter("twice > 2")
    assert get_executed_plan(df).count("ArrowEvalPython") == 1
    assert df.collect() == [(2, 4)]
