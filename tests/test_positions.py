from random import Random

import pytest
from pyspark.sql import functions as F

from reelwright.operators import positions
from reelwright.operators.positions import (
    first_rows,
    number_rows,
    number_rows_globally,
    rows_between,
    add_prefix_sum,
)
from tests.support import get_executed_plan

ID_SETS = {
    "dense": list(range(-300, 300)),
    "sparse": Random(1).sample(range(10**12), 300),
    "clustered between extremes": [-(2**63), *range(65_500, 65_600), 2**63 - 1],
    "none": [],
}


@pytest.mark.parametrize("ids", ID_SETS.values(), ids=ID_SETS)
def test_rows_are_numbered_within_their_group(spark, ids):
    rows = [
        (row_id, "rare" if row_id % 7 == 0 else "hot")
        for row_id in Random(2).sample(ids, len(ids))
    ]
    numbered_df = number_rows(
        spark.createDataFrame(rows, "id bigint, file string"), ["file"], "id", "line"
    )
    expected = {
        (
            row_id,
            file,
            sum(
                other_id < row_id for other_id, other_file in rows if other_file == file
            ),
        )
        for row_id, file in rows
    }
    assert sorted(numbered_df.collect()) == sorted(expected)


def test_large_group_is_numbered_in_parallel(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = number_rows(
        spark.range(2_000_000).withColumn("file", F.lit("one")), ["file"], "id", "line"
    )
    partition_stats = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_if(F.expr("line <> id")))
        .collect()
    )
    assert max(n_rows for _, n_rows, _ in partition_stats) < 600_000
    assert sum(n_mismatches for _, _, n_mismatches in partition_stats) == 0


def test_prefix_sum_spans_multiple_block_levels(spark, monkeypatch):
    monkeypatch.setattr(positions, "BLOCK_BITS", 3)
    totals_df = add_prefix_sum(
        spark.range(200).withColumn("side", F.col("id") % 2),
        ["side"],
        "id",
        F.col("id"),
        "total",
    )
    assert {row.id: row.total for row in totals_df.collect()} == {
        n: sum(range(n % 2, n, 2)) for n in range(200)
    }


def test_global_row_numbers_follow_sort_order_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tags = ["", "Z", "é", "ｚ", "𝒜", *(f"tag{number}" for number in range(500))]
    numbered_df, count = number_rows_globally(
        spark.createDataFrame([(tag,) for tag in tags], "tag string"), ["tag"], "place"
    )
    assert count == len(tags)
    assert dict(numbered_df.collect()) == {
        tag: position for position, tag in enumerate(sorted(tags))
    }


def test_first_rows_avoids_full_sort(spark):
    top_df = first_rows(spark.range(1000), [F.desc("id")], 2, "rank")
    assert top_df.collect() == [(999, 1), (998, 2)]
    assert "TakeOrderedAndProject" in get_executed_plan(top_df)


def test_pagination_handles_small_and_large_offsets(spark):
    df = spark.range(0, 600_000, 3)
    for offset in (5, 150_000):
        page = rows_between(df, "id", offset, offset + 2, "pos").collect()
        assert sorted(page) == [(3 * offset, offset), (3 * offset + 3, offset + 1)]
