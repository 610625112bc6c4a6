from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reelwright.llm.sharding import assign_shards, shard_documents, write_shards
from tests.llm.corpora import (
    make_documents_df,
    collect_in_input_order,
    make_edge_case_documents,
    generate_text,
)


def test_shards_are_balanced_by_prefix_sum_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sizes = [1 + i * 7 % 23 for i in range(500)]
    df = spark.range(500).orderBy(F.hash("id"))
    sharded_df = assign_shards(
        df, 7, size=F.expr("1 + id * 7 % 23"), group=F.col("id"), order=F.lit(0)
    )
    shards = [
        (2 * sum(sizes[:i]) + size) * 7 // (2 * sum(sizes))
        for i, size in enumerate(sizes)
    ]
    assert sorted(sharded_df.collect()) == [
        (i, shard, i - shards.index(shard)) for i, shard in enumerate(shards)
    ]


def test_only_oversized_groups_are_split_across_shards(spark):
    docs = [
        (doc_id, generate_text(doc_id % 200, 5 + doc_id % 200 % 9))
        for doc_id in range(600)
    ] + [(7, "hot " * 15)] * 300
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for text, shard in collect_in_input_order(
        shard_documents(make_documents_df(spark, docs), 4), "text", "shard"
    ):
        shard_sizes[shard] += len(text) + 1
        shards_by_text[text].add(shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot " * 15
    ]
    assert sorted(shard_sizes) == [0, 1, 2, 3]
    assert all(
        abs(size - shard_sizes.total() / 4) <= 0.02 * shard_sizes.total() / 4
        for size in shard_sizes.values()
    )


def test_edge_case_rows_get_contiguous_slots_and_are_written_in_order(spark, tmp_path):
    docs = make_edge_case_documents()
    sharded_df = shard_documents(
        make_documents_df(spark, docs).withColumn("shard", F.lit("old")), 8
    )
    assert collect_in_input_order(sharded_df, "doc_id", "text") == docs
    write_shards(sharded_df, str(tmp_path / "shards"))
    slots_per_shard = [
        [
            slot
            for part in sorted(shard_dir.glob("part-*"))
            for slot in pq.read_table(part)["slot"].to_pylist()
        ]
        for shard_dir in tmp_path.glob("shards/shard=[0-7]")
    ]
    assert sum(map(len, slots_per_shard)) == len(docs) and all(
        slots == list(range(len(slots))) for slots in slots_per_shard
    )


def test_empty_table_returns_no_rows(spark):
    assert shard_documents(make_documents_df(spark, []), 8).collect() == []
