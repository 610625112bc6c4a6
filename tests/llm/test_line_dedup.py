import pytest
from pyspark.sql import functions as F

from reelwright.llm.line_dedup import (
    LineHashStore,
    drop_repeated_lines,
    mark_repeated_lines_incremental,
    mark_repeated_lines,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    collect_in_input_order,
    make_edge_case_documents,
)
from tests.support import get_executed_plan

DOCS = [
    (
        2,
        "\tALL rights reserved \r\nshort\nnine chär\nÉté en ville\nall rights reserved",
    ),
    (1, "All rights reserved\nshort\nnine chär\nété en ville\nAll rights reserved\n"),
    (3, "all rights reserved"),
    (4, "\xa0all rights reserved"),
    *make_edge_case_documents(),
]


def test_keeps_duplicate_lines_only_in_lowest_id_document(spark):
    marked_df = mark_repeated_lines(
        make_documents_df(spark, DOCS).withColumn("n_lines", F.lit("old")), batches=5
    )
    results = collect_in_input_order(marked_df, "n_lines", "n_dropped", "clean_text")
    assert results == brute_force.repeated_lines(DOCS)
    assert results[:3] == [
        (5, 2, "short\nnine chär\nÉté en ville"),
        (6, 0, DOCS[1][1]),
        (1, 1, ""),
    ]


def test_drops_documents_left_blank_by_deduplication(spark):
    docs_df = make_documents_df(spark, DOCS[:7])
    deduplicated_df = drop_repeated_lines(docs_df, batches=1)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        doc_id for (doc_id,) in collect_in_input_order(deduplicated_df, "doc_id")
    ] == [2, 1, 4, 9000, 9001, 9002]


def test_incremental_batches_deduplicate_against_compacted_runs_and_are_idempotent(
    spark, tmp_path
):
    def process_batch(batch_id, text):
        marked_df = mark_repeated_lines_incremental(
            make_documents_df(spark, [(-batch_id, text)]),
            LineHashStore(spark, tmp_path / "it's 100%"),
            batch_id,
        )
        return collect_in_input_order(marked_df, "clean_text")[0][0]

    assert process_batch(0, "the first line") == "the first line"
    assert process_batch(1, "the first line\nthe second line") == "the second line"
    assert (
        process_batch(2, "the third line\nthe second line\nthe first line")
        == "the third line"
    )
    assert process_batch(1, "the first line\nthe second line") == "the second line"
    with pytest.raises(ValueError):
        process_batch(4, "too early")
    assert not spark.catalog.listTables()


def test_runs_are_compacted_and_joined_without_reshuffling(spark, tmp_path):
    store = LineHashStore(spark, tmp_path, buckets=3, fanout=4)
    assert store.runs_before(0) == []
    assert sorted(store.runs_before(22)) == [(0, 20), (0, 21), (1, 4), (2, 0)]
    hashes_df = spark.range(9).selectExpr("unhex(md5(string(id))) AS hash", "id AS doc")
    store.add(0, hashes_df.filter("doc < 7"))
    unseen_df = store.unseen(1, hashes_df)
    assert (
        get_executed_plan(unseen_df).count("SortMergeJoin"),
        get_executed_plan(unseen_df).count("Exchange"),
    ) == (1, 1)
    assert sorted(row.doc for row in unseen_df.collect()) == [7, 8]


def test_handles_empty_input(spark):
    assert mark_repeated_lines(make_documents_df(spark, [])).collect() == []
