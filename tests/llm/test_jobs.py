"""Test the jobs and the pipeline on the sample corpus and on edge-case rows."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelwright.llm import jobs, jobs_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    collect_in_input_order,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, collect_by_key, rows_of


@pytest.fixture(scope="module")
def documents(sample_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


def sha256(value):
    return hashlib.sha256(
        value if isinstance(value, bytes) else value.encode()
    ).hexdigest()


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "repeated_lines", "near_duplicates"]
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        sql_result = conn.sql(getattr(jobs_sql, name.upper()))
        expected = [dict(zip(sql_result.columns, row)) for row in sql_result.fetchall()]
    assert_same_rows(rows_of(getattr(jobs, name)(spark, sample_dir)), expected)


@pytest.mark.parametrize(
    "job, plain",
    [
        (jobs.secret_spans, brute_force.secret_spans),
        (jobs.personal_data_spans, brute_force.personal_spans),
    ],
)
def test_span_reports_include_rule_matches_and_do_not_flag_clean_documents(
    spark, sample_dir, documents, job, plain
):
    report = collect_by_key(job(spark, sample_dir), "doc_id")
    assert report.keys() == documents.keys()
    for doc_id, row in report.items():
        spans = plain(documents[doc_id]["text"])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = {
            name[2:]: count
            for name, count in row.asDict().items()
            if name.startswith("n_") and count
        }
        assert (row.base_sha256, counts) == (
            sha256(",".join(formatted_spans)),
            Counter(kind for kind, _, _ in spans),
        )
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)


def test_nearest_neighbours_meets_recall_target(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    }
    nearest = brute_force.nearest(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    expected = {
        (query_id, vec_id)
        for query_id, neighbours in nearest.items()
        for vec_id, _ in neighbours
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in jobs.nearest_neighbours(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_shards_are_balanced_by_size(spark, sample_dir, documents):
    shard_sizes = Counter()
    for doc_id, row in collect_by_key(
        jobs.balanced_shards(spark, sample_dir), "doc_id"
    ).items():
        data = documents[doc_id]["text"].encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(data) + 1,
            zlib.crc32(data),
            "bytes",
            None,
        )
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(8)) and max(
        shard_sizes.values()
    ) < 1.1 * min(shard_sizes.values())


def test_token_digests_match_tiktoken(spark, sample_dir, documents):
    tokenizer = brute_force.make_reference_tokenizer()
    expected = []
    for doc_id, row in documents.items():
        ids = tokenizer.encode_ordinary(row["text"])
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(row["text"]))
        )
    assert sorted(jobs.byte_pair_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_repeated_span_digests_match_brute_force(spark, sample_dir, documents):
    results = brute_force.repeated_spans(
        [(doc_id, row["text"]) for doc_id, row in documents.items()]
    )
    expected = [
        (doc_id, *counts, len(spans), sha256(kept_bytes))
        for doc_id, (*counts, spans, kept_bytes) in zip(documents, results)
    ]
    assert sorted(jobs.repeated_spans(spark, sample_dir).collect()) == sorted(expected)


def test_held_out_labels_do_not_leak_into_language_predictions(
    spark, sample_dir, documents, tmp_path
):
    held_out_ids = [
        doc_id for doc_id in documents if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    lang = F.when(F.col("doc_id").isin(held_out_ids), "leak").otherwise(F.col("lang"))
    relabelled_df = jobs.read_corpus_table(spark, sample_dir, "documents").withColumn(
        "lang", lang
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = collect_by_key(
        jobs.document_languages(spark, tmp_path).filter("held_out"), "doc_id"
    )
    assert sorted(predictions) == sorted(held_out_ids)
    assert sum(
        row.lang_pred == documents[doc_id]["lang"]
        for doc_id, row in predictions.items()
    ) >= 0.98 * len(predictions)


def write_corpus(spark, corpus_dir, docs, items):
    labelled_df = make_documents_df(spark, docs).withColumns(
        {"lang": F.expr("if(doc_id < 100, 'ww', NULL)"), "n_chars": F.lit(0)}
    )
    labelled_df.write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_docs = {doc_id: generate_text(doc_id, 60 + doc_id) for doc_id in range(40)}
    question = generate_text("question", 12)
    dirty_docs = {
        100: generate_text(100, 80, "east"),
        101: f"{clean_docs[0].splitlines()[0]}\n{generate_text(101, 60)}",
        102: clean_docs[12],
        103: clean_docs[2].replace("\n", " ") + " again",
        104: f"{generate_text(104, 60)} {question}",
    }
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*clean_docs.items(), *dirty_docs.items(), *make_edge_case_documents()],
        [(1, question)],
    )
    results = collect_in_input_order(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "text", "n_chars", "token_ids"
    )
    output_docs = {
        doc_id: text for doc_id, text, _, _ in results if doc_id in range(9004)
    }
    assert output_docs == {
        **clean_docs,
        101: generate_text(101, 60),
        104: f"{generate_text(104, 60)} .",
    }
    assert len({text for _, text, _, _ in results}) == len(results)
    tokenizer = brute_force.make_reference_tokenizer()
    assert all(
        (n_chars, ids) == (len(text), tokenizer.encode_ordinary(text))
        for _, text, n_chars, ids in results
    )


def test_pipeline_handles_empty_inputs(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
