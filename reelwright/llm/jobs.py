"""Jobs that run each operator on a full table in a data directory, replacing large outputs with hashes.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text)
and ``embeddings`` (vec_id, embedding). See each operator's docstring for how it handles edge cases.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm import byte_pairs, personal_data, secret_scan, sharding
from reelwright.llm.decontamination import find_contamination
from reelwright.llm.findings import DetectionRule
from reelwright.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from reelwright.llm.line_dedup import mark_repeated_lines
from reelwright.llm.near_duplicates import mark_near_duplicates
from reelwright.llm.neighbours import PermutationIndex
from reelwright.llm.repeated_spans import mark_repeated_spans
from reelwright.operators.joins import estimated_bytes, is_small
from reelwright.storage import stored

# Parquet files up to this size are often a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents for compute-heavy jobs, repartitioning a single mid-sized file across all cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    if (
        not is_small(docs)
        and estimated_bytes(docs) <= _ROW_GROUP_BYTES
        and len(docs.inputFiles()) == 1
    ):
        return stored(docs.repartition(spark.sparkContext.defaultParallelism))
    return docs


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram or by a full match of a shorter item."""
    matches_df = find_contamination(
        _texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that also appear in a document with a smaller id, and hash the remaining text."""
    deduplicated_df = mark_repeated_lines(_texts(spark, data_dir))
    return deduplicated_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        _sha256(_null_to_empty("clean_text")).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs that share at least 75% of their five-word shingles."""
    return mark_near_duplicates(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials with rules, then fit a model of their formats to detect more."""
    docs = read_documents(spark, data_dir)
    return _build_span_report(
        secret_scan.find_secrets(docs, secret_scan.fit_secret_model(docs)),
        secret_scan.RULES,
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose id is a multiple of ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = PermutationIndex.build(vectors)
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return index.search(queries, k, index.effort_for_recall(queries, k))


def balanced_shards(
    spark: SparkSession, data_dir: str, *, n_shards: int = 8
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and keeping identical texts adjacent."""
    metadata_df = _texts(spark, data_dir).select(
        "doc_id",
        sharding.text_size("text").alias("size"),
        F.crc32(_null_to_empty("text")).alias("text_crc32"),
        sharding.text_group("text").alias("group"),
    )
    sharded_df = sharding.assign_shards(
        metadata_df,
        n_shards,
        size=F.col("size"),
        group=F.col("group"),
        order=F.col("doc_id"),
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, *, ranks_file: str | None = None
) -> DataFrame:
    """Encode each document into byte-level BPE token ids and decode them back to bytes."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    encoded_df = byte_pairs.encode(
        docs, byte_pairs.Vocabulary.read(ranks_file), round_trip=True
    )
    return encoded_df.withColumns(token_digest_columns()).drop(
        "text", "token_ids", "decoded"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII with rules, then train a skip-chain CRF on those labels to detect more."""
    docs = read_documents(spark, data_dir)
    model = personal_data.fit_personal_data_model(personal_data.label_by_rules(docs))
    return _build_span_report(
        personal_data.find_personal_data(docs, model), personal_data.RULES
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that also appear in a document with a smaller id, and hash the remaining bytes."""
    deduplicated_df = mark_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_spans = F.size("spans").cast("long")
    digest = _sha256(F.col("kept_bytes"))
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    docs = read_documents(spark, data_dir)
    predictions_df = identify_languages(docs, fit_without_holdout(docs))
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def fit_without_holdout(docs: DataFrame) -> LanguageModel:
    return fit_language_model(docs.filter(~_is_held_out()))


def token_digest_columns() -> dict[str, Column]:
    """Return columns for the token count and the SHA-256 digests of ``token_ids`` and ``decoded``."""
    return {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": _sha256(
            F.array_join(F.col("token_ids").cast("array<string>"), ",")
        ),
        "decoded_sha256": _sha256(F.col("decoded")),
    }


TOPICS = {
    "Removing repeats": [repeated_lines, near_duplicates, repeated_spans],
    "Screening": [
        document_languages,
        benchmark_contamination,
        secret_spans,
        personal_data_spans,
    ],
    "Searching": [nearest_neighbours],
    "Packing": [byte_pair_round_trip, balanced_shards],
}


def _is_held_out() -> Column:
    """Return a predicate that deterministically holds out 25% of ids. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _build_span_report(
    findings_df: DataFrame, rules: Sequence[DetectionRule]
) -> DataFrame:
    """Report each document's span count per rule, a digest of its rule spans, and its rule and model spans as a string."""
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = _sha256(format_spans(rule_spans)).alias("base_sha256")
    return findings_df.select(
        "doc_id",
        *(count_spans(rule.kind) for rule in rules),
        digest,
        format_spans("spans").alias("spans"),
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _null_to_empty(text_col: str) -> Column:
    return F.coalesce(text_col, F.lit(""))


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)
