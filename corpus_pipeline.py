"""Five-stage pipeline that cleans and tokenizes raw documents for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the output of the previous stage. All but the last
preserve the input schema and recompute ``n_chars`` if they modify the text. Extra columns pass
through, and empty input produces empty output. ``sf_dir`` contains ``documents.parquet`` and
``benchmark.parquet``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.cli import main
from reelwright.llm import byte_pairs
from reelwright.llm.columns import pack_rows, unpack_rows
from reelwright.llm.decontamination import decontaminate
from reelwright.llm.jobs import (
    fit_without_holdout,
    read_corpus_table,
    read_documents,
    token_digest_columns,
)
from reelwright.llm.language_id import keep_known_languages
from reelwright.llm.line_dedup import drop_repeated_lines
from reelwright.llm.near_duplicates import drop_near_duplicates
from reelwright.llm.resuming import fingerprint_files, get_or_build_table
from reelwright.outputs import OutputStore
from reelwright.storage import ScratchDir, stored


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from the ``lang`` column.

    A null ``lang`` only excludes a document from training. If all are null, every text with a letter is kept.
    """
    return keep_known_languages(docs, fit_without_holdout(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also occur in a document with a smaller id, and drop documents left blank.

    Rows with null text are kept.
    """
    return _recompute_char_count(drop_repeated_lines(docs))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that are mostly contaminated. Rows with null text are kept."""
    return _recompute_char_count(
        decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, the token count, and digests of the tokens and decoded text. Null text has no tokens."""
    encoded = byte_pairs.encode(
        pack_rows(docs, F.col("text")), byte_pairs.Vocabulary.read(), round_trip=True
    )
    return unpack_rows(
        encoded, docs, {"token_ids": F.col("token_ids"), **token_digest_columns()}
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", remove_benchmark_passages),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet.

    If ``output_dir`` is set, results are persisted there by stage name, and an interrupted run
    resumes after the last completed stage. All stages are rerun if an input file has changed.
    """
    if output_dir is not None:
        return _run_and_persist(spark, sf_dir, OutputStore(spark, output_dir))
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with ScratchDir(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return stored(last_stage(spark, docs, sf_dir))


def _run_and_persist(
    spark: SparkSession, sf_dir: str, outputs: OutputStore
) -> DataFrame:
    sources = [
        fingerprint_files(read_corpus_table(spark, sf_dir, table))
        for table in ("documents", "benchmark")
    ]
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = get_or_build_table(
            outputs, name, sources, partial(stage, spark, docs, sf_dir)
        )
        sources = [outputs.current(name)]
    return docs


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main(topics={"Preparing a corpus": [run]})
