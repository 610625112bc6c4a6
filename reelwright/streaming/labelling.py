"""Streaming job that generates label files from incoming unlabelled title files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.scores import predict_label, format_label
from reelwright.operators.joins import join_lookup
from reelwright.operators.services import RateLimitConfig
from reelwright.outputs import OutputStore
from reelwright.plans.answers import ModelClient, enrich_with_model, read_answers
from reelwright.plans.approaches import (
    load_classifier,
    build_model_inputs,
    get_input_options,
)
from reelwright.plans.catalog import filter_entries_by_titles, prepare_catalog
from reelwright.plans.ensembles import train_blend
from reelwright.plans.ingest import select_title_rows
from reelwright.plans.score_files import POSITION_KEYS
from reelwright.sources.csv_records import split_records
from reelwright.sources.line_files import write_lines
from reelwright.storage import ScratchDir
from reelwright.streaming.arrivals import arriving_files
from reelwright.streaming.running import TriggerConfig, run_stream
from reelwright.streaming.tables import BatchedTable

_UNLABELLED_FILES = "{validation,test}-*.csv"
_POSITION_SCHEMA = "file_name string, line_no bigint"
_SCORES_SCHEMA = f"{_POSITION_SCHEMA}, tconst string, p_text double, p_tree double, score double, prediction string"


def stream_label_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    model_dir: str | None = None,
    client: ModelClient | None = None,
    pacing: RateLimitConfig = RateLimitConfig(),
    cadence: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Label each validation or test file that arrives in ``delivered_files`` or ``landing_dir``, exactly once.

    The blend classifier is loaded from ``model_dir`` if given. Otherwise it is loaded from the output directory,
    and trained first if missing. The catalog and logged answers are materialized once. If a ``client`` is given, it
    is queried for titles whose ID has no answer. Each micro-batch adds a directory to ``label_files`` and appends
    to ``file_scores``. Malformed records go to ``rejected_records`` and produce an empty line in the label file.
    """
    outputs = OutputStore(spark, output_dir)
    if not (model_dir or outputs.has("blend_classifier")):
        train_blend(spark, data_dir, outputs)
    classifier = load_classifier(
        OutputStore(spark, model_dir) if model_dir else outputs, "blend"
    )
    catalog = outputs.table_once(
        "prepared_catalog", lambda: prepare_catalog(spark, data_dir)
    )
    logged_answers = outputs.table_once(
        "logged_answers", lambda: read_answers(spark, data_dir, "plot", "awards")
    )

    def score_records(records: DataFrame) -> DataFrame:
        titles = records.filter("status = 'accepted'").withColumnRenamed(
            "line_no", "row_id"
        )
        answers = logged_answers.join(
            titles.select("tconst").distinct(), "tconst", "left_semi"
        )
        join_keys = ["tconst"]
        if client:
            new_answers = enrich_with_model(
                join_lookup(titles, answers, join_keys, how="left_anti"),
                client,
                outputs,
                pacing,
            )
            answers = join_lookup(titles, answers, join_keys, how="inner").unionByName(
                new_answers, allowMissingColumns=True
            )
            join_keys = ["file_name", "row_id"]
        scored = classifier.score(
            build_model_inputs(
                titles,
                filter_entries_by_titles(catalog, titles),
                answers,
                join_keys,
                **get_input_options(classifier),
            )
        )
        scored = scored.withColumnRenamed("row_id", "line_no").select(
            *POSITION_KEYS, "tconst", "p_text", "p_tree", "score"
        )
        return scored.withColumn(
            "prediction", format_label(predict_label(F.col("score")))
        )

    def select_rejected(records: DataFrame) -> DataFrame:
        return records.filter("status = 'rejected'").select(*POSITION_KEYS, "record")

    scores_table = BatchedTable(outputs, "file_scores", _SCORES_SCHEMA, score_records)
    rejects_table = BatchedTable(
        outputs,
        "rejected_records",
        f"{_POSITION_SCHEMA}, record string",
        select_rejected,
    )
    label_files = outputs.commits("label_files")

    def label_batch(files: DataFrame, batch_id: int) -> None:
        if label_files.has(batch_id):
            return
        with ScratchDir(spark) as scratch:
            records = scratch.store(
                select_title_rows(split_records(files)).withColumn(
                    "line_no", F.col("record_no") - 1
                )
            )
            scores_table.add(records, batch_id)
            rejects_table.add(records, batch_id)
        lines = scores_table.read(batch_id).unionByName(
            rejects_table.read(batch_id), allowMissingColumns=True
        )
        label_files.add(
            lambda path: write_lines(
                lines, path, ["file_name"], "line_no", F.col("prediction")
            ),
            batch_id,
        )

    file_stream = arriving_files(
        spark, data_dir, landing_dir, _UNLABELLED_FILES, cadence
    )
    run_stream(
        file_stream.writeStream.foreachBatch(label_batch),
        outputs,
        "label_files",
        cadence,
    )
    return scores_table.read()
