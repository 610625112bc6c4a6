"""Convert logits from externally trained text encoders into probabilities, per-epoch metrics and score files."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwright.concurrency import run_concurrently
from reelwright.functions.hashing import seeded_bucket
from reelwright.functions.numbers import probability
from reelwright.functions.scores import (
    format_label,
    logit_margin,
    margin_log_loss,
    margin_probability,
)
from reelwright.operators import metrics
from reelwright.operators.joins import join_summary
from reelwright.outputs import OutputStore
from reelwright.plans.score_files import POSITION_KEYS, SCORE_FILE_KEYS
from reelwright.plans.titles import is_train, with_line_numbers
from reelwright.sources.line_files import read_lines, write_lines
from reelwright.sources.tables import read_table

_EPOCH_KEYS = ["model_name", "epoch_no"]


def logits_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logit pair to a positive-class probability and a predicted class. Invalid logits yield nulls."""
    return _read_margins(spark, data_dir).select(
        "row_id",
        *_EPOCH_KEYS,
        margin_probability(F.col("margin")).alias("p"),
        _predicts_true().cast("int").alias("predicted"),
    )


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-epoch accuracy and log loss on labelled titles, and flag each encoder's lowest-loss epoch."""
    label = F.col("label")
    by_epoch = _read_labelled_margins(spark, data_dir).groupBy(*_EPOCH_KEYS)
    epochs = by_epoch.agg(
        F.count("*").alias("n_cases"),
        F.avg((_predicts_true() == label).cast("int")).alias("accuracy"),
        F.avg(margin_log_loss(F.col("margin"), label)).alias("log_loss"),
    )
    loss_window = Window.partitionBy("model_name").orderBy(
        F.round("log_loss", 9), "epoch_no"
    )
    return epochs.withColumn("is_best", F.row_number().over(loss_window) == 1)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled titles by actual and predicted class for each encoder and epoch, including zero counts."""
    return _confusion_counts(spark, data_dir).select(
        *_EPOCH_KEYS, F.inline(metrics.confusion_matrix_rows())
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with macro and weighted averages, by encoder and epoch."""
    return _confusion_counts(spark, data_dir).select(
        *_EPOCH_KEYS, F.inline(metrics.classification_report_rows())
    )


def score_file_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each encoder's last-epoch predictions for the holdout titles and return the file contents.

    ``scores`` and ``labels`` contain one positional file (no key column) per encoder and title file, with an
    empty line for each unscored title. ``keyed_scores`` contains the same results keyed by ``row_id``.
    """
    outputs = OutputStore(spark, output_dir)
    keyed = outputs.write_table("keyed_scores", _read_final_scores(spark, data_dir))

    def write_and_read(name: str, column: str) -> DataFrame:
        folder = outputs.publish(
            name,
            lambda path: write_lines(
                keyed, path, SCORE_FILE_KEYS, "line_no", F.col(column)
            ),
        )
        return read_lines(spark, folder, SCORE_FILE_KEYS).withColumnsRenamed(
            {"pos": "line_no", "text": column}
        )

    join_keys = [*SCORE_FILE_KEYS, "line_no"]
    scores, labels = run_concurrently(
        spark,
        [
            partial(write_and_read, "scores", "p"),
            partial(write_and_read, "labels", "prediction"),
        ],
    )
    holdout = scores.join(labels, join_keys).join(
        keyed.filter(is_train()), join_keys, "left_anti"
    )
    return holdout.select(
        *join_keys,
        probability(F.col("p")).alias("p"),
        F.nullif("prediction", F.lit("")).alias("prediction"),
    )


def _read_final_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last-epoch scores per encoder and line for title files with holdout rows. Train rows get null scores."""
    titles = read_table(spark, data_dir, "titles")
    files = titles.groupBy("file_name").agg(F.max(~is_train()).alias("has_hidden"))
    lines = join_summary(with_line_numbers(titles), files, ["file_name"]).filter(
        "has_hidden"
    )

    by_encoder = read_table(spark, data_dir, "epoch_logits").groupBy("model_name")
    last_epochs = by_encoder.agg(F.max("epoch_no").alias("epoch_no"))
    # Cross join lines with encoders on a salt key: hash lines into buckets and replicate the encoders to each bucket.
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    encoders = last_epochs.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    line_encoder_pairs = lines.withColumn(
        "lane", seeded_bucket("row_id", 0, n_buckets)
    ).join(encoders, "lane")
    scored = line_encoder_pairs.join(
        _read_margins(spark, data_dir), ["row_id", *_EPOCH_KEYS], "left"
    )
    return scored.withColumn("margin", F.when(~is_train(), F.col("margin"))).select(
        "row_id",
        "split_name",
        *POSITION_KEYS,
        "model_name",
        margin_probability(F.col("margin")).alias("p"),
        format_label(_predicts_true()).alias("prediction"),
    )


def _read_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    logits = read_table(spark, data_dir, "epoch_logits")
    return logits.select(
        "row_id", *_EPOCH_KEYS, logit_margin(F.col("logits")).alias("margin")
    ).distinct()


def _predicts_true() -> Column:
    return F.col("margin") > 0


def _read_labelled_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_table(spark, data_dir, "titles").select("row_id", "label").dropna()
    return (
        _read_margins(spark, data_dir)
        .filter(F.isnotnull("margin"))
        .join(labels, "row_id")
    )


def _confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(
        _read_labelled_margins(spark, data_dir), _EPOCH_KEYS, _predicts_true()
    )
