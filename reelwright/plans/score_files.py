"""Align, audit, blend and evaluate positional score files from externally trained models.

Score files have no join key: line k corresponds to row k of the title file with the same name. The jobs
read the ``score_lines`` table, or the files under ``scores_dir`` (``<model>/<title file>``) if provided.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright import presets
from reelwright.functions.basics import (
    array_literal,
    with_pushdown_barrier,
    explode_structs,
    record,
)
from reelwright.functions.numbers import probability
from reelwright.functions.scores import predict_label, format_label, log_loss
from reelwright.operators import metrics
from reelwright.operators.blending import (
    blend,
    count_scores,
    pivot_member_scores,
    member_scores,
)
from reelwright.operators.correlation import correlation
from reelwright.operators.joins import join_lookup, join_summary
from reelwright.outputs import OutputStore
from reelwright.plans.titles import is_train, with_line_numbers
from reelwright.sources.line_files import read_lines, write_lines
from reelwright.sources.tables import read_table

POSITION_KEYS = ["file_name", "line_no"]
SCORE_FILE_KEYS = ["model_name", "file_name"]


def parse_scores(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``p``, which is null if the line is not a valid probability."""
    return lines.select(
        *SCORE_FILE_KEYS,
        "line_no",
        with_pushdown_barrier(probability(F.col("line_text"))).alias("p"),
    )


def scan_score_files(spark: SparkSession, scores_dir: str) -> DataFrame:
    """Read a directory of score files into one row per line, with position ``pos`` and probability ``p``."""
    lines = read_lines(spark, scores_dir, SCORE_FILE_KEYS)
    return lines.select(*SCORE_FILE_KEYS, "pos", probability(F.col("text")).alias("p"))


def write_title_files(
    outputs: OutputStore, name: str, rows: DataFrame, text: str
) -> None:
    """Publish a column as one headerless file per title file, in ``line_no`` order."""
    outputs.publish(
        name,
        lambda path: write_lines(rows, path, ["file_name"], "line_no", F.col(text)),
    )


def write_label_files(
    outputs: OutputStore, titles: DataFrame, predictions: DataFrame
) -> None:
    """Publish the hidden titles' ``prediction`` as ``labels``. Training rows in the same file become empty lines."""
    lines = predictions.select(*POSITION_KEYS, "prediction")
    files = titles.groupBy("file_name").agg(
        (F.min(is_train()) < F.max(is_train())).alias("is_mixed")
    )
    if not (mixed_files := files.filter("is_mixed")).isEmpty():
        train_rows = with_line_numbers(
            join_lookup(titles, mixed_files, ["file_name"], how="left_semi")
        ).filter(is_train())
        lines = lines.unionByName(
            train_rows.select(*POSITION_KEYS), allowMissingColumns=True
        )
    write_title_files(outputs, "labels", lines, "prediction")


def attach_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "text_1",
    scores_dir: str | None = None,
) -> DataFrame:
    """Join one model's probabilities to the titles by position. Invalid lines yield null and preserve alignment."""
    scores = _read_scores(spark, data_dir, scores_dir).filter(
        F.col("model_name") == model
    )
    titles = with_line_numbers(read_table(spark, data_dir, "titles"))
    return titles.join(scores, POSITION_KEYS, "left").select(
        "row_id", *POSITION_KEYS, "tconst", "p"
    )


def ensemble_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: Mapping[str, float] = presets.ENSEMBLE_WEIGHTS,
    scores_dir: str | None = None,
) -> DataFrame:
    """Blend the ensemble members' scores for the hidden titles and write the ``labels`` files.

    A title missing any member's score gets no prediction: it is listed in ``unscored_titles`` and
    written as an empty line.
    """
    outputs = OutputStore(spark, output_dir)
    titles = read_table(spark, data_dir, "titles")
    hidden_titles = with_line_numbers(titles).filter(~is_train())
    pivoted_scores = pivot_member_scores(
        _read_scores(spark, data_dir, scores_dir), POSITION_KEYS, weights
    )
    blended = hidden_titles.join(pivoted_scores, POSITION_KEYS, "left").select(
        "row_id",
        *POSITION_KEYS,
        "tconst",
        count_scores().alias("n_scores"),
        blend(weights).alias("score"),
    )
    blended = outputs.write_table(
        "predictions",
        blended.withColumn("prediction", format_label(predict_label(F.col("score")))),
    )
    outputs.write_table(
        "unscored_titles", blended.filter(F.isnull("score")).drop("score", "prediction")
    )
    write_label_files(outputs, titles, blended)
    return blended


def score_file_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Mapping[str, float] = presets.ENSEMBLE_WEIGHTS,
    scores_dir: str | None = None,
) -> DataFrame:
    """Check that each member scored every hidden title file and that all score files align with their titles."""
    titles_by_file = read_table(spark, data_dir, "titles").groupBy("file_name")
    file_stats = titles_by_file.agg(
        F.count("*").alias("n_titles"), F.max(~is_train()).alias("has_hidden")
    )
    lines = join_summary(
        _read_scores(spark, data_dir, scores_dir),
        file_stats,
        ["file_name"],
        spread_by="line_no",
    )
    expected_files = file_stats.filter("has_hidden").withColumn(
        "model_name", F.explode(array_literal(weights))
    )

    in_range = F.col("line_no").between(0, F.col("n_titles") - 1)
    audit = (
        lines.unionByName(expected_files, allowMissingColumns=True)
        .fillna({"n_titles": 0})
        .groupBy(*SCORE_FILE_KEYS, "n_titles")
        .agg(
            F.count("line_no").alias("n_lines"),
            (F.count("line_no") - F.count("p")).alias("n_invalid"),
            F.count_if(~in_range).alias("n_surplus"),
            (F.col("n_titles") - F.count_if(in_range)).alias("n_missing"),
            F.count_if(predict_label(F.col("p"))).alias("n_above_half"),
        )
    )
    return audit.withColumn("is_ok", F.expr("n_invalid + n_surplus + n_missing = 0"))


def ensemble_evaluation(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Mapping[str, float] = presets.ENSEMBLE_WEIGHTS,
    hardened: str = "tree",
    scores_dir: str | None = None,
) -> DataFrame:
    """Compute accuracy, log loss and ROC AUC for each member and the blend on labelled titles scored by all members.

    Also evaluates a second blend that replaces the ``hardened`` member's probability with its hard 0/1 prediction.
    """
    pivoted_scores = pivot_member_scores(
        _read_scores(spark, data_dir, scores_dir), POSITION_KEYS, weights
    )
    examples = _read_labels_by_position(spark, data_dir).join(
        pivoted_scores.filter(count_scores() == len(weights)), POSITION_KEYS
    )
    member_cols = member_scores(weights)
    hard_blend_cols = {
        **member_cols,
        hardened: predict_label(member_cols[hardened]).cast("double"),
    }
    score_cols = {
        **member_cols,
        "blend": blend(weights),
        f"blend_hard_{hardened}": blend(weights, hard_blend_cols),
    }
    scored = examples.select(
        "label",
        explode_structs(record(scorer=name, p=p) for name, p in score_cols.items()),
    )
    p, label = F.col("p"), F.col("label")
    return metrics.score_metrics(
        scored,
        ["scorer"],
        "p",
        accuracy=predict_label(p) == label,
        log_loss=log_loss(p, label),
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, *, scores_dir: str | None = None
) -> DataFrame:
    """Compute each model's confusion matrix and accuracy at thresholds from 0% to 100%, for threshold tuning."""
    scores = _read_scores(spark, data_dir, scores_dir).dropna()
    examples = _read_labels_by_position(spark, data_dir).join(scores, POSITION_KEYS)
    confusion_cols = ("true_pos", "false_pos", "true_neg", "false_neg")
    counts = metrics.threshold_counts(examples, ["model_name"], F.col("p"))
    return counts.select(
        "model_name",
        "threshold_pct",
        *confusion_cols,
        metrics.accuracy().alias("accuracy"),
    )


def model_agreement(
    spark: SparkSession, data_dir: str, *, scores_dir: str | None = None
) -> DataFrame:
    """Compute pairwise model agreement on shared titles. Highly correlated members add little to a blend."""
    by_position = (
        _read_scores(spark, data_dir, scores_dir).dropna().groupBy(*POSITION_KEYS)
    )
    # Each position has one score per model, and the result has one row per model pair.
    score_arrays = by_position.agg(
        F.sort_array(F.collect_list(F.struct("model_name", "p"))).alias("scores")
    )
    left_scores = score_arrays.select(
        "scores", F.posexplode("scores").alias("place", "a")
    )
    pairs = left_scores.select(
        "a",
        F.explode(F.slice("scores", F.col("place") + 2, F.size("scores"))).alias("b"),
    )
    p_a, p_b = F.col("a.p"), F.col("b.p")
    return pairs.groupBy(
        F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b")
    ).agg(
        F.count("*").alias("n_shared"),
        F.avg((predict_label(p_a) == predict_label(p_b)).cast("int")).alias(
            "share_same_class"
        ),
        F.avg(F.abs(p_a - p_b)).alias("mean_abs_diff"),
        correlation(p_a, p_b).alias("correlation"),
    )


def _read_scores(
    spark: SparkSession, data_dir: str, scores_dir: str | None
) -> DataFrame:
    if scores_dir:
        return scan_score_files(spark, scores_dir).withColumnRenamed("pos", "line_no")
    return parse_scores(read_table(spark, data_dir, "score_lines"))


def _read_labels_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        with_line_numbers(read_table(spark, data_dir, "titles"))
        .select(*POSITION_KEYS, "label")
        .dropna()
    )
