"""Streaming jobs that score plots and blend model scores."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright import presets
from reelwright.functions.scores import predict_label, format_label
from reelwright.functions.text import flatten_newlines
from reelwright.models.text import TextModel
from reelwright.operators.blending import blend
from reelwright.outputs import OutputStore
from reelwright.plans.score_files import POSITION_KEYS, parse_scores
from reelwright.plans.text_models import fit_text_model
from reelwright.sources.tables import stream_table
from reelwright.streaming.running import TriggerConfig, append_to_table
from reelwright.streaming.state import deduplicate_stream, emit_complete_scores


def stream_plot_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cadence: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score each plot generated by the language model and append one row per call to ``plot_scores``.

    The ``text_model`` is loaded from the output directory. If missing, it is trained once before the stream starts.
    """
    outputs = OutputStore(spark, output_dir)
    if not outputs.has("text_model"):
        outputs.publish(
            "text_model", lambda path: fit_text_model(spark, data_dir).save(spark, path)
        )
    model = TextModel.load(spark, outputs.current("text_model"))

    calls = stream_table(spark, data_dir, "completions", cadence.files_per_batch)
    plots = calls.filter("task = 'plot' AND answer IS NOT NULL")
    # Score before deduplicating to avoid shuffling the plot text.
    scored = plots.select(
        "call_id",
        "tconst",
        model.score(spark, flatten_newlines(F.col("answer"))).alias("p"),
    )
    predictions = deduplicate_stream(scored, ["call_id"]).withColumn(
        "prediction", predict_label(F.col("p"))
    )
    return append_to_table(predictions, outputs, "plot_scores", cadence)


def stream_score_blend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: Mapping[str, float] = presets.ENSEMBLE_WEIGHTS,
    cadence: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each line's blended score to ``blended_scores`` once all ensemble members' scores have arrived."""
    scores = parse_scores(
        stream_table(spark, data_dir, "score_lines", cadence.files_per_batch)
    )
    blended = emit_complete_scores(scores, list(weights)).select(
        *POSITION_KEYS, blend(weights).alias("score")
    )
    predictions = blended.withColumn(
        "prediction", format_label(predict_label(F.col("score")))
    )
    return append_to_table(
        predictions, OutputStore(spark, output_dir), "blended_scores", cadence
    )
