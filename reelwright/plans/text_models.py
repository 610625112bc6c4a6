"""Train classifiers on plot text only. A missing plot is treated as empty."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright import presets
from reelwright.concurrency import run_concurrently
from reelwright.functions.basics import explode_structs, record
from reelwright.functions.scores import (
    predict_label,
    format_label,
    log_loss,
    logit_margin,
    margin_probability,
)
from reelwright.models.bags import TrainingSchedule
from reelwright.models.exported import predict_exported_logits
from reelwright.models.text import (
    LogisticHeads,
    TextModel,
    HashingTokenizer,
    bootstrap_weights,
    fit_heads,
)
from reelwright.operators.joins import join_lookup
from reelwright.operators.splits import assign_group_fold
from reelwright.operators.subwords import SubwordConfig, build_encoder_inputs
from reelwright.outputs import OutputStore
from reelwright.plans.answers import read_answers
from reelwright.plans.score_files import POSITION_KEYS, write_title_files
from reelwright.plans.titles import (
    to_training_examples,
    in_last_fifth,
    is_labelled,
    with_line_numbers,
)
from reelwright.sources.tables import read_table
from reelwright.storage import checkpoint

N_REPLICAS = 4
N_FOLDS = 5

FULL_PLOT_HASHING = HashingTokenizer()

# The standalone classifier uses the same maximum sequence length as the encoders it is compared with.
FIXED_WINDOW_HASHING = HashingTokenizer(max_words=presets.TOKEN_WINDOW)


def fold_no() -> Column:
    """Return a labelled row's fold, grouped by film to prevent plot leakage between folds."""
    return assign_group_fold("tconst", "row_id", N_FOLDS, presets.SHUFFLE_SEED)


def fold_train_conditions() -> list[Column]:
    """Return one predicate per fold that selects the training rows for that fold's model."""
    return [F.col("fold_no") != fold for fold in range(N_FOLDS)]


def fit_text_model(
    spark: SparkSession, data_dir: str, hashing: HashingTokenizer = FIXED_WINDOW_HASHING
) -> TextModel:
    """Train the standalone plot classifier on all labelled rows."""
    return TextModel(
        hashing, fit_heads(read_text_examples(spark, data_dir, hashing), hashing)
    )


def tokenize_plots(
    spark: SparkSession,
    data_dir: str,
    *,
    subwords: SubwordConfig = SubwordConfig(),
    window: int = presets.TOKEN_WINDOW,
) -> DataFrame:
    """Encode each title's plot as fixed-length subword ids with special tokens, padding and an attention mask.

    Each film's plot is tokenised once, however many rows the film has.
    """
    plots = read_answers(spark, data_dir, "plot").select(
        "tconst", subwords.ids(spark, F.col("plot")).alias("ids")
    )
    titles = join_lookup(read_table(spark, data_dir, "titles"), plots, ["tconst"])
    return build_encoder_inputs(titles.select("row_id", "ids"), "ids", subwords, window)


def text_classifier_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    hashing: HashingTokenizer = FIXED_WINDOW_HASHING,
) -> DataFrame:
    """Train the plot classifier on an 80/20 split and score all labelled rows, including the holdout."""
    examples = read_text_examples(spark, data_dir, hashing).withColumn(
        "is_holdout", _holdout_condition(spark, data_dir)
    )
    p = fit_heads(examples.filter("NOT is_holdout"), hashing).score(
        spark, F.col("tokens")
    )[0]
    return examples.select("row_id", "label", "is_holdout", p.alias("p")).withColumn(
        "prediction", predict_label(F.col("p"))
    )


def text_classifier_replicas(
    spark: SparkSession, data_dir: str, *, replicas: int = N_REPLICAS, seed: int = 0
) -> DataFrame:
    """Train one plot classifier per seeded bootstrap sample and score every title with each."""
    titles, examples = _read_rows_and_examples(
        spark, data_dir, FULL_PLOT_HASHING.tokens
    )
    heads = fit_heads(
        examples, FULL_PLOT_HASHING, bootstrap_weights("row_id", replicas, seed)
    )
    scored = titles.select(
        "row_id",
        "label",
        F.posexplode(heads.score(spark, F.col("tokens"))).alias("head", "p"),
    )
    return scored.selectExpr("row_id", "head + 1 AS replica_no", "label", "p")


def out_of_fold_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold plot scores for the labelled rows, for use in stacking. Folds are grouped by film."""
    examples = read_text_examples(spark, data_dir, FULL_PLOT_HASHING).withColumn(
        "fold_no", fold_no()
    )
    fold_scores = fit_heads(examples, FULL_PLOT_HASHING, fold_train_conditions()).score(
        spark, F.col("tokens")
    )
    return examples.select(
        "row_id", "tconst", "label", "fold_no", F.get(fold_scores, "fold_no").alias("p")
    )


def text_learning_curve(
    spark: SparkSession, data_dir: str, *, epochs: int = 3
) -> DataFrame:
    """Train one plot classifier and report its log loss and accuracy on the 20% holdout after each epoch."""
    examples = read_text_examples(spark, data_dir, FULL_PLOT_HASHING)
    is_holdout = _holdout_condition(spark, data_dir)
    train = examples.filter(~is_holdout)
    epoch_heads = LogisticHeads.combined(
        LogisticHeads.untrained(FULL_PLOT_HASHING).epochs(
            train, TrainingSchedule(epochs=epochs)
        )
    )
    scored = examples.filter(is_holdout).select(
        "label", epoch_heads.score(spark, F.col("tokens")).alias("by_epoch")
    )
    n_train = F.lit(train.count()).cast("bigint")
    label = F.col("label")

    def compute_epoch_metrics(epoch: int) -> Column:
        p = F.get("by_epoch", epoch)
        return record(
            epoch_no=epoch + 1,
            n_train=n_train,
            n_holdout=F.count("*"),
            log_loss=F.avg(log_loss(p, label)),
            accuracy=F.avg((predict_label(p) == label).cast("int")),
        )

    return scored.agg(explode_structs(map(compute_epoch_metrics, range(epochs))))


def text_model_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hashing: HashingTokenizer = FIXED_WINDOW_HASHING,
) -> DataFrame:
    """Train the plot classifier on all labelled rows, save it, and score every title with the reloaded model.

    Writes ``titles_without_plot``, ``text_model``, the keyed ``predictions``, and positional ``scores``
    and ``labels`` files for every title file.
    """
    outputs = OutputStore(spark, output_dir)
    titles, examples = _read_rows_and_examples(spark, data_dir, hashing.tokens)
    outputs.write_table(
        "titles_without_plot", titles.filter(F.isnull("tokens")).drop("label", "tokens")
    )
    model = TextModel(hashing, fit_heads(examples, hashing))
    reloaded = TextModel.load(
        spark, outputs.publish("text_model", lambda path: model.save(spark, path))
    )

    scored = titles.withColumn("p", reloaded.heads.score(spark, F.col("tokens"))[0])
    scored = with_line_numbers(scored).select("row_id", *POSITION_KEYS, "label", "p")
    predictions = outputs.write_table(
        "predictions",
        scored.withColumn("prediction", format_label(predict_label(F.col("p")))),
    )
    output_cols = {"scores": "p", "labels": "prediction"}
    run_concurrently(
        spark,
        (
            partial(write_title_files, outputs, name, predictions, column)
            for name, column in output_cols.items()
        ),
    )
    return predictions


def score_with_exported_encoder(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str,
    subwords: SubwordConfig = SubwordConfig(),
    window: int = presets.TOKEN_WINDOW,
) -> DataFrame:
    """Score every title's plot with an ONNX encoder for binary classification, such as a fine-tuned transformer."""
    inputs = tokenize_plots(spark, data_dir, subwords=subwords, window=window)
    margin = logit_margin(F.col("logits"))
    scored = inputs.select(
        "row_id", predict_exported_logits(spark, model_path).alias("logits")
    )
    return scored.withColumns(
        {"p": margin_probability(margin), "prediction": margin > 0}
    )


def _with_tokens(
    titles: DataFrame, data_dir: str, tokenize: Callable[[Column], Column]
) -> DataFrame:
    """Add each title's plot ``tokens``, or null if the plot is missing. Plots are tokenised once per film."""
    plots = read_answers(titles.sparkSession, data_dir, "plot")
    tokenised = join_lookup(
        titles,
        plots.select("tconst", tokenize(F.col("plot")).alias("tokens")),
        ["tconst"],
    )
    return tokenised.select(
        "row_id", "file_name", "split_name", "tconst", "label", "tokens"
    )


def read_text_examples(
    spark: SparkSession, data_dir: str, hashing: HashingTokenizer
) -> DataFrame:
    """Return the labelled rows with their tokens, partitioned for training."""
    labelled = read_table(spark, data_dir, "titles").filter(is_labelled())
    return to_training_examples(
        _with_tokens(labelled, data_dir, hashing.tokens).drop(
            "file_name", "split_name"
        ),
        labelled,
    )


def _read_rows_and_examples(
    spark: SparkSession, data_dir: str, tokenize: Callable[[Column], Column]
) -> tuple[DataFrame, DataFrame]:
    """Return all titles with their tokens for scoring, and the labelled subset partitioned for training."""
    titles = read_table(spark, data_dir, "titles")
    tokenised = checkpoint(_with_tokens(titles, data_dir, tokenize))
    return tokenised, to_training_examples(
        tokenised.filter(is_labelled()).select("row_id", "label", "tokens"), titles
    )


def _holdout_condition(spark: SparkSession, data_dir: str) -> Column:
    return in_last_fifth(read_table(spark, data_dir, "titles"))
