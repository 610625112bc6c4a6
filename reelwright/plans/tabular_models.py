"""Train classifiers on a title's numeric, release period and genre features."""

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright import presets
from reelwright.functions.scores import predict_label, format_label
from reelwright.models.linear import odds_ratios
from reelwright.models.passes import partition_for_training
from reelwright.models.tabular import (
    boosted_trees,
    fit_classifier,
    build_leaderboard,
    random_forest,
    default_estimators,
    summarize_training,
    with_probability,
)
from reelwright.operators.assembling import InputVector
from reelwright.operators.metrics import compute_holdout_metrics
from reelwright.operators.scaling import clip_and_log_scale
from reelwright.outputs import OutputStore
from reelwright.plans.approaches import fit_baseline, save_classifier
from reelwright.plans.features import (
    fit_tree_preprocessor,
    read_baseline_rows,
    read_tree_rows,
    get_tree_feature_names,
)
from reelwright.plans.score_files import POSITION_KEYS, write_label_files
from reelwright.plans.titles import (
    to_training_examples,
    in_last_fifth,
    is_random_holdout,
    is_labelled,
    is_train,
    with_line_numbers,
)
from reelwright.sources.tables import read_table
from reelwright.storage import checkpoint


def boosted_trees_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learner: Estimator | None = None,
    strict_threshold: float = presets.STRICT_THRESHOLD,
) -> DataFrame:
    """Fit boosted trees on an 80/20 split and score all labelled rows at the default and strict thresholds.

    Writes a ``holdout_report`` with the confusion matrix and per-class metrics for the 20% holdout.
    """
    scored = _score_holdout(
        spark, data_dir, OutputStore(spark, output_dir), learner or boosted_trees()
    )
    return scored.withColumn("strict_prediction", F.col("p") >= strict_threshold)


def random_forest_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learner: Estimator | None = None,
) -> DataFrame:
    """Fit a random forest as a baseline for the boosted trees, using the same features and split.

    Writes a ``holdout_report`` with the confusion matrix and per-class metrics for the 20% holdout.
    """
    return _score_holdout(
        spark, data_dir, OutputStore(spark, output_dir), learner or random_forest()
    )


def logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic baseline and return each tree feature's odds ratio for a high rating, per standard deviation."""
    titles = read_table(spark, data_dir, "titles")
    preprocessor = fit_tree_preprocessor(titles)
    feature_cols = get_tree_feature_names(preprocessor)
    labelled = preprocessor.transform(read_tree_rows(spark, data_dir, is_labelled()))
    return odds_ratios(
        to_training_examples(labelled.select("row_id", "label", *feature_cols), titles),
        feature_cols,
        "label",
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit six classifier families on the baseline features and rank them on the one-third holdout."""
    feature_cols = list(presets.BASELINE_FILL_VALUES)
    labelled = (
        read_baseline_rows(spark, data_dir)
        .filter(is_labelled())
        .select("row_id", "label", *feature_cols)
    )
    n_rows = read_table(spark, data_dir, "titles").filter(is_labelled()).count()
    df = partition_for_training(labelled, "row_id", n_rows)
    df = InputVector(inputCols=feature_cols).transform(
        df.withColumns(
            clip_and_log_scale(df.filter(~is_random_holdout()), feature_cols)
        )
    )
    leaderboard = build_leaderboard(
        df.filter(~is_random_holdout()),
        df.filter(is_random_holdout()),
        default_estimators(),
    )
    n_labelled = F.lit(n_rows).cast("bigint").alias("n_labelled")
    return leaderboard.select(
        "family",
        "rank_no",
        n_labelled,
        "n_holdout",
        "accuracy",
        "balanced_accuracy",
        "f1",
        "roc_auc",
    )


def baseline_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learner: Estimator | None = None,
) -> DataFrame:
    """Fit boosted trees on two thirds of the labelled rows using the five baseline features, and score every title.

    Writes the ``baseline_classifier`` and its ``training_report``, the keyed ``predictions``, a
    ``holdout_report`` for the remaining third, and ``labels`` files for the hidden titles.
    """
    outputs = OutputStore(spark, output_dir)
    titles = read_table(spark, data_dir, "titles")
    is_holdout = F.when(is_labelled(), is_random_holdout()).alias("is_holdout")
    columns = (
        "row_id",
        "file_name",
        "split_name",
        "label",
        is_holdout,
        *presets.BASELINE_FILL_VALUES,
    )
    df = checkpoint(read_baseline_rows(spark, data_dir).select(*columns))
    examples = to_training_examples(df.filter(is_labelled()), titles).filter(
        "NOT is_holdout"
    )
    baseline = fit_baseline(examples, learner or boosted_trees())
    save_classifier(baseline, outputs)
    outputs.write_report(
        "training_report", summarize_training(baseline.trees.stages[-1], examples)
    )

    scored = with_line_numbers(
        with_probability(df, baseline.trees).drop(*presets.BASELINE_FILL_VALUES)
    )
    predictions = outputs.write_table(
        "predictions",
        scored.withColumn("prediction", format_label(predict_label(F.col("p")))),
    )
    outputs.write_report(
        "holdout_report",
        compute_holdout_metrics(
            predictions.filter("is_holdout"), predict_label(F.col("p"))
        ),
    )
    write_label_files(outputs, titles, predictions.filter(~is_train()))
    return predictions.select(
        "row_id", *POSITION_KEYS, "label", "is_holdout", "p", "prediction"
    )


def model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learner: Estimator | None = None,
) -> DataFrame:
    """Fit the preprocessor and boosted trees, save them as ``tree_model``, and return scores before and after reload.

    The saved model contains statistics, feature names and the trees, but no table rows.
    """
    outputs = OutputStore(spark, output_dir)
    titles = read_table(spark, data_dir, "titles")
    preprocessor = fit_tree_preprocessor(titles)
    vectors = preprocessor.transform(read_tree_rows(spark, data_dir)).select(
        "row_id", "split_name", "label", "features"
    )
    df = checkpoint(vectors)
    classifier = fit_classifier(
        learner or boosted_trees(),
        to_training_examples(df.filter(is_labelled()), titles),
    )
    outputs.publish(
        "tree_model", PipelineModel([*preprocessor.stages, classifier]).save
    )

    original_scores = with_probability(df.filter(~is_train()), classifier, "p_before")
    reloaded_scores = score_with_saved_model(
        spark, data_dir, model_dir=outputs.folder.path
    )
    return reloaded_scores.join(original_scores, "row_id").select(
        "row_id", "tconst", "p_before", F.col("p").alias("p_after")
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, *, model_dir: str
) -> DataFrame:
    """Score the hidden titles with the model ``model_roundtrip`` saved in ``model_dir``. Requires no training data."""
    model = PipelineModel.load(OutputStore(spark, model_dir).current("tree_model"))
    hidden_titles = read_tree_rows(spark, data_dir, ~is_train())
    return with_probability(hidden_titles, model).select("row_id", "tconst", "p")


def _score_holdout(
    spark: SparkSession, data_dir: str, outputs: OutputStore, learner: Estimator
) -> DataFrame:
    titles = read_table(spark, data_dir, "titles")
    labelled = fit_tree_preprocessor(titles).transform(
        read_tree_rows(spark, data_dir, is_labelled())
    )
    examples = labelled.select(
        "row_id", "label", in_last_fifth(titles).alias("is_holdout"), "features"
    )
    examples = to_training_examples(examples, titles)
    scored = with_probability(
        examples, fit_classifier(learner, examples.filter("NOT is_holdout"))
    ).drop("features")
    scored = scored.withColumn("prediction", predict_label(F.col("p")))
    outputs.write_report(
        "holdout_report",
        compute_holdout_metrics(scored.filter("is_holdout"), F.col("prediction")),
    )
    return scored
