"""Final prediction jobs: blending, stacking, model selection, and batch scoring with a saved classifier."""

from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.concurrency import run_concurrently
from reelwright.functions.basics import map_literal
from reelwright.functions.scores import predict_label, format_label
from reelwright.models.classifier import Classifier
from reelwright.models.tabular import boosted_trees, summarize_training
from reelwright.models.text import TextModel, fit_heads
from reelwright.operators.checks import require_equal
from reelwright.operators.correlation import pairwise_correlations
from reelwright.operators.grouping import union_with_source
from reelwright.operators.metrics import compute_holdout_metrics
from reelwright.operators.services import RateLimitConfig
from reelwright.outputs import OutputStore
from reelwright.plans import approaches
from reelwright.plans.answers import ModelClient, enrich_with_model, store_new_answers
from reelwright.plans.approaches import (
    load_classifier,
    read_model_inputs,
    read_classifier_inputs,
    save_classifier,
)
from reelwright.plans.catalog import (
    GenreConfig,
    read_catalog_csv,
    get_latest_entry_per_title,
)
from reelwright.plans.features import (
    fit_scaling,
    read_baseline_rows,
    get_tree_feature_names,
)
from reelwright.plans.ingest import ingest_title_files
from reelwright.plans.score_files import POSITION_KEYS, write_label_files
from reelwright.plans.text_models import (
    FIXED_WINDOW_HASHING,
    fold_no,
    read_text_examples,
)
from reelwright.plans.titles import (
    to_training_examples,
    in_last_fifth,
    is_labelled,
    is_train,
    with_line_numbers,
)
from reelwright.sources.tables import SCHEMAS, read_table
from reelwright.storage import checkpoint, stored


def classify_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    titles_dir: str | None = None,
    catalog_csv: str | None = None,
    catalog_schema: str = SCHEMAS["film_catalog"],
    client: ModelClient | None = None,
    pacing: RateLimitConfig = RateLimitConfig(),
    genres: GenreConfig = GenreConfig(),
    learner: Estimator | None = None,
) -> DataFrame:
    """Run the main job: preprocess and enrich titles, train four text models and a tree model, and blend them evenly.

    Titles and catalog are read from ``data_dir``, unless CSV files are given: ``titles_dir`` with
    the train, validation and test files, and ``catalog_csv`` with the schema ``catalog_schema``. Plots
    and awards come from the ``completions`` log or from a live ``client``. Either way they are
    persisted in the output directory, and later runs add only the missing ones.

    Saves ``blend_classifier`` and a ``training_report``, validates that every hidden title has exactly
    one prediction, and writes the keyed ``predictions`` and the ``labels`` files.
    """
    outputs = OutputStore(spark, output_dir)
    if titles_dir:
        titles = ingest_title_files(spark, data_dir, outputs, titles_dir)
    else:
        titles = read_table(spark, data_dir, "titles")
    if catalog_csv:
        catalog = read_catalog_csv(spark, catalog_csv, catalog_schema)
    else:
        catalog = read_table(spark, data_dir, "film_catalog")

    def fetch_answers() -> DataFrame:
        if client:
            return enrich_with_model(titles, client, outputs, pacing)
        return store_new_answers(read_table(spark, data_dir, "completions"), outputs)

    catalog_entries, answers = run_concurrently(
        spark, [lambda: stored(get_latest_entry_per_title(catalog)), fetch_answers]
    )
    inputs_df = approaches.build_model_inputs(
        titles,
        catalog_entries,
        answers,
        ["row_id" if client else "tconst"],
        genres=genres,
    )
    blend = _train_blend(
        outputs, titles, inputs_df.filter(is_labelled()), learner, genres
    )
    scored = blend.score(inputs_df.filter(~is_train()))
    return _write_submission(
        outputs, titles, scored.select("row_id", "p_text", "p_tree", "score"), "score"
    )


def train_blend(
    spark: SparkSession,
    data_dir: str,
    outputs: OutputStore,
    learner: Estimator | None = None,
) -> Classifier:
    """Fit the main job's five models on the tables in ``data_dir``, and save them as ``blend_classifier``."""
    titles = read_table(spark, data_dir, "titles")
    labelled_df = read_model_inputs(spark, data_dir, is_labelled())
    return _train_blend(outputs, titles, labelled_df, learner, GenreConfig())


def score_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str,
    approach: str = "blend",
) -> DataFrame:
    """Score the hidden titles with a classifier previously saved in ``model_dir``. Requires no training rows.

    ``approach`` is ``blend``, ``stacked``, ``baseline`` or ``text``. Fails if the classifier is missing or
    partially written. Writes the keyed ``predictions`` and the ``labels`` files, as the main job does.
    """
    scored = _score_hidden_rows(
        load_classifier(OutputStore(spark, model_dir), approach), spark, data_dir
    )
    return _write_submission(
        OutputStore(spark, output_dir),
        read_table(spark, data_dir, "titles"),
        scored,
        "score",
    )


def score_with_saved_blend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learner: Estimator | None = None,
) -> DataFrame:
    """Train and save the blend, then score the hidden titles both before (``score_before``) and after reloading it.

    Writes ``blend_classifier``, which ``score_titles`` can apply to new titles, the keyed
    ``predictions`` and the ``labels`` files.
    """
    outputs = OutputStore(spark, output_dir)
    trained_model = train_blend(spark, data_dir, outputs, learner)
    reloaded_model = load_classifier(outputs, "blend")
    original_scores = trained_model.score(
        read_classifier_inputs(reloaded_model, spark, data_dir, ~is_train())
    )
    scored = reloaded_model.score(
        original_scores.drop("p_text", "p_tree").withColumnRenamed(
            "score", "score_before"
        )
    )
    scored = scored.select("row_id", "p_text", "p_tree", "score", "score_before")
    return _write_submission(
        outputs, read_table(spark, data_dir, "titles"), scored, "score"
    )


def stacked_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learner: Estimator | None = None,
) -> DataFrame:
    """Stack boosted trees on the text model's probability and the genres most correlated with the label.

    Training rows get out-of-fold text scores to prevent target leakage into the trees.
    The whole pipeline is evaluated on an 80/20 split of the labelled rows, with its own text models and
    genre selection, for the ``holdout_report``, and is also fitted on all labelled rows. Writes that final
    ``stacked_classifier``, its ``model_inputs`` and ``training_report``, the keyed ``predictions`` and
    the ``labels`` files.
    """
    outputs, learner = OutputStore(spark, output_dir), learner or boosted_trees()
    titles = read_table(spark, data_dir, "titles")
    setup_tasks = [
        partial(_read_examples_with_folds, spark, data_dir),
        partial(fit_scaling, titles),
        partial(in_last_fifth, titles),
    ]
    examples, scaler, is_holdout = run_concurrently(spark, setup_tasks)
    text_model, trial_text_model = approaches.fit_fold_models(
        examples, F.lit(True), ~is_holdout
    )
    oof_df = _with_text_scores(
        examples, p_text=text_model, trial_p_text=trial_text_model
    )

    def evaluate_on_holdout() -> None:
        train_df = oof_df.filter(~is_holdout).withColumn(
            "p_text", F.col("trial_p_text")
        )
        holdout_scores = approaches.fit_stack(
            scaler, trial_text_model, train_df, learner
        ).score(examples.filter(is_holdout))
        outputs.write_report(
            "holdout_report",
            compute_holdout_metrics(holdout_scores, predict_label(F.col("score"))),
        )

    stacked_model, _ = run_concurrently(
        spark,
        [
            partial(approaches.fit_stack, scaler, text_model, oof_df, learner),
            evaluate_on_holdout,
        ],
    )
    outputs.write_report("model_inputs", get_tree_feature_names(stacked_model.trees))
    scored = _score_hidden_rows(stacked_model, spark, data_dir).select(
        "row_id", "p_text", F.col("score").alias("p")
    )
    write_tasks = [
        partial(_write_submission, outputs, titles, scored, "p"),
        partial(_save_and_report, outputs, stacked_model, oof_df),
    ]
    return run_concurrently(spark, write_tasks)[0].drop("tconst")


def stacked_input_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each feature of the stacked model with the label and with the text score, over the labelled rows.

    Stacking can benefit from features that correlate with the label but not with the text score.
    """
    examples = _read_examples_with_folds(spark, data_dir)
    oof_df = _with_text_scores(
        examples, p_text=approaches.fit_fold_models(examples, F.lit(True))[0]
    )
    preprocessor = approaches.build_stacking_preprocessor(
        fit_scaling(read_table(spark, data_dir, "titles")), oof_df
    )
    variables = {
        name: F.col(name) for name in (*get_tree_feature_names(preprocessor), "label")
    }
    correlations = pairwise_correlations(
        preprocessor.transform(oof_df), variables
    ).filter("name_a <> 'label'")
    pivoted_df = (
        correlations.groupBy("name_a")
        .pivot("name_b", ["label", "p_text"])
        .max("correlation")
    )
    return pivoted_df.toDF("input_name", "with_label", "with_text_score")


def choose_best_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learner: Estimator | None = None,
) -> DataFrame:
    """Fit all four approaches on 80% of the labelled rows, and label the hidden titles with the most accurate.

    Each is saved as ``<approach>_classifier``, and only the reloaded models are compared, on the 20%
    holdout. Ties are broken alphabetically. Writes a ``holdout_report`` entry per approach, all ``scores``,
    and the best approach's ``predictions`` and ``labels`` files.
    """
    outputs, learner = OutputStore(spark, output_dir), learner or boosted_trees()
    titles = read_table(spark, data_dir, "titles")
    examples, is_holdout = run_concurrently(
        spark,
        [
            partial(_read_examples_with_folds, spark, data_dir),
            partial(in_last_fifth, titles),
        ],
    )
    examples = examples.filter(~is_holdout)

    def fit_text() -> Classifier:
        heads = fit_heads(
            read_text_examples(spark, data_dir, FIXED_WINDOW_HASHING).filter(
                ~is_holdout
            ),
            FIXED_WINDOW_HASHING,
        )
        return approaches.build_text_classifier(TextModel(FIXED_WINDOW_HASHING, heads))

    def fit_baseline() -> Classifier:
        labelled_df = to_training_examples(
            read_baseline_rows(spark, data_dir).filter(is_labelled()), titles
        )
        return approaches.fit_baseline(labelled_df.filter(~is_holdout), learner)

    def fit_stacked() -> Classifier:
        [text_model] = approaches.fit_fold_models(examples, F.lit(True))
        return approaches.fit_stack(
            fit_scaling(titles),
            text_model,
            _with_text_scores(examples, p_text=text_model),
            learner,
        )

    def fit_save_and_score(approach: str, fit_fn) -> DataFrame:
        save_classifier(fit_fn(), outputs)
        reloaded_model = load_classifier(outputs, approach)
        scored = reloaded_model.score(
            read_classifier_inputs(
                reloaded_model,
                spark,
                data_dir,
                ~is_train() | is_labelled() & is_holdout,
            )
        )
        return scored.select(
            "row_id", is_train().alias("is_holdout"), "label", F.col("score").alias("p")
        )

    fit_blend = partial(approaches.fit_blend, titles, examples, learner)
    fit_fns = {
        "baseline": fit_baseline,
        "blend": fit_blend,
        "stacked": fit_stacked,
        "text": fit_text,
    }
    scored_dfs = dict(
        zip(
            fit_fns,
            run_concurrently(
                spark, (partial(fit_save_and_score, *item) for item in fit_fns.items())
            ),
        )
    )
    predicted_df = union_with_source(scored_dfs, "approach").withColumn(
        "prediction", predict_label(F.col("p"))
    )
    scores = outputs.write_table("scores", predicted_df)
    scores_by_approach = {
        approach: scores.filter(F.col("approach") == approach) for approach in fit_fns
    }
    report = {
        approach: compute_holdout_metrics(
            scores_by_approach[approach].filter("is_holdout"), F.col("prediction")
        )
        for approach in fit_fns
    }
    outputs.write_report("holdout_report", report)

    best_approach = max(
        sorted(fit_fns), key=lambda approach: report[approach]["accuracy"]
    )
    _write_submission(
        outputs, titles, scores_by_approach[best_approach].select("row_id", "p"), "p"
    )
    accuracies = {
        approach: metrics["accuracy"]
        for approach, metrics in report.items()
        if metrics["n_cases"]
    }
    accuracy = F.try_element_at(map_literal(accuracies, "string", "double"), "approach")
    return scores.withColumns(
        {"accuracy": accuracy, "is_best": F.col("approach") == best_approach}
    )


def _train_blend(
    outputs: OutputStore,
    titles: DataFrame,
    labelled_df: DataFrame,
    learner: Estimator | None,
    genres: GenreConfig,
) -> Classifier:
    examples = to_training_examples(labelled_df, titles)
    blend = approaches.fit_blend(titles, examples, learner or boosted_trees(), genres)
    _save_and_report(outputs, blend, examples)
    return blend


def _save_and_report(
    outputs: OutputStore, classifier: Classifier, examples: DataFrame
) -> None:
    save_classifier(classifier, outputs)
    outputs.write_report(
        "training_report", summarize_training(classifier.trees.stages[-1], examples)
    )


def _read_examples_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_df = read_model_inputs(spark, data_dir, is_labelled())
    return to_training_examples(
        labelled_df, read_table(spark, data_dir, "titles")
    ).withColumn("fold_no", fold_no())


def _with_text_scores(examples: DataFrame, **models: TextModel) -> DataFrame:
    """Replace the ``tokens`` column with each model's out-of-fold score, and checkpoint the result."""
    score_columns = {
        name: approaches.out_of_fold_score(model, examples.sparkSession)
        for name, model in models.items()
    }
    return checkpoint(examples.withColumns(score_columns).drop("tokens"))


def _score_hidden_rows(
    classifier: Classifier, spark: SparkSession, data_dir: str
) -> DataFrame:
    scored = classifier.score(
        read_classifier_inputs(classifier, spark, data_dir, ~is_train())
    )
    return scored.select(
        "row_id",
        *(name for name in ("p_text", "p_tree", "score") if name in scored.columns),
    )


def _write_submission(
    outputs: OutputStore, titles: DataFrame, scored: DataFrame, score: str
) -> DataFrame:
    """Convert scores to predictions, validate that each hidden row has exactly one, and write the label files."""
    hidden_df = (
        with_line_numbers(titles)
        .filter(~is_train())
        .select("row_id", *POSITION_KEYS, "tconst")
    )
    predicted_df = hidden_df.join(scored, "row_id", "left").withColumn(
        "prediction", format_label(predict_label(F.col(score)))
    )

    def validate_prediction_counts(written_df: DataFrame) -> None:
        n_hidden = titles.filter(~is_train()).count()
        actual_counts = tuple(
            written_df.agg(F.count("*"), F.count("prediction")).first()
        )
        require_equal(
            "Hidden rows and their predictions", (n_hidden, n_hidden), actual_counts
        )

    predictions = outputs.write_table(
        "predictions", predicted_df, check=validate_prediction_counts
    )
    write_label_files(outputs, titles, predictions)
    return predictions
