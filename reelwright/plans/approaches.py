"""Four approaches to classifying titles, each a ``Classifier`` that can be saved and applied to raw titles.

``text`` uses only the plot, and ``baseline`` five numeric features. ``stacked`` feeds the text score to
boosted trees, and ``blend`` averages four text models with an independently trained tree model.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright import presets
from reelwright.concurrency import run_concurrently
from reelwright.models.classifier import Classifier
from reelwright.models.tabular import fit_classifier
from reelwright.models.text import (
    LogisticHeads,
    TextModel,
    HashingTokenizer,
    bootstrap_weights,
    fit_heads,
)
from reelwright.operators.assembling import InputVector
from reelwright.operators.joins import join_lookup
from reelwright.operators.scaling import FillAndScaleModel
from reelwright.outputs import OutputStore
from reelwright.plans.answers import read_answers
from reelwright.plans.catalog import GenreConfig, prepare_catalog, tag_titles
from reelwright.plans.features import (
    TREE_COLUMNS,
    fit_scaling,
    rank_genres,
    read_baseline_rows,
    tree_preparation,
    with_static_features,
)
from reelwright.plans.text_models import (
    N_FOLDS,
    N_REPLICAS,
    FULL_PLOT_HASHING,
    fold_train_conditions,
)
from reelwright.sources.tables import read_table

_TITLE_COLUMNS = ("row_id", "file_name", "split_name", "tconst", "label")


def build_model_inputs(
    titles: DataFrame,
    entries: DataFrame,
    answers: DataFrame,
    on: Sequence[str] = ("tconst",),
    hashing: HashingTokenizer = FULL_PLOT_HASHING,
    genres: GenreConfig = GenreConfig(),
) -> DataFrame:
    """Build text and tree model inputs from raw titles, catalog ``entries`` and ``answers`` (one row per join key)."""
    answer_features = answers.select(
        *on, "awards", hashing.tokens(F.col("plot")).alias("tokens")
    )
    joined = join_lookup(
        tag_titles(titles, entries, genres), answer_features, on, keys_like=titles
    )
    return with_static_features(joined).select(*_TITLE_COLUMNS, "tokens", *TREE_COLUMNS)


def read_model_inputs(
    spark: SparkSession, data_dir: str, condition: Column, **options
) -> DataFrame:
    """Apply ``build_model_inputs`` to the titles in ``data_dir`` that match ``condition``."""
    titles = read_table(spark, data_dir, "titles").filter(condition)
    answers = read_answers(spark, data_dir, "plot", "awards")
    return build_model_inputs(
        titles, prepare_catalog(spark, data_dir), answers, **options
    )


def get_input_options(classifier: Classifier) -> dict:
    """Return the ``build_model_inputs`` options used to train a classifier, which must have a text model."""
    return {
        "hashing": classifier.text.hashing,
        "genres": GenreConfig(**classifier.settings.get("genres", {})),
    }


def read_classifier_inputs(
    classifier: Classifier, spark: SparkSession, data_dir: str, condition: Column
) -> DataFrame:
    """Read the titles that match ``condition`` and preprocess them for the classifier, without fitting."""
    if classifier.settings["approach"] == "baseline":
        return (
            read_baseline_rows(spark, data_dir)
            .filter(condition)
            .select(*_TITLE_COLUMNS, *presets.BASELINE_FILL_VALUES)
        )
    return read_model_inputs(
        spark, data_dir, condition, **get_input_options(classifier)
    )


def save_classifier(classifier: Classifier, outputs: OutputStore) -> None:
    """Publish a classifier as ``<approach>_classifier``. The artifact contains no table rows."""
    outputs.publish(
        f"{classifier.settings['approach']}_classifier",
        partial(classifier.save, outputs.spark),
    )


def load_classifier(outputs: OutputStore, approach: str) -> Classifier:
    """Load the saved classifier for an approach. Raises if there is none rather than training one."""
    return Classifier.load(outputs.spark, outputs.current(f"{approach}_classifier"))


def build_text_classifier(model: TextModel) -> Classifier:
    return Classifier({"p_text": 1.0}, text=model, settings={"approach": "text"})


def fit_baseline(examples: DataFrame, learner: Estimator) -> Classifier:
    preprocessor = PipelineModel(
        [InputVector(inputCols=list(presets.BASELINE_FILL_VALUES))]
    )
    trees = _fit_tree_pipeline(preprocessor, examples, learner)
    return Classifier({"p_tree": 1.0}, trees=trees, settings={"approach": "baseline"})


def fit_blend(
    titles: DataFrame,
    examples: DataFrame,
    learner: Estimator,
    genres: GenreConfig = GenreConfig(),
) -> Classifier:
    def fit_text() -> TextModel:
        return TextModel(
            FULL_PLOT_HASHING,
            fit_heads(
                examples, FULL_PLOT_HASHING, bootstrap_weights("row_id", N_REPLICAS)
            ),
        )

    def fit_trees() -> PipelineModel:
        return _fit_tree_pipeline(
            tree_preparation(fit_scaling(titles), genres.named), examples, learner
        )

    text, trees = run_concurrently(titles.sparkSession, [fit_text, fit_trees])
    return Classifier(
        {"p_text": 0.5, "p_tree": 0.5},
        text,
        trees,
        {"approach": "blend", "genres": vars(genres)},
    )


def fit_fold_models(examples: DataFrame, *subset_conditions: Column) -> list[TextModel]:
    """Fit one text model per subset, with one head per ``fold_no``. All models share the same passes over the data."""
    train_conditions = [
        in_subset & in_train
        for in_subset in subset_conditions
        for in_train in fold_train_conditions()
    ]
    heads = fit_heads(examples, FULL_PLOT_HASHING, train_conditions)
    offsets = range(0, N_FOLDS * len(subset_conditions), N_FOLDS)
    return [
        TextModel(
            FULL_PLOT_HASHING, LogisticHeads(heads.weights[:, start : start + N_FOLDS])
        )
        for start in offsets
    ]


def out_of_fold_score(model: TextModel, spark: SparkSession) -> Column:
    """Score each example with the head that held out its fold during training."""
    return F.get(model.heads.score(spark, F.col("tokens")), "fold_no")


def build_stacking_preprocessor(
    scaling: FillAndScaleModel, examples: DataFrame
) -> PipelineModel:
    """Build the tree feature pipeline with ``p_text`` and the genres most correlated with the label."""
    return tree_preparation(
        scaling, [row.tag for row in rank_genres(examples).collect()], ["p_text"]
    )


def fit_stack(
    scaling: FillAndScaleModel, text: TextModel, examples: DataFrame, learner: Estimator
) -> Classifier:
    """Fit the stacked classifier. The examples' ``p_text`` must be out-of-fold to avoid target leakage."""
    trees = _fit_tree_pipeline(
        build_stacking_preprocessor(scaling, examples), examples, learner
    )
    return Classifier({"p_tree": 1.0}, text, trees, {"approach": "stacked"})


def _fit_tree_pipeline(
    preprocessor: PipelineModel, examples: DataFrame, learner: Estimator
) -> PipelineModel:
    return PipelineModel(
        [
            *preprocessor.stages,
            fit_classifier(learner, preprocessor.transform(examples)),
        ]
    )
