"""MLlib classifiers for DataFrames with a ``features`` vector and a boolean ``label``."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.concurrency import run_concurrently
from reelwright.functions.basics import explode_structs, record
from reelwright.functions.hashing import seeded_uniform
from reelwright.functions.scores import predict_label, margin_probability
from reelwright.models.passes import partition_for_solver
from reelwright.operators import metrics
from reelwright.operators.positions import first_rows

logger = logging.getLogger(__name__)

_SEED = 42

# Safety limit in case an estimator fails to converge. Each should meet its own stopping criterion much earlier.
MAX_ITERATIONS = 1000

# Fraction of examples held out for early stopping in boosting. The seed differs from those of all data splits.
VALIDATION_SHARE = 0.15
_VALIDATION_SEED = 7

# Declaring both classes saves MLlib a pass, and keeps its output the same shape if one is absent.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def boosted_trees(**params) -> GBTClassifier:
    """Create a gradient-boosted trees classifier, with MLlib ``params`` overriding the defaults.

    Training stops early once a new tree no longer reduces the loss on a validation split of the training data.
    """
    gbt = GBTClassifier(
        maxIter=MAX_ITERATIONS,
        maxDepth=3,
        stepSize=0.3,
        minInstancesPerNode=20,
        seed=_SEED,
    )
    return gbt.setParams(
        validationIndicatorCol="is_validation", validationTol=1e-4
    ).setParams(**params)


def random_forest(**params) -> RandomForestClassifier:
    """Create a seeded random forest, with MLlib ``params`` as overrides. All trees are trained in the same passes."""
    return RandomForestClassifier(
        numTrees=50, maxDepth=6, minInstancesPerNode=5, seed=_SEED
    ).setParams(**params)


def default_estimators() -> dict[str, Estimator]:
    """Return the estimators compared on a leaderboard, keyed by name."""
    return {
        "logistic": LogisticRegression(regParam=0.01, maxIter=MAX_ITERATIONS),
        "linear_svm": LinearSVC(regParam=0.01, maxIter=MAX_ITERATIONS, tol=1e-5),
        "naive_bayes": NaiveBayes(modelType="gaussian"),
        "decision_tree": DecisionTreeClassifier(
            maxDepth=5, minInstancesPerNode=20, seed=_SEED
        ),
        "random_forest": random_forest(),
        "boosted_trees": boosted_trees(),
    }


def fit_classifier(
    learner: Estimator, examples: DataFrame, key: str = "row_id"
) -> Model:
    """Fit ``learner`` on ``examples``. If there are no examples, the model always predicts 0.5.

    For estimators that use a validation set, rows are split by a hash of ``key``. If either split
    is missing a class, only one tree is trained. For iterative estimators, the examples are first
    reduced to a few large partitions.
    """
    uses_validation = learner.hasParam("validationIndicatorCol") and learner.isSet(
        "validationIndicatorCol"
    )
    is_validation = (
        seeded_uniform(key, _VALIDATION_SEED) < VALIDATION_SHARE
        if uses_validation
        else F.lit(False)
    )
    split_counts = (
        examples.groupBy("label", is_validation.alias("is_validation"))
        .count()
        .collect()
    )
    if not split_counts:
        logger.warning("%s has no examples to learn from", type(learner).__name__)
        n_features = examples.schema["features"].metadata["ml_attr"]["num_attrs"]
        dummy_rows = [
            (Vectors.dense([value] * n_features), label)
            for value in (0, 1)
            for label in (False, True)
        ]
        examples = examples.sparkSession.createDataFrame(
            dummy_rows, ["features", "label"]
        )
    elif learner.hasParam("maxIter"):
        projected_df = examples.select(
            *(name for name in examples.columns if name in (key, "features", "label"))
        )
        examples = partition_for_solver(
            projected_df, key, sum(row["count"] for row in split_counts)
        )
    columns = [
        "features",
        F.col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
    ]
    if uses_validation and len(split_counts) == 4:
        columns.append(is_validation.alias(learner.getValidationIndicatorCol()))
    elif uses_validation:
        learner = learner.copy({learner.validationIndicatorCol: "", learner.maxIter: 1})
    return learner.copy().fit(examples.select(*columns))


def summarize_training(model: Model, examples: DataFrame) -> dict:
    """Return training stats for a job report. ``is_untrained`` means no examples, so predictions are meaningless."""
    n_examples = examples.count()
    return {
        "n_examples": n_examples,
        "is_untrained": not n_examples,
        "n_trees": getattr(model, "getNumTrees", None),
    }


def with_probability(df: DataFrame, model: Model, output_col: str = "p") -> DataFrame:
    """Add the positive-class probability, using the sigmoid of the margin if the model outputs no probabilities."""
    scored_df = model.transform(df)
    if "probability" in scored_df.columns:
        p = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
    else:
        p = margin_probability(vector_to_array("rawPrediction")[1])
    return scored_df.select(*df.columns, p.alias(output_col))


def build_leaderboard(
    train_df: DataFrame, holdout_df: DataFrame, estimators: Mapping[str, Estimator]
) -> DataFrame:
    """Fit the estimators concurrently, score the holdout set in one pass, and rank them by balanced accuracy."""
    spark = train_df.sparkSession
    models = run_concurrently(
        spark,
        (partial(fit_classifier, learner, train_df) for learner in estimators.values()),
    )
    for family, model in zip(estimators, models):
        holdout_df = with_probability(holdout_df, model, family)
    scored_df = holdout_df.select(
        "label",
        explode_structs(record(family=name, p=F.col(name)) for name in estimators),
    )

    actual = F.col("label").cast("int")
    predicted = predict_label(F.col("p")).cast("int")
    indicators = {
        name: (actual == a) & (predicted == p)
        for (a, p), name in metrics.CONFUSION_CELLS.items()
    }
    counts = {name: F.round(F.col(name) * F.col("n_cases")) for name in indicators}
    scores = metrics.class_scores()
    metrics_df = metrics.score_metrics(
        scored_df, ["family"], "p", **indicators
    ).withColumns(counts)
    metrics_df = metrics_df.select(
        "family",
        F.col("n_cases").alias("n_holdout"),
        metrics.accuracy().alias("accuracy"),
        scores["macro"]["recall_score"].alias("balanced_accuracy"),
        scores["weighted"]["f1_score"].alias("f1"),
        "roc_auc",
    )
    families_df = spark.range(1, numPartitions=1).select(
        explode_structs(record(family=name) for name in estimators)
    )
    leaderboard_df = families_df.join(metrics_df, "family", "left").fillna(0)
    return first_rows(
        leaderboard_df,
        [F.desc("balanced_accuracy"), "family"],
        len(estimators),
        "rank_no",
    )
