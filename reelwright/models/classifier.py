"""A classifier saved in a single directory: a text model, a tree model with its preprocessing, or both."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.scores import weighted_sum
from reelwright.models.tabular import with_probability
from reelwright.models.text import TextModel, mean_of_heads
from reelwright.storage import StoragePath


@dataclass(frozen=True)
class Classifier:
    """Scores rows as a weighted sum of ``p_text`` and ``p_tree``. The tree model may use ``p_text`` as a feature.

    ``settings`` are JSON-serialisable values, saved with the model, that describe the required preprocessing.
    """

    weights: Mapping[str, float]
    text: TextModel | None = None
    trees: PipelineModel | None = None
    settings: Mapping[str, Any] = field(default_factory=dict)

    def score(self, df: DataFrame) -> DataFrame:
        """Add each model's positive-class probability and the combined ``score``. A text model requires ``tokens``."""
        if self.text:
            df = df.withColumn(
                "p_text",
                mean_of_heads(self.text.heads.score(df.sparkSession, F.col("tokens"))),
            )
        if self.trees:
            df = with_probability(df, self.trees, "p_tree")
        return df.withColumn(
            "score",
            weighted_sum(list(map(F.col, self.weights)), list(self.weights.values())),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier. The metadata is written last so that an incomplete save can't be loaded."""
        folder = StoragePath(spark, path)
        if self.text:
            self.text.save(spark, (folder / "text_model").path)
        if self.trees:
            self.trees.save((folder / "tree_model").path)
        components = {"has_text": bool(self.text), "has_trees": bool(self.trees)}
        (folder / "classifier.json").write_json(
            {**components, "weights": self.weights, "settings": self.settings}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        folder = StoragePath(spark, path)
        if not (folder / "classifier.json").exists():
            raise FileNotFoundError(f"{path} holds no completely saved classifier")
        metadata = (folder / "classifier.json").read_json()
        text_model = (
            TextModel.load(spark, (folder / "text_model").path)
            if metadata["has_text"]
            else None
        )
        tree_model = (
            PipelineModel.load((folder / "tree_model").path)
            if metadata["has_trees"]
            else None
        )
        return cls(metadata["weights"], text_model, tree_model, metadata["settings"])
