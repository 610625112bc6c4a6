"""Multi-hot encoding of tag arrays, using a vocabulary that is fixed at fit time."""

from collections.abc import Iterable, Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.basics import array_literal, map_literal
from reelwright.functions.tags import (
    normalize_tags,
    indicator_names,
    split_tags,
    exclude_tags,
)
from reelwright.operators.joins import join_lookup
from reelwright.operators.positions import number_rows_globally
from reelwright.operators.stages import Stage, StageWriter
from reelwright.storage import checkpoint

# Vocabularies up to this size are inlined in the query plan. Larger ones are joined as lookup tables.
MAX_INLINE_TAGS = 1000


def aggregate_by_tag(
    df: DataFrame, tags: str, stop_tags: Iterable[str], **aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per tag, excluding ``stop_tags``. Each input row counts once per tag."""
    exploded_df = df.withColumn("tag", F.explode(exclude_tags(F.col(tags), stop_tags)))
    return exploded_df.groupBy("tag").agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def build_tag_indicators(
    tags: Column, selected_tags: Sequence[str], prefix: str
) -> dict[str, Column]:
    """Return a 0/1 indicator column for each selected tag, keyed by column name."""
    names = indicator_names(selected_tags, prefix)
    return {
        name: F.array_contains(tags, tag).cast("int")
        for name, tag in zip(names, selected_tags)
    }


class TagNormalizer(Stage, Transformer, HasInputCol, HasOutputCol):
    """Normalises free text with ordered literal replacements and splits it into tags."""

    rules = Param(
        Params._dummy(),
        "rules",
        "pairs of a text and its replacement",
        TypeConverters.toList,
    )
    ifNull = Param(
        Params._dummy(),
        "ifNull",
        "the text that stands for null",
        TypeConverters.toString,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        normalized = normalize_tags(
            F.col(self.getInputCol()),
            self.getOrDefault("rules"),
            self.getOrDefault("ifNull"),
        )
        return dataset.withColumn(self.getOutputCol(), split_tags(normalized))


class TagIndicatorEncoder(Stage, Transformer, HasInputCol):
    """Adds a 0/1 indicator column for each tag in a fixed list, even if the tag is absent from the data."""

    tags = Param(
        Params._dummy(),
        "tags",
        "the tags that get a column",
        TypeConverters.toListString,
    )
    prefix = Param(
        Params._dummy(),
        "prefix",
        "first word of the column names",
        TypeConverters.toString,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tags = F.col(self.getInputCol())
        return dataset.withColumns(
            build_tag_indicators(
                tags, self.getOrDefault("tags"), self.getOrDefault("prefix")
            )
        )


class _VocabularyParams(Stage, HasInputCol):
    keyCol = Param(
        Params._dummy(),
        "keyCol",
        "a column that identifies a row",
        TypeConverters.toString,
    )
    stopTags = Param(
        Params._dummy(), "stopTags", "tags to leave out", TypeConverters.toListString
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(inputCol="tags", keyCol="row_id", stopTags=[])


class TagVocabulary(_VocabularyParams, Estimator):
    """Fits a vocabulary of distinct tags, indexed in code-point order, with no minimum frequency."""

    def _fit(self, dataset: DataFrame) -> "TagVocabularyModel":
        tag_counts = aggregate_by_tag(
            dataset,
            self.getInputCol(),
            self.getOrDefault("stopTags"),
            n_rows=F.count("*"),
        )
        indexed_df, vocab_size = number_rows_globally(tag_counts, ["tag"], "tag_index")
        vocab_df = indexed_df.select("tag", F.col("tag_index").cast("int"), "n_rows")
        return self._copyValues(TagVocabularyModel(size=vocab_size)).with_table(
            vocab_df
        )


class TagVocabularyModel(_VocabularyParams, Model):
    """Adds ``known_tags``, the row's distinct in-vocabulary tags, and their ``hot_indices``, both sorted ascending.

    ``table`` holds the vocabulary: ``tag``, ``tag_index`` and ``n_rows``. ``inline_tags`` lists the
    tags in index order, or is None if the vocabulary is too large to collect.
    """

    size = Param(Params._dummy(), "size", "number of tags", TypeConverters.toInt)
    table: DataFrame
    inline_tags: list[str] | None

    def with_table(self, vocab_df: DataFrame) -> "TagVocabularyModel":
        """Set the model's vocabulary table after fitting or loading."""
        self.table, self.inline_tags = vocab_df, None
        if self.getOrDefault("size") <= MAX_INLINE_TAGS:
            # Spark map lookups are linear scans, so put the most frequent tags first.
            self._indices = {
                row.tag: row.tag_index
                for row in sorted(vocab_df.collect(), key=lambda row: -row.n_rows)
            }
            self.inline_tags = sorted(self._indices)
        return self

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (
            self._encode_by_join(dataset)
            if self.inline_tags is None
            else self._encode_inline(dataset)
        )

    def _encode_inline(self, dataset: DataFrame) -> DataFrame:
        tag_to_index = map_literal(self._indices, "string", "int")
        indices = F.array_compact(
            F.transform(
                self.getInputCol(), lambda tag: F.try_element_at(tag_to_index, tag)
            )
        )
        known_tags = F.transform(
            "hot_indices", lambda index: F.get(array_literal(self.inline_tags), index)
        )
        encoded_df = dataset.withColumn(
            "hot_indices", F.sort_array(F.array_distinct(indices))
        )
        return encoded_df.withColumn("known_tags", known_tags)

    def _encode_by_join(self, dataset: DataFrame) -> DataFrame:
        """Encode each distinct tag array once, then join the encodings back to the input rows."""
        tags_col = self.getInputCol()
        input_df = checkpoint(dataset)
        exploded_df = checkpoint(input_df.select(tags_col).distinct()).withColumn(
            "tag", F.explode(F.array_distinct(tags_col))
        )
        matched_df = join_lookup(
            exploded_df, self.table, ["tag"], spread_by=tags_col, how="inner"
        )
        encodings = matched_df.groupBy(tags_col).agg(
            F.sort_array(F.collect_list("tag_index")).alias("hot_indices"),
            F.sort_array(F.collect_list("tag")).alias("known_tags"),
        )
        encoded_df = join_lookup(
            input_df, encodings, [tags_col], spread_by=self.getOrDefault("keyCol")
        )
        return encoded_df.withColumns(
            {
                name: F.coalesce(name, F.array())
                for name in ("hot_indices", "known_tags")
            }
        )

    def write(self) -> StageWriter:
        return _VocabularyWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _VocabularyReader(cls)


class _VocabularyWriter(StageWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.stage.table.write.parquet(f"{path}/data")


class _VocabularyReader(DefaultParamsReader):
    def load(self, path: str) -> TagVocabularyModel:
        vocab_df = self.sparkSession.read.schema(
            "tag string, tag_index int, n_rows bigint"
        ).parquet(f"{path}/data")
        return super().load(path).with_table(vocab_df)
