"""Feature engineering. Estimators are fitted on training rows only, and applied identically to every split."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright import presets
from reelwright.functions.numbers import in_range_flag, truncated_int, whole_number
from reelwright.functions.tags import indicator_names, split_tags, exclude_tags
from reelwright.operators.assembling import InputVector
from reelwright.operators.correlation import flag_correlation, pairwise_correlations
from reelwright.operators.joins import join_lookup
from reelwright.operators.positions import first_rows
from reelwright.operators.scaling import (
    FillAndScale,
    FillAndScaleModel,
    fill_and_scale_per_group,
)
from reelwright.operators.vocabulary import (
    TagIndicatorEncoder,
    TagNormalizer,
    TagVocabulary,
    TagVocabularyModel,
    aggregate_by_tag,
)
from reelwright.outputs import OutputStore
from reelwright.plans.answers import read_answers
from reelwright.plans.catalog import (
    GenreConfig,
    canonical_genre,
    join_titles_to_catalog,
    prepare_catalog,
    read_tagged_titles,
    tag_titles,
)
from reelwright.plans.lookups import has_win, get_latest_responses
from reelwright.plans.titles import is_labelled, is_train, with_numeric_columns
from reelwright.sources.tables import read_table
from reelwright.storage import checkpoint

YEAR_COLUMNS = tuple(f"year_{low}_{high}" for low, high in presets.YEAR_RANGES)
FEATURE_COLUMNS = (
    "row_id",
    "split_name",
    "tconst",
    "title_key",
    "start_year",
    "runtime_minutes",
    "votes_scaled",
    "label",
    "year_flags",
    "tags",
)

# Input columns of the tree preprocessor.
TREE_COLUMNS = ("runtime_minutes", "num_votes", "awards", "tags", *YEAR_COLUMNS)

_IMPUTE_STRATEGIES = {"runtime_minutes": "mean", "num_votes": "min"}
_SCALED_COLUMNS = {"num_votes": "votes_scaled"}


def year_indicators() -> dict[str, Column]:
    year = F.col("start_year")
    return {
        name: in_range_flag(year, *bounds)
        for name, bounds in zip(YEAR_COLUMNS, presets.YEAR_RANGES)
    }


def fit_preprocessor(
    matched_df: DataFrame, genres: GenreConfig = GenreConfig()
) -> PipelineModel:
    """Fit imputation, scaling and the tag vocabulary on the training rows. Requires a ``genre`` column.

    The stages also store the genre rules, stop tags and named tags, so a saved preprocessor needs no extra config.
    """
    stages = [
        TagNormalizer(
            inputCol="genre",
            outputCol="tags",
            rules=list(genres.rules),
            ifNull=presets.UNKNOWN_GENRE,
        ),
        TagIndicatorEncoder(inputCol="tags", tags=list(genres.named), prefix="genre"),
        FillAndScale(fills=_IMPUTE_STRATEGIES, scaled=_SCALED_COLUMNS),
        TagVocabulary(stopTags=list(genres.stop_tags)),
    ]
    return Pipeline(stages=stages).fit(matched_df.filter(is_train()))


def build_features(matched_df: DataFrame, preprocessor: PipelineModel) -> DataFrame:
    """Return ``FEATURE_COLUMNS`` followed by the 0/1 indicators. The schema doesn't depend on the data.

    Year ranges and named tags get one column each. The full vocabulary is encoded sparsely: of
    ``n_indicators`` indicators in saved vocabulary order, those at ``hot_indices`` are 1.
    """
    _, tag_encoder, _, vocabulary = preprocessor.stages
    transformed_df = preprocessor.transform(matched_df).withColumns(year_indicators())
    derived_columns = {
        "label": F.col("label").cast("int"),
        "year_flags": F.array(*YEAR_COLUMNS),
        "tags": F.col("known_tags"),
    }
    n_indicators = F.lit(vocabulary.getOrDefault("size")).alias("n_indicators")
    indicators = [
        *YEAR_COLUMNS,
        *indicator_names(tag_encoder.getOrDefault("tags"), "genre"),
        n_indicators,
        "hot_indices",
    ]
    return transformed_df.withColumns(derived_columns).select(
        *FEATURE_COLUMNS, *indicators
    )


def read_tree_rows(
    spark: SparkSession, data_dir: str, condition: Column | None = None
) -> DataFrame:
    """Read the tree preprocessor's input: tagged titles joined to awards, optionally filtered by ``condition``."""
    titles = read_table(spark, data_dir, "titles")
    if condition is not None:
        titles = titles.filter(condition)
    tagged_df = tag_titles(titles, prepare_catalog(spark, data_dir))
    return with_static_features(
        join_lookup(
            tagged_df,
            read_answers(spark, data_dir, "awards"),
            ["tconst"],
            keys_like=titles,
        )
    )


def with_static_features(df: DataFrame) -> DataFrame:
    """Add the tree features that need no fitting: year range indicators, and awards with nulls filled with 0."""
    return df.fillna({"awards": 0}).withColumns(year_indicators())


def fit_scaling(titles: DataFrame) -> FillAndScaleModel:
    """Fit imputation and vote scaling on the training rows of raw titles."""
    return FillAndScale(fills=_IMPUTE_STRATEGIES, scaled=_SCALED_COLUMNS).fit(
        with_numeric_columns(titles).filter(is_train())
    )


def fit_tree_preprocessor(titles: DataFrame) -> PipelineModel:
    """Fit the ``tree_preparation`` pipeline on raw titles, using the default genres."""
    return tree_preparation(fit_scaling(titles), presets.KEPT_GENRES)


def tree_preparation(
    scaler: FillAndScaleModel, genres: Sequence[str], extra_columns: Sequence[str] = ()
) -> PipelineModel:
    """Build the pipeline that computes the tree feature columns and assembles them into a ``features`` vector."""
    input_columns = [
        "runtime_minutes",
        "votes_scaled",
        "awards",
        *YEAR_COLUMNS,
        *indicator_names(genres, "genre"),
    ]
    assembler = InputVector(inputCols=[*input_columns, *extra_columns])
    return PipelineModel(
        [
            scaler,
            TagIndicatorEncoder(inputCol="tags", tags=list(genres), prefix="genre"),
            assembler,
        ]
    )


def get_tree_feature_names(pipeline: PipelineModel) -> list[str]:
    """Return the ordered feature names of a tree preprocessor, or of a pipeline that starts with one."""
    return next(
        stage for stage in pipeline.stages if isinstance(stage, InputVector)
    ).getInputCols()


def rank_genres(
    labelled_df: DataFrame, top_n: int = len(presets.KEPT_GENRES)
) -> DataFrame:
    """Return the ``top_n`` tags by absolute correlation with the label, given tagged, labelled titles."""
    # Append a null tag to every row so the same aggregation also computes the grand totals.
    with_null_tag_df = labelled_df.withColumn(
        "tags", F.array_append("tags", F.lit(None).cast("string"))
    )
    tag_counts = checkpoint(
        aggregate_by_tag(
            with_null_tag_df,
            "tags",
            presets.STOP_TAGS,
            n_rows=F.count("*"),
            n_true=F.count_if("label"),
        )
    )
    n_rows, n_true = (
        tag_counts.filter(F.isnull("tag")).agg(F.sum("n_rows"), F.sum("n_true")).first()
    )
    correlation = flag_correlation(
        F.lit(n_rows), F.col("n_rows"), F.lit(n_true), F.col("n_true")
    )
    tag_correlations = tag_counts.withColumn("correlation", correlation).dropna()
    ranked_df = first_rows(
        tag_correlations,
        [F.round(F.abs("correlation"), 9).desc(), "tag"],
        top_n,
        "rank_no",
    )
    return ranked_df.select("rank_no", "tag", "correlation", "n_rows")


def read_baseline_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read titles with the five baseline features in place of their raw fields."""
    responses = get_latest_responses(
        read_table(spark, data_dir, "lookup_calls"), ["awards", "boxoffice"]
    )
    box_office = whole_number(F.translate("boxoffice", "$,", ""), "bigint")
    lookup_df = responses.select(
        "tconst", has_win().alias("awards"), box_office.alias("boxoffice")
    )
    titles = read_table(spark, data_dir, "titles").withColumns(
        {
            "start_year": whole_number(F.col("start_year")),
            "runtime_minutes": whole_number(F.col("runtime_minutes")),
            "num_votes": truncated_int(F.col("num_votes")),
        }
    )
    return join_lookup(titles, lookup_df, ["tconst"]).fillna(
        presets.BASELINE_FILL_VALUES
    )


def year_range_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the release year as one 0/1 column per year range. A missing or out-of-range year gives all zeros."""
    titles = with_numeric_columns(read_table(spark, data_dir, "titles"))
    return titles.select("row_id", "start_year").withColumns(year_indicators())


def impute_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute runtimes with the training mean and votes with the training minimum, then standardise votes."""
    titles = read_table(spark, data_dir, "titles")
    return (
        fit_scaling(titles)
        .transform(with_numeric_columns(titles))
        .select("row_id", *_IMPUTE_STRATEGIES, *_SCALED_COLUMNS.values())
    )


def impute_and_scale_per_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise each split with its own statistics, for tables that are preprocessed independently."""
    titles = with_numeric_columns(read_table(spark, data_dir, "titles"))
    scaled_df = fill_and_scale_per_group(
        titles, ["split_name"], "row_id", _IMPUTE_STRATEGIES, _SCALED_COLUMNS
    )
    return scaled_df.select(
        "row_id", "split_name", *_IMPUTE_STRATEGIES, *_SCALED_COLUMNS.values()
    )


def tag_vocabulary(
    spark: SparkSession, data_dir: str, *, genres: GenreConfig = GenreConfig()
) -> DataFrame:
    """Return the training rows' genre tags, excluding stop tags, with their sorted index and frequency."""
    return _fit_vocabulary(read_tagged_titles(spark, data_dir, genres), genres).table


def genre_multi_hot(
    spark: SparkSession, data_dir: str, *, genres: GenreConfig = GenreConfig()
) -> DataFrame:
    """Encode each title's tags as indices into the training vocabulary, and count out-of-vocabulary tags."""
    tagged_df = checkpoint(
        read_tagged_titles(spark, data_dir, genres).select(
            "row_id", "split_name", "tags"
        )
    )
    vocabulary = _fit_vocabulary(tagged_df, genres)
    n_unseen = F.size(exclude_tags(F.col("tags"), genres.stop_tags)) - F.size(
        "hot_indices"
    )
    return vocabulary.transform(tagged_df).select(
        "row_id",
        F.lit(vocabulary.getOrDefault("size")).alias("n_indicators"),
        "hot_indices",
        n_unseen.alias("n_unseen"),
    )


def top_correlated_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven genres most correlated, positively or negatively, with being highly rated."""
    return rank_genres(read_tagged_titles(spark, data_dir).filter(is_labelled()))


def tag_drift(
    spark: SparkSession, data_dir: str, *, genres: GenreConfig = GenreConfig()
) -> DataFrame:
    """Compare each tag's frequency between training and hidden rows, and flag tags unseen in training."""
    agg_exprs = {"n_train": F.count_if(is_train()), "n_hidden": F.count_if(~is_train())}
    total_train, total_hidden = (
        read_table(spark, data_dir, "titles").agg(*agg_exprs.values()).first()
    )
    tag_counts = aggregate_by_tag(
        read_tagged_titles(spark, data_dir, genres),
        "tags",
        genres.stop_tags,
        **agg_exprs,
    )
    return tag_counts.withColumns(
        {
            "share_train": F.try_divide("n_train", F.lit(total_train)),
            "share_hidden": F.try_divide("n_hidden", F.lit(total_hidden)),
            "is_unseen": F.col("n_train") == 0,
        }
    )


def feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    genres: GenreConfig = GenreConfig(),
) -> DataFrame:
    """Run the full preprocessing pipeline: clean, match, impute, scale and encode every title.

    Writes ``features``, one directory per split with the same schema, and the fitted pipeline as ``preparation``.
    """
    outputs = OutputStore(spark, output_dir)
    matched_df = _read_matched_titles(spark, data_dir)
    preprocessor = fit_preprocessor(matched_df, genres)
    outputs.publish("preparation", preprocessor.save)
    return outputs.write_table(
        "features", build_features(matched_df, preprocessor), per="split_name"
    ).select(*FEATURE_COLUMNS)


def retag_with_custom_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    genres: GenreConfig = GenreConfig(
        presets.EXAMPLE_GENRE_RULES, presets.EXAMPLE_STOP_TAGS
    ),
) -> DataFrame:
    """Build the features with custom genre rules and stop tags, and compare that vocabulary with the default one.

    The config is saved in the ``preparation`` pipeline, which is reloaded to encode the ``features``.
    Returns each tag's index and training row count under both configs, and its hidden row count under the custom one.
    """
    outputs = OutputStore(spark, output_dir)
    matched_df = _read_matched_titles(spark, data_dir)
    preprocessor = PipelineModel.load(
        outputs.publish("preparation", fit_preprocessor(matched_df, genres).save)
    )
    features = outputs.write_table(
        "features", build_features(matched_df, preprocessor), per="split_name"
    )
    default_vocab = _fit_vocabulary(
        matched_df.withColumn("tags", split_tags(canonical_genre())), GenreConfig()
    ).table
    custom_vocab = preprocessor.stages[-1].table
    comparison_df = default_vocab.toDF("tag", "old_index", "n_old").join(
        custom_vocab.toDF("tag", "new_index", "n_new"), "tag", "full"
    )
    hidden_counts = aggregate_by_tag(
        features.filter(~is_train()), "tags", [], n_hidden=F.count("*")
    )
    count_columns = ["n_old", "n_new", "n_hidden"]
    return (
        comparison_df.join(hidden_counts, "tag", "left")
        .fillna(0, count_columns)
        .select("tag", "old_index", "new_index", *count_columns)
    )


def tree_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the tree model's 21 features for every title: runtime, votes, awards, 11 year ranges and 7 genres.

    Writes ``tree_features``, which also includes the assembled feature vector, and ``tree_preparation``,
    which stores the fitted statistics and the feature order.
    """
    outputs = OutputStore(spark, output_dir)
    preprocessor = fit_tree_preprocessor(read_table(spark, data_dir, "titles"))
    outputs.publish("tree_preparation", preprocessor.save)
    transformed_df = preprocessor.transform(read_tree_rows(spark, data_dir))
    output_df = transformed_df.select(
        "row_id",
        "split_name",
        F.col("label").cast("int"),
        *get_tree_feature_names(preprocessor),
        "features",
    )
    return outputs.write_table("tree_features", output_df, per="split_name").drop(
        "features"
    )


def baseline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five integer features per title (year, runtime, votes, awards, box office), imputed with constants."""
    return read_baseline_rows(spark, data_dir).select(
        "row_id", F.col("label").cast("int"), *presets.BASELINE_FILL_VALUES
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the tree features, the year and the label, over the training rows."""
    preprocessor = fit_tree_preprocessor(read_table(spark, data_dir, "titles"))
    train_df = preprocessor.transform(read_tree_rows(spark, data_dir, is_train()))
    variables = {
        name: F.col(name)
        for name in (*get_tree_feature_names(preprocessor), "label", "start_year")
    }
    return pairwise_correlations(train_df, variables).withColumnsRenamed(
        {"name_a": "column_a", "name_b": "column_b"}
    )


def _fit_vocabulary(tagged_df: DataFrame, genres: GenreConfig) -> TagVocabularyModel:
    return TagVocabulary(stopTags=list(genres.stop_tags)).fit(
        tagged_df.filter(is_train())
    )


def _read_matched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join titles to the catalog, and checkpoint the columns needed for preprocessing."""
    matched_df = join_titles_to_catalog(
        read_table(spark, data_dir, "titles"), prepare_catalog(spark, data_dir)
    )
    required_columns = (
        "row_id",
        "split_name",
        "tconst",
        "title_key",
        "start_year",
        *_IMPUTE_STRATEGIES,
        "label",
        "genre",
    )
    return checkpoint(matched_df.select(*required_columns))
