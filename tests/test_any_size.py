"""Tests that jobs behave consistently regardless of the number of tags or models."""

import pytest
from reelwright.plans.features import feature_table, retag_with_custom_rules
from reelwright.plans.logits import score_file_sink
from reelwright.plans.score_files import model_agreement
from tests.support import title, write_tables

TEST_SPLIT_FIELDS = {"split_name": "test", "file_name": "test-1.csv"}


def write_genre_dataset(
    data_dir, train_genres: list[str], test_genres: list[str]
) -> str:
    """Write a data directory with one title per genre string."""
    genres = dict(enumerate([*train_genres, *test_genres]))
    titles = [
        title(
            i,
            primary_title=str(i),
            start_year="2000",
            **(TEST_SPLIT_FIELDS if i >= len(train_genres) else {})
        )
        for i in genres
    ]
    entries = [
        {"entry_no": i, "title": str(i), "release_year": 2000, "genre": genre}
        for i, genre in genres.items()
    ]
    return write_tables(data_dir, titles=titles, film_catalog=entries)


def test_model_agreement_handles_over_1000_models(spark, tmp_path):
    lines = [
        {"model_name": str(model), "file_name": "f", "line_no": 0, "line_text": "0.5"}
        for model in range(1001)
    ]
    assert (
        model_agreement(spark, write_tables(tmp_path, score_lines=lines)).count()
        == 1001 * 1000 // 2
    )


def test_score_file_sink_handles_over_1000_encoders(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "5000",
        }
    )
    logits = [
        {"row_id": 1, "model_name": str(model), "epoch_no": model, "logits": [0, 0]}
        for model in range(1001)
    ]
    rows = score_file_sink(
        spark,
        write_tables(
            tmp_path, titles=[title(1, **TEST_SPLIT_FIELDS)], epoch_logits=logits
        ),
    ).collect()
    assert sorted(rows) == sorted(
        (str(model), "test-1.csv", 0, pytest.approx(0.5), "False")
        for model in range(1001)
    )
