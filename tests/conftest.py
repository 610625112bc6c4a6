import os

import pytest

from reelwright.outputs import OutputStore
from reelwright.plans.titles import shuffled_split
from reelwright.session import build_session
from tests.awkward_tables import make_edge_case_tables
from tests.support import copy_data_dir, read_table_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A time zone with a DST transition in March exposes unintended time zone conversions.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Sample dataset of about 2,000 titles and their related tables, large enough to train models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def held_out(spark, sample_dir):
    """Labels of the sample dataset's 20% holdout set, keyed by row ID."""
    return {
        row.row_id: row.label
        for row in shuffled_split(spark, sample_dir).filter("is_holdout").collect()
    }


@pytest.fixture(scope="session")
def flipped_dir(tmp_path_factory, sample_dir, held_out):
    """Copy of the sample dataset with rows reordered and every holdout label flipped."""
    titles = read_table_rows(sample_dir, "titles")
    flipped_titles = [
        {**row, "label": not row["label"]} if row["row_id"] in held_out else row
        for row in titles
    ]
    return copy_data_dir(
        sample_dir, tmp_path_factory.mktemp("flipped"), titles=flipped_titles
    )


@pytest.fixture(scope="session")
def exam_dir(tmp_path_factory, sample_dir, held_out):
    """Copy of the sample dataset with the holdout rows moved to an unlabelled test file."""
    overrides = {"split_name": "test", "file_name": "test-9.csv", "label": None}
    titles = [
        {**row, **overrides} if row["row_id"] in held_out else row
        for row in read_table_rows(sample_dir, "titles")
    ]
    return copy_data_dir(sample_dir, tmp_path_factory.mktemp("exam"), titles=titles)


@pytest.fixture
def outputs(spark, tmp_path):
    return OutputStore(spark, tmp_path / "out")


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(overrides: dict):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
