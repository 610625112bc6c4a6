"""Check job output against hand-computed results on a small synthetic dataset with nulls and duplicates."""

import math
from datetime import date

import pytest

from reelwright import presets
from reelwright.jobs import JOBS
from reelwright.sources.tables import SCHEMAS
from tests.awkward_tables import make_lookup_body
from tests.support import assert_same_rows, call, rows_of, write_tables

MARK = "\\N"
MIXED = "Comedy/War, comedy, sci fi"
TEST = "test-1.csv"

INPUT_TABLES = {
    "titles": [
        (
            1,
            "train-1.csv",
            "train",
            "tt1",
            "Untitled",
            None,
            "1950",
            None,
            "90",
            10.0,
            True,
        ),
        (
            2,
            "train-1.csv",
            "train",
            "tt1",
            "ÚNTITLED",
            None,
            MARK,
            "2010",
            MARK,
            math.nan,
            False,
        ),
        (
            3,
            "train-2.csv",
            "train",
            "tt2",
            "Fog",
            None,
            "1929",
            None,
            "101",
            40.0,
            True,
        ),
        (4, "train-2.csv", "train"),
        (5, TEST, "test", "tt1", "Fog", None, "1930", None, "95.7", 7.0),
        (6, TEST, "test", "tt3", "Sun", None, "2023", None, "junk"),
        (7, TEST, "test", "tt4", "Rain", None, "2024"),
    ],
    "film_catalog": [
        (1, 1950, "untitled", "Drama"),
        (2, 2010, "Untitled", "Horror"),
        (3, 2010, "Untitled", MIXED),
        (4, 1929, "Fog", ""),
        (5, 2023, "Sun", "Western/comedy"),
        (6, None, None, "Drama"),
        (7, 1950, " Untitled", None),
    ],
    "writing": [
        (1, "tt1", "nm1"),
        (2, "tt1", "nm1"),
        (3, "tt2", "nm1"),
        (4, None, "nm2"),
        (5, "tt9", "nm3"),
        (6, "tt2", MARK),
        (7, "tt2", None),
    ],
    "directing": [(1, "tt3", "nm1")],
    "score_lines": [
        *(
            ("text_1", TEST, *line)
            for line in enumerate(["0.25", None, " 7.5e-1 ", "1"])
        ),
        *(("text_2", TEST, *line) for line in enumerate(["0.75", "0.5", "0.25"])),
        ("tree", TEST, 0, "0.5"),
        ("tree", TEST, 2, "0.5"),
        ("text_1", "train-1.csv", 1, "2"),
    ],
    "epoch_logits": [
        (1, "encoder", 1, [0, 0]),
        (1, "encoder", 1, [0, 0]),
        (2, "encoder", 1, [3, 3]),
        (3, "encoder", 1, None),
        (4, "encoder", 1, [1, 2]),
        (1, "encoder", 2, [1000, 0]),
        (1, "encoder", 3, [0, 0]),
    ],
}
API_CALL_TABLES = {
    "lookup_calls": [
        *[
            call(
                1,
                tconst="tt1",
                body=make_lookup_body(Awards="2 wins", BoxOffice="$1,234"),
            )
        ]
        * 2,
        call(2, tconst="tt2"),
        call(
            3,
            tconst="tt3",
            body=make_lookup_body(Awards="N/A", BoxOffice="#").replace(
                '"#"', "12345678.90"
            ),
        ),
        call(
            4,
            body='{"Year": 7.50, "Plot": null, "Votes": [-1E3,{"a 1,":0.10}], "Type": "\\" 2.0,"}',
        ),
        call(5, tconst="tt2", body=make_lookup_body() + '],"x":[1'),
        call(6, tconst="tt9", body='{"Error": "unknown id"}'),
    ],
    "completions": [
        call(1, tconst="tt1", task="plot"),
        call(5, tconst="tt1", task="plot", answer=""),
        call(20, tconst="tt1", task="plot"),
        call(30, tconst="tt1", task="plot", answer="A tale"),
        *[call(31, tconst="tt2", task="plot")] * 2,
        call(32, tconst="tt1", task="awards", answer="Yes"),
        call(33, tconst="tt2", task="awards", answer="No."),
        call(34, task="plot"),
    ],
}
INPUT_FILES = {
    "train-1.csv": "header\n"
    + f"0,tt1,A,,1999,,{MARK},5,True\n" * 2
    + "1,,B,,2000,,90,,false",
    "train-3.csv": "header\n3000000000,tt7,C,,2001,,91,1.5,\nshort\n",
}


def fields(default, **overrides) -> list:
    return [
        overrides.get(key, default and f"some {key}") for key in presets.LOOKUP_FIELDS
    ]


def slots(*tags: str) -> list:
    return [len(tags), *tags, *[None] * (7 - len(tags))]


def one_hot_period(period_index: int | None) -> list[int]:
    return [int(i == period_index) for i in range(11)]


EXPECTED = {
    "shard_column_types": [
        ("train-1.csv", 0, 3, "int", "bigint", True),
        ("train-1.csv", 1, 2, "string", "string", False),
        ("train-1.csv", 2, 3, "string", "string", False),
        ("train-1.csv", 3, 0, "empty", "empty", False),
        ("train-1.csv", 4, 3, "int", "int", False),
        ("train-1.csv", 5, 0, "empty", "empty", False),
        ("train-1.csv", 6, 3, "string", "string", False),
        ("train-1.csv", 7, 2, "int", "double", True),
        ("train-1.csv", 8, 3, "boolean", "boolean", False),
        ("train-3.csv", 0, 1, "bigint", "bigint", False),
        ("train-3.csv", 1, 1, "string", "string", False),
        ("train-3.csv", 2, 1, "string", "string", False),
        ("train-3.csv", 3, 0, "empty", "empty", False),
        ("train-3.csv", 4, 1, "int", "int", False),
        ("train-3.csv", 5, 0, "empty", "empty", False),
        ("train-3.csv", 6, 1, "int", "string", True),
        ("train-3.csv", 7, 1, "double", "double", False),
        ("train-3.csv", 8, 0, "empty", "boolean", True),
    ],
    "append_delivered_titles": [
        (
            "stored",
            "train-1.csv",
            "tt1",
            "Untitled",
            None,
            "1950",
            None,
            "90",
            10.0,
            True,
            4,
        ),
        (
            "stored",
            "train-1.csv",
            "tt1",
            "ÚNTITLED",
            None,
            MARK,
            "2010",
            MARK,
            None,
            False,
            4,
        ),
        (
            "stored",
            "train-2.csv",
            "tt2",
            "Fog",
            None,
            "1929",
            None,
            "101",
            40.0,
            True,
            1,
        ),
        ("stored", "train-2.csv", *[None] * 8, 2),
        *[
            (
                "delivered",
                "train-1.csv",
                "tt1",
                "A",
                None,
                "1999",
                None,
                MARK,
                5.0,
                True,
                4,
            )
        ]
        * 2,
        (
            "delivered",
            "train-1.csv",
            None,
            "B",
            None,
            "2000",
            None,
            "90",
            None,
            False,
            2,
        ),
        (
            "delivered",
            "train-3.csv",
            "tt7",
            "C",
            None,
            "2001",
            None,
            "91",
            1.5,
            None,
            1,
        ),
    ],
    "catalog_title_search": [
        (1, "untitled", 1950, "Drama", False),
        (2, "Untitled", 2010, "Horror", False),
        (3, "Untitled", 2010, MIXED, True),
    ],
    "attach_genres_keep_remakes": [
        (1, 1, 1, "Drama", True),
        (2, 2, 3, MIXED, False),
        (3, 1, 4, "", False),
        (6, 1, 5, "Western/comedy", False),
        *((row_id, 0, None, None, False) for row_id in (4, 5, 7)),
    ],
    "catalog_match_report": [
        ("train", "lost_to_dedup", 1, 0.25),
        ("train", "matched", 2, 0.5),
        ("train", "no_key", 1, 0.25),
        *(
            ("test", outcome, 1, 1 / 3)
            for outcome in ("other_year", "matched", "absent")
        ),
    ],
    "distinct_genres": [(None, 2, 3), (MIXED, 1, 3), ("", 1, 3)],
    "kept_genre_slots": [
        (2, *slots("comedy", "sci-fi")),
        (3, *slots()),
        (6, *slots("comedy")),
        *((row_id, *slots("unknown")) for row_id in (1, 4, 5, 7)),
    ],
    "tag_drift": [
        ("unknown", 2, 2, 0.5, 2 / 3, False),
        ("comedy", 1, 1, 0.25, 1 / 3, False),
        ("war", 1, 0, 0.25, 0.0, False),
        ("sci-fi", 1, 0, 0.25, 0.0, False),
        ("western", 0, 1, 0.0, 1 / 3, True),
    ],
    "credit_link_audit": [("writer", 7, 1, 1, 2, 1, 3), ("director", 1, 0, 0, 0, 0, 6)],
    "person_label_rates": [
        ("writer", "nm1", 2, 3, 2 / 3, 1929, 2010),
        ("writer", "nm3", 1, 0, None, None, None),
        ("director", "nm1", 1, 0, None, 2023, 2023),
    ],
    "expand_lookup_fields": [
        (1, "tt1", "complete", 12, *fields(True, Awards="2 wins", BoxOffice="$1,234")),
        (2, "tt2", "no_body", 0, *fields(None)),
        (
            3,
            "tt3",
            "complete",
            12,
            *fields(True, Awards="N/A", BoxOffice="12345678.90"),
        ),
        (
            4,
            None,
            "partial",
            4,
            *fields(None, Year="7.50", Votes='[-1E3,{"a 1,":0.10}]', Type='" 2.0,'),
        ),
        (5, "tt2", "invalid", 0, *fields(None)),
        (6, "tt9", "no_fields", 0, *fields(None)),
    ],
    "missing_plots": [
        (3, "train", "tt2", 1, "failed"),
        (4, "train", None, 0, "no_id"),
        (6, "test", "tt3", 0, "never_asked"),
        (7, "test", "tt4", 0, "never_asked"),
    ],
    "enrichment_coverage": [
        ("train", "lookup", 4, 2, 1, 1, 3),
        ("train", "plot", 4, 2, 1, 1, 5),
        ("train", "awards", 4, 3, 0, 1, 2),
        ("test", "lookup", 3, 2, 0, 1, 2),
        ("test", "plot", 3, 1, 0, 2, 4),
        ("test", "awards", 3, 1, 0, 2, 1),
    ],
    "awards_agreement": [
        ("yes", "yes", 3, 2, 0.5),
        ("yes", "no", 0, 0, None),
        ("yes", "missing", 0, 0, None),
        ("no", "yes", 0, 0, None),
        ("no", "no", 0, 0, None),
        ("no", "missing", 1, 1, 1.0),
        ("missing", "yes", 0, 0, None),
        ("missing", "no", 1, 0, None),
        ("missing", "missing", 2, 0, None),
    ],
    "retry_wait_audit": [
        ("plot", date(2023, 3, 1), 5, 2, 1, 2),
        ("awards", date(2023, 3, 1), 2, 0, 0, 0),
    ],
    "key_audit": [
        ("titles", 7, 5, 1, 3, False),
        ("lookup_calls", 7, 5, 1, 2, False),
        ("completions", 9, 3, 1, 5, False),
        ("writing", 7, 4, 1, 3, False),
        ("directing", 1, 1, 0, 1, True),
    ],
    "repeated_title_ids": [("tt1", 3, 2, 2, 1, True)],
    "null_profile": [
        ("train", "tconst", "string", 4, 3, 0),
        ("train", "primary_title", "string", 4, 3, 0),
        ("train", "original_title", "string", 4, 0, 0),
        ("train", "start_year", "string", 4, 3, 1),
        ("train", "end_year", "string", 4, 1, 0),
        ("train", "runtime_minutes", "string", 4, 3, 1),
        ("train", "num_votes", "double", 4, 3, 1),
        ("train", "label", "boolean", 4, 3, 0),
        ("test", "tconst", "string", 3, 3, 0),
        ("test", "primary_title", "string", 3, 3, 0),
        ("test", "original_title", "string", 3, 0, 0),
        ("test", "start_year", "string", 3, 3, 0),
        ("test", "end_year", "string", 3, 0, 0),
        ("test", "runtime_minutes", "string", 3, 2, 0),
        ("test", "num_votes", "double", 3, 1, 0),
        ("test", "label", "boolean", 3, 0, 0),
    ],
    "split_column_stats": [
        ("train", "start_year", 3, 1963.0, 1963, 1929, 2010, math.sqrt(1767)),
        ("train", "end_year", 1, 2010.0, 2010, 2010, 2010, None),
        ("train", "runtime_minutes", 2, 95.5, 95, 90, 101, math.sqrt(60.5)),
        ("train", "num_votes", 2, 25.0, 25, 10, 40, math.sqrt(450)),
        ("test", "start_year", 3, 5977 / 3, 1992, 1930, 2024, math.sqrt(8743 / 3)),
        ("test", "end_year", 0, None, None, None, None, None),
        ("test", "runtime_minutes", 1, 95.0, 95, 95, 95, None),
        ("test", "num_votes", 1, 7.0, 7, 7, 7, None),
    ],
    "year_range_indicators": [
        (1, 1950, *one_hot_period(3)),
        (2, 2010, *one_hot_period(9)),
        (3, 1929, *one_hot_period(0)),
        (4, None, *one_hot_period(None)),
        (5, 1930, *one_hot_period(1)),
        (6, 2023, *one_hot_period(10)),
        (7, 2024, *one_hot_period(None)),
    ],
    "impute_and_scale_per_split": [
        (1, "train", 90, 10, -0.5),
        (2, "train", 95, 10, -0.5),
        (3, "train", 101, 40, 1.5),
        (4, "train", 95, 10, -0.5),
        *((row_id, "test", 95, 7, 0.0) for row_id in (5, 6, 7)),
    ],
    "baseline_features": [
        (1, 1, 1950, 90, 10, 1, 1234),
        (2, 0, 2012, 0, 0, 1, 1234),
        (3, 1, 1929, 101, 40, 0, 0),
        (4, None, 2012, 0, 0, 0, 0),
        (5, None, 1930, 95, 7, 1, 1234),
        (6, None, 2023, 0, 0, 0, 12345678),
        (7, None, 2024, 0, 0, 0, 0),
    ],
    "attach_scores": [
        (1, "train-1.csv", 0, "tt1", None),
        (2, "train-1.csv", 1, "tt1", None),
        (3, "train-2.csv", 0, "tt2", None),
        (4, "train-2.csv", 1, None, None),
        (5, TEST, 0, "tt1", 0.25),
        (6, TEST, 1, "tt3", None),
        (7, TEST, 2, "tt4", 0.75),
    ],
    "score_file_audit": [
        ("text_1", "train-1.csv", 2, 1, 1, 0, 1, 0, False),
        ("text_1", TEST, 3, 4, 1, 1, 0, 2, False),
        ("text_2", TEST, 3, 3, 0, 0, 0, 1, True),
        ("text_3", TEST, 3, 0, 0, 0, 3, 0, False),
        ("text_4", TEST, 3, 0, 0, 0, 3, 0, False),
        ("tree", TEST, 3, 2, 0, 0, 1, 0, False),
    ],
    "model_agreement": [
        ("text_1", "text_2", 2, 0.0, 0.5, -1.0),
        ("text_1", "tree", 2, 0.5, 0.25, None),
        ("text_2", "tree", 2, 0.5, 0.25, None),
    ],
    "epoch_metrics": [
        ("encoder", 1, 2, 0.5, math.log(2), True),
        ("encoder", 2, 1, 0.0, 1000.0, False),
        ("encoder", 3, 1, 0.0, math.log(2), False),
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    def rows_to_dicts(table: str, rows: list[tuple]) -> list[dict]:
        return [dict(zip(SCHEMAS[table].split()[::2], row)) for row in rows]

    tables = {table: rows_to_dicts(table, rows) for table, rows in INPUT_TABLES.items()}
    files = rows_to_dicts(
        "delivered_files",
        [(name, call(0)["called_at"], text) for name, text in INPUT_FILES.items()],
    )
    return write_tables(
        tmp_path_factory.mktemp("example"),
        **tables,
        **API_CALL_TABLES,
        delivered_files=files,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, example_dir, name):
    result_df = JOBS[name](spark, example_dir)
    assert_same_rows(
        rows_of(result_df),
        [dict(zip(result_df.columns, row, strict=True)) for row in EXPECTED[name]],
    )
