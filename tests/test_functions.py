import math
import re
import unicodedata
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reelwright import presets
from reelwright.functions import numbers, scores, tags, text, times
from reelwright.functions.documents import parse_strict_json


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against (input, expected) pairs."""

    def assert_cases(function, cases, data_type="string"):
        cases = list(cases.items() if isinstance(cases, dict) else cases)
        input_df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"value {data_type}"
        )
        results = [
            row[0] for row in input_df.select(function(F.col("value"))).collect()
        ]
        assert [(value, result) for (value, _), result in zip(cases, results)] == cases

    return assert_cases


def test_whole_number_truncates_and_rejects_invalid_input(check):
    valid = {
        "12": 12,
        "12.7": 12,
        "-2.7": -2,
        " +095 ": 95,
        "-0.5": 0,
        "2147483647.9": 2**31 - 1,
    }
    invalid = [
        None,
        "",
        "\\N",
        "95 min",
        "1e3",
        "12.",
        ".5",
        "\t95",
        "95\n",
        "٩٥",
        "2147483648",
        "9" * 400,
    ]
    check(numbers.whole_number, {**valid, **dict.fromkeys(invalid)})


def test_truncated_int_returns_null_outside_int32_range(check):
    invalid = [None, math.nan, math.inf, -math.inf, 2.0**31, -(2.0**31) - 1]
    check(
        numbers.truncated_int,
        {-2.7: -2, -(2.0**31) - 0.5: -(2**31), **dict.fromkeys(invalid)},
        "double",
    )


def test_probability_is_stricter_than_a_cast(check):
    invalid = [None, "", "nan", "1d", "0x1p-1", "-0.1", "1.01", "0.5\n", "1e999"]
    check(
        numbers.probability,
        {" 0.25 ": 0.25, "5E-1": 0.5, "1": 1.0, "0": 0.0, **dict.fromkeys(invalid)},
    )


def test_match_key_follows_unicode_decompositions(check):
    def expected_key(name: str) -> str:
        decomposed = re.sub(
            "[À-ɏḀ-ỿ]", lambda m: unicodedata.normalize("NFD", m[0]), name.lower()
        )
        transliterations = dict(
            zip("ßæœþøłđðı", ["ss", "ae", "oe", "th", "o", "l", "d", "d", "i"])
        )
        return re.sub("[\u0300-\u036f]", "", decomposed).translate(
            str.maketrans(transliterations)
        )

    names = [
        f" A{chr(code)}b"
        for code in (*range(0x20, 0x500), *range(0x1E00, 0x2000), 0x212B, 0x1F3AC)
    ]
    keys = {name: expected_key(name) for name in names}
    check(text.match_key, {None: None, "Amélie": "amelie", "STRAẞE": "strasse", **keys})
    check(text.match_key, {key: key for key in keys.values()})


def test_genre_rules(check):
    cases = {
        "Romantic Comedy/Drama": ["romantic", "comedy", "drama"],
        "Sci-Fi, Horror": ["sci-fi", "horror"],
        "Film Noir": ["noir"],
        "neo-noir biopic": ["noir", "biography"],
        "Martial Arts / Kung Fu": ["martial arts", "", "kungfu"],
        "World War II 3-D": ["war", "3d"],
        "short film": ["short", "film"],
        "coming of age.": ["coming", "age"],
        "drama[not in citation given]": ["drama[not", "citation", "given]"],
        "": [""],
        None: ["unknown"],
    }
    check(
        lambda genre: tags.split_tags(
            tags.normalize_tags(genre, presets.GENRE_RULES, "unknown")
        ),
        cases,
    )


def test_indicator_names_are_unique():
    names = tags.indicator_names(
        ["sci-fi", "sci fi", "sci_fi__2", "label", "戏", "?"], "genre"
    )
    assert names == [
        "genre_sci_fi",
        "genre_sci_fi__2",
        "genre_sci_fi_2",
        "genre_label",
        "genre_tag",
        "genre_tag__2",
    ]


def test_flags_are_case_sensitive(check):
    check(
        lambda awards: text.keyword_flag(awards, presets.WIN_KEYWORDS),
        {"3 wins": 1, "Won 1 prize": 0, None: 0},
    )
    check(text.yes_flag, {"\n\nYes.": 1, "yes": 0, "": 0, None: None})


def test_template_values_are_inserted_literally(check):
    check(
        lambda name: text.render_template("<{name}>", name=name),
        {"{name} %s": "<{name} %s>", None: "<None>"},
    )


def test_words_tokenizes_unicode_text(check):
    check(text.words, {"Héllo,\nМир 42!": ["héllo", "мир", "42"], None: []})
    check(lambda plot: text.words(plot, 2), {"a b c": ["a", "b"]})


def test_glob_matches_whole_names_literally(check):
    cases = {
        "a_1.csv": True,
        "a_\n.csv": True,
        "ab1.csv": False,
        "a_1.csv.bak": False,
        "A_1.csv": False,
    }
    check(lambda name: text.matches_glob(name, "a_*.csv"), cases)
    check(
        lambda name: text.matches_glob(name, "{a,b}-*"),
        {"a-1": True, "b-": True, "ab-1": False},
    )


def test_strict_json_rejects_malformed_documents(check):
    # Intentionally malformed.
    malformed = [
        None,
        "",
        "null",
        '{"a": "b"} x',
        '{"a": "b"}]',
        '{"a": 1},{}',
        '{"a": "b',
    ]
    malformed += ["{'a': 1}", '{"a": NaN}', "[{}]"]
    valid = {
        ' {"a": 1, "b": null, "c": [true]}\n': {"a": "1", "b": None, "c": "[true]"},
        "{}": {},
    }
    check(
        lambda body: parse_strict_json(body, "map<string,string>"),
        {**valid, **dict.fromkeys(malformed)},
    )


def test_logits_convert_to_probabilities_without_overflow(check):
    valid = [
        ([1.0, 1.0], 0.5),
        ([-3e38, 3e38], 1.0),
        ([3e38, -3e38], 0.0),
        ([350.0, -350.0], 0.0),
    ]
    invalid = [
        (logits, None)
        for logits in (None, [1.0], [1.0, 2.0, 3.0], [None, 1.0], [math.inf, 0.0])
    ]
    check(
        lambda logits: scores.margin_probability(scores.logit_margin(logits)),
        valid + invalid,
        "array<float>",
    )
    check(
        lambda margin: scores.margin_log_loss(margin, F.lit(True)),
        {1e30: 0.0, -1e30: 1e30},
        "double",
    )


def test_probability_at_threshold_predicts_false(check):
    check(
        lambda p: scores.format_label(scores.predict_label(p)),
        {0.5: "False", 0.5000001: "True", None: None},
        "double",
    )


def test_truncation_ignores_daylight_saving(check):
    dst_gap_timestamp = datetime(2023, 3, 12, 2, 30, 59, 999)
    check(
        times.hour_start, {dst_gap_timestamp: datetime(2023, 3, 12, 2)}, "timestamp_ntz"
    )
