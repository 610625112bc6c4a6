"""Small input tables in which almost every value is an edge case.

All names, responses and malformed strings here are synthetic test data.
"""

import csv
import io
import json
import math
from datetime import datetime, timedelta
from random import Random

from reelwright import presets

NAMES = [
    *(
        None,
        "",
        " ",
        "Untitled",
        "UNTITLED",
        "Úntitled",
        "U\u0301ntitled",
        " Untitled",
        "Amélie",
        "AME\u0301LIE",
    ),
    *(
        "Straße",
        "STRASSE",
        "Ǣsir Ǿ",
        "aesir o",
        "Łódź",
        "Þór",
        "Fớx",
        "Йод",
        "アグ",
        "\\N",
        "{year} 100%s",
        "a,b",
    ),
    *('say "hi"', '"', "two\nlines", "two\r\nlines", "back\\", "🎬", "#1", "x" * 5000),
]
NUMBERS = [
    None,
    "",
    "\\N",
    "95",
    " 95 ",
    "95.7",
    "-2.7",
    "+7",
    "007",
    "95 min",
    "19??",
    "1e3",
    "12.",
    ".5",
    "95\n",
]
NUMBERS += ["2147483647", "2147483648", "-2147483648", "9" * 30, "٩٥", "NaN", "true"]
YEARS = [
    None,
    "\\N",
    "\\N",
    "1914",
    "1915",
    "1950",
    "1950",
    "1950",
    "1950.0",
    "2010",
    "2010",
    "2023",
    "2024",
    "19??",
]
VOTES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -3.9,
    10.0,
    20.5,
    40.0,
    1500.0,
    2147483647.9,
    3e9,
]
GENRES = [
    *(
        None,
        "",
        " ",
        "unknown",
        "Drama.",
        "Romantic Comedy/Drama",
        "Sci-Fi, Horror",
        "sci_fi",
        "Film Noir",
        "label",
    ),
    *(
        "neo-noir biopic",
        "Martial Arts / Kung Fu",
        "World War II 3-D",
        "drama[not in citation given]",
        "the & on",
    ),
    *("comédie, comedie", "drama,drama,comedy", "𝒜, ｚ", "a`b.c"),
]
FILM_IDS = [
    None,
    "",
    "tt1",
    "tt1",
    "tt1",
    "tt1",
    "TT1",
    " tt1",
    *(f"tt{number}" for number in range(2, 16)),
]
PERSON_IDS = [None, "\\N", "", "nm1", "nm1", "nm2", "NM2", "nm3"]
TASKS = ["plot", "plot", "awards", "lookup"]
ANSWERS = [
    None,
    None,
    None,
    "",
    " ",
    "Yes.",
    "yes",
    "No.",
    "Eyes Yes",
    "\n\nA plot.\r\nMore 🎬",
    "word " * 300,
]
SCORE_TEXTS = [
    None,
    "",
    "nan",
    "-0.1",
    "1.5",
    "1d",
    "0x1p-1",
    "0.5\n",
    " 0.25 ",
    "5e-1",
    ".5",
    "1.",
    "-0",
]
SCORE_TEXTS += [
    "0",
    "1",
    "0.5",
    "0.89",
    "0.07",
    "0.29",
    "0.57",
    "0.58",
    "0.5000001",
    "1e-20",
] * 6
LOGITS = [
    None,
    [],
    [0.5],
    [1, 2, 3],
    [None, 1],
    [math.nan, 0],
    [math.inf, math.inf],
    [3e38, -3e38],
    [-900, 900],
]
LOGITS += [[350, -350], [1, 1], [0.25, -1], [-2, 0.5], [0, 0.125], [1.5, 0.5]] * 2
TITLE_FILES = {
    "train-1.csv": "train",
    "train-2.csv": "train",
    "validation-1.csv": "validation",
    "tést 1+%.csv": "test",
}

# In the tests' time zone, 02:00-03:00 does not exist on this date because of the DST transition.
_START_TIME = datetime(2023, 3, 12, 1, 59, 50)
_OFFSET_SECONDS = [
    0,
    0,
    1,
    9.999999,
    10,
    11,
    19,
    20,
    69,
    70,
    75,
    3700,
    79205,
    79210,
    79212,
    400_000,
    400_005,
]


def make_lookup_body(**overrides) -> str:
    """Build a complete lookup response body with the given field overrides."""
    return json.dumps(
        {**{key: f"some {key}" for key in presets.LOOKUP_FIELDS}, **overrides}
    )


RESPONSE_BODIES = [
    *(
        None,
        "",
        "null",
        "[]",
        "{}",
        "<html></html>",
        '{"Error": "unknown id"}',
        '{"Genre": null, "year": "1"}',
    ),
    *(
        make_lookup_body()[:-1],
        make_lookup_body() + " x",
        make_lookup_body().replace('"', "'"),
        f"[{make_lookup_body()}]",
    ),
    *(
        f'{{"Inner": {make_lookup_body()}}}',
        make_lookup_body(Year=1999, Actors=["a", "b"], Type=True, Plot='é"\n🎬'),
    ),
    *(
        make_lookup_body(Awards="3 wins", BoxOffice="$3,000,000,000"),
        make_lookup_body(Awards="Won 1 prize", BoxOffice="N/A"),
    ),
    *(
        make_lookup_body(Awards=None, BoxOffice="$12.9"),
        f" \n{make_lookup_body(Awards='twin', BoxOffice='9' * 20)}\n",
    ),
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)

    def generate_rows(count: int, **pools) -> list[dict]:
        return [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]

    def with_unique_ids(
        id_col: str, rows: list[dict], id_bound: int = 10_000
    ) -> list[dict]:
        return [
            {id_col: row_id, **row}
            for row_id, row in zip(
                rng.sample(range(-id_bound, id_bound), len(rows)), rows
            )
        ]

    def make_call_log(rows: list[dict]) -> list[dict]:
        calls = [
            {
                **row,
                "called_at": _START_TIME
                + timedelta(seconds=rng.choice(_OFFSET_SECONDS)),
            }
            for row in rows
        ]
        return with_duplicates(with_unique_ids("call_id", calls))

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 5)

    name_pools = {"tconst": FILM_IDS, "primary_title": NAMES, "original_title": NAMES}
    number_pools = {"start_year": YEARS, "end_year": YEARS, "runtime_minutes": NUMBERS}
    titles = generate_rows(
        160,
        file_name=list(TITLE_FILES),
        **name_pools,
        **number_pools,
        num_votes=VOTES,
        label=[None, True, False],
    )
    titles = with_unique_ids("row_id", titles, id_bound=10**6)
    scored_ids = [10**7, *(row["row_id"] for row in titles)]
    shard_pools = {
        "index": ["1"],
        **name_pools,
        **number_pools,
        "votes": NUMBERS,
        "label": ["True", "fALSE", "1", ""],
    }
    shards = {
        name: _csv_text(
            rng, generate_rows(25, **shard_pools), 8 + name.count("train"), line_ending
        )
        for name, line_ending in {
            **dict.fromkeys(
                [
                    "train-1.csv",
                    "train-10.csv",
                    "test-1.csv",
                    "train-1.csv.bak",
                    "old-train-1.csv",
                ],
                "\n",
            ),
            **dict.fromkeys(
                ["train-2.csv", "train-.csv", "validation-1.csv", "Train-1.csv"], "\r\n"
            ),
        }.items()
    }
    files = {**shards, **_EDGE_CASE_FILES}
    return {
        "titles": [
            {**row, "split_name": TITLE_FILES[row["file_name"]]} for row in titles
        ],
        "writing": with_unique_ids(
            "entry_no", generate_rows(40, movie=[*FILM_IDS, "tt99"], writer=PERSON_IDS)
        ),
        "directing": with_unique_ids(
            "entry_no",
            generate_rows(20, movie=[*FILM_IDS, "tt99"], director=PERSON_IDS),
        ),
        "film_catalog": with_unique_ids(
            "entry_no",
            generate_rows(
                60,
                release_year=[None, 1950, 1950, 1950, 2010],
                title=NAMES,
                genre=GENRES,
                plot=NAMES,
            ),
        ),
        "lookup_calls": make_call_log(
            generate_rows(
                70,
                tconst=[*FILM_IDS, "tt99"],
                http_status=[None, 200, 500],
                body=RESPONSE_BODIES,
            )
        ),
        "completions": make_call_log(
            generate_rows(120, tconst=[*FILM_IDS, "tt99"], task=TASKS, answer=ANSWERS)
        ),
        "score_lines": [
            {
                "model_name": model,
                "file_name": name,
                "line_no": line_no,
                "line_text": rng.choice(SCORE_TEXTS),
            }
            for model in [*presets.ENSEMBLE_WEIGHTS, "Other"]
            for name in [*TITLE_FILES, "stray.csv"]
            for line_no in range(-1, rng.choice([0, 30, 40, 40, 50, 50]) - 1)
            if rng.random() > 0.03
        ],
        "epoch_logits": with_duplicates(
            [
                {
                    "row_id": row_id,
                    "model_name": model,
                    "epoch_no": epoch,
                    "logits": rng.choice(LOGITS),
                }
                for model, epochs in {
                    "encoder_1": [1, 2, 3],
                    "encoder_2": [1, 2],
                }.items()
                for epoch in epochs
                for row_id in rng.sample(scored_ids, 60)
            ]
        ),
        "delivered_files": [
            {
                "file_name": name,
                "modified_at": _START_TIME - timedelta(days=rng.choice([0, 0, 30])),
                "file_text": text,
            }
            for name, text in files.items()
        ],
    }


def _csv_text(
    rng: Random, records: list[dict], num_columns: int, line_ending: str
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_ending)
    writer.writerow(list(records[0])[:num_columns])
    for record in records:
        writer.writerow(
            [*record.values(), "surplus"][
                : rng.choice([0, 3, num_columns + 1, *[num_columns] * 9])
            ]
        )
    return buffer.getvalue().removesuffix(rng.choice(["", line_ending]))


_EDGE_CASE_FILES = {
    "train-empty.csv": "",
    "train-header.csv": "only,a,header",
    "train-typed.csv": "header\n1,3000000000,1.5,NaN,TRUE,,+7,99999999999999999999,x\n",
    "writing-1.json": '[{"movie": "tt1", "writer": "\\\\N", "x": [1]},\n {"writer": null}, {}, {"movie": "\\u00e9"}]',
    "writing-2.json": '[{"movie": "tt1", "writer": "nm1"}, {"movie": "tt',
    "writing-3.json": '[{"movie": "tt1"}] trailing',
    "writing-4.json": '{"movie": "tt1", "writer": "nm1"}',
    "writing-5.json": '[{"movie": "tt1"}, null]',
    "writing-6.json": '[{"movie": "tt1"}, 3]',
    "writing-7.json": "[]",
    "writing-8.json": "",
    "directing-1.json": '{"director": {"1": "nm1", "01": null, "": "\\\\N"}, "x": 1, "movie": {"2": "a", "1": "tt1"}}',
    "directing-2.json": '{"movie": {"0": "tt1"}, "director": {"0": "nm',
    "directing-3.json": '{"movie": {"0": "tt1"}}',
    "directing-4.json": '{"movie": {"0": "tt1"}, "director": ["nm1"]}',
    "directing-5.json": '[{"movie": {"0": "tt1"}, "director": {"0": "nm1"}}]',
}
