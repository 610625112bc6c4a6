"""Small test corpora. All texts, credentials and personal data in these tests are synthetic."""

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Syllables used to generate words in each synthetic language.
SYLLABLES = {
    "north": "ka ri mo tu len sa vi ko nen ja lu pi",
    "south": "ção es que dor al mi ño ba re os ue te",
    "west": "th ing er an wh ou st ed ly on ea sh",
    "east": "ка ни ст ов ра ть по ле жи ду ем ый",
    "island": "xz qj fy zw gx yq cc zf wy jq gg fx",
}

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row doc text_hash lines dropped first size group order row_no chunk cut earlier start place node batch "
    "n_rows first_place col a.b c`d"
).split()


def words(seed, n_words: int, language: str = "west") -> list[str]:
    rng = Random(seed)
    syllables = SYLLABLES[language].split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed, n_words: int, language: str = "west") -> str:
    """Generate capitalised sentences of up to twelve words, one per line."""
    tokens = words(seed, n_words, language)
    return "\n".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return null, empty, duplicate and very long documents. Non-null ids may repeat and are negative or >= 9,000."""
    shared_text = generate_text("shared", 60)
    long_text = generate_text("long", 40_000)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\n\x0b"),
        (9003, "12 345 --- !!!"),
        (None, None),
        (None, shared_text),
        (None, generate_text("no id", 30)),
        (9004, shared_text),
        (9004, shared_text),
        (9004, generate_text("same id", 30)),
        (9005, shared_text.upper()),
        (-(2**63), "Élan ÉLAN élan \0 İstanbul\xa0ǅ 🎬 北京。 " * 3),
        (9006, "élan Élan ÉLAN \0 İstanbul\xa0ǅ 🎬 北京。 " * 3),
        (9007, long_text),
        (9008, long_text + "\n" + shared_text),
        (9009, "ab" * 20_000),
        (9010, "la " * 5000),
        (9011, "la " * 40),
    ]


def make_documents_df(spark, docs: list[tuple]) -> DataFrame:
    """Build a three-partition documents DataFrame with the input position in ``turn`` and many passthrough columns."""
    rows = [(position, *doc) for position, doc in enumerate(docs)]
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), "turn int, doc_id bigint, text string"
    )
    return df.select(
        "*", F.create_map(F.lit("key"), "turn").alias("notes"), *extra_columns
    )


def collect_in_input_order(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns in input order, asserting that the passthrough columns are unchanged."""
    rows = sorted(df.collect(), key=lambda row: row.turn)
    assert all(
        row[name] == name and row.notes == {"key": row.turn}
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
    )
    return [tuple(row[name] for name in columns) for row in rows]


def span_texts(text: str, spans: list, by_rule: bool) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end])
        for span in spans
        if span.by_rule == by_rule
    ]
