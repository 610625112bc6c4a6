import csv
import io
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from reelwright.operators import positions
from reelwright.sources import csv_records
from reelwright.sources.csv_records import read_records
from reelwright.sources.csv_tables import read_csv, write_csv
from reelwright.sources.line_files import read_lines, write_lines
from reelwright.sources.tables import read_table
from tests.support import read_file_lines


def generate_csv_edge_case_strings(count: int, alphabet: str) -> list[str]:
    """Generate short random strings from an alphabet that includes CSV special characters."""
    rng = Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(count)]


@pytest.fixture
def tiny_blocks(settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )


def test_csv_special_characters_round_trip_with_spark_and_python_readers(
    spark, tmp_path
):
    texts = [
        *generate_csv_edge_case_strings(3000, "a,\"\\\r\n #N🎬\t'\x00\ufeff"),
        "long\n" * 20_000,
        None,
    ]
    rows = [(text, row_id, text) for row_id, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "first string, id int, last string")
    write_csv(df.write, str(tmp_path / "export"))
    spark_rows = (
        read_csv(spark, str(tmp_path / "export"), df.schema).orderBy("id").collect()
    )
    assert spark_rows == [
        (text or None, row_id, text or None) for text, row_id, _ in rows
    ]

    python_values = {}
    for part in (tmp_path / "export").glob("*.csv"):
        with part.open(newline="", encoding="utf-8") as file:
            python_values.update(
                (int(row["id"]), row["last"]) for row in csv.DictReader(file)
            )
    assert python_values == {row_id: text or "" for text, row_id, _ in rows}


def test_csv_schema_can_be_inferred(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id;votes\r\n1;2.5\r\n")
    assert read_csv(spark, str(tmp_path), separator=";").dtypes == [
        ("id", "int"),
        ("votes", "double"),
    ]


def test_read_table_supports_csv(spark, tmp_path):
    (tmp_path / "writing.csv").write_text(
        'entry_no,movie,writer\n1,tt1,"a\nb"\n2,,\\N\n'
    )
    assert read_table(spark, str(tmp_path), "writing").collect() == [
        (1, "tt1", "a\nb"),
        (2, None, "\\N"),
    ]


@pytest.mark.parametrize(
    "whole_file_bytes", [10**6, 100], ids=["as whole files", "line by line"]
)
def test_read_records_parses_standard_csv(
    spark, tmp_path, monkeypatch, tiny_blocks, whole_file_bytes
):
    monkeypatch.setattr(csv_records, "WHOLE_FILE_BYTES", whole_file_bytes)
    rng = Random(1)
    texts = [*generate_csv_edge_case_strings(300, 'ab,"\\\r\n é'), '""\n' * 5000]
    expected = {"empty.csv": []}
    (tmp_path / "empty.csv").touch()
    for name, line_end in {"unix.csv": "\n", "windows 1+1.csv": "\r\n"}.items():
        records = [
            [],
            ["header"],
            *(rng.choices(texts, k=rng.randrange(4)) for _ in range(400)),
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end).writerows(records)
        (tmp_path / name).write_bytes(buffer.getvalue().encode())
        expected[name] = [record for record in records if record]

    actual = {}
    for row in (
        read_records(spark, str(tmp_path), "*.csv").orderBy("record_no").collect()
    ):
        actual.setdefault(row.file_name, []).extend([row.fields] if row.record else [])
        assert (row.record_no == 0) == (row.record == "header")
    assert actual == expected


@pytest.mark.parametrize(
    "whole_file_bytes", [10**6, 1], ids=["as whole files", "line by line"]
)
def test_malformed_quoting_does_not_corrupt_other_records(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(csv_records, "WHOLE_FILE_BYTES", whole_file_bytes)
    (tmp_path / "a.csv").write_text(
        'h\n1,a 5" nail\n2,Single 12",x\n3,"Weird" Title\n4,"b\nc"\n5,"open\n6,end'
    )
    records_df = read_records(spark, str(tmp_path), "*.csv").orderBy("record_no")
    expected_fields = [
        ['a 5" nail'],
        ['Single 12"', "x"],
        ['"Weird" Title'],
        ["b\nc"],
        ['"open'],
        ["end"],
    ]
    assert [row.fields[1:] for row in records_df.collect()] == [[], *expected_fields]


def test_whole_file_and_line_readers_match_on_malformed_csv(
    spark, tmp_path, monkeypatch, tiny_blocks
):
    rng = Random(2)
    for file_no in range(40):
        text = "".join(
            rng.choices(
                'a,"\r\n', [4, 3, 1 + file_no % 4, 1, 3], k=rng.choice([9, 60, 3000])
            )
        )
        (tmp_path / f"{file_no}.csv").write_bytes(
            ("\ufeff" * (file_no % 2) + text).encode()
        )
    whole_file_records = set(
        read_records(spark, str(tmp_path), "*.csv").drop("fields").collect()
    )
    monkeypatch.setattr(csv_records, "WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(positions, "BLOCK_BITS", 5)
    assert (
        set(read_records(spark, str(tmp_path), "*.csv").drop("fields").collect())
        == whole_file_records
    )


def test_large_line_file_is_written_and_read_in_parallel(
    spark, tmp_path, settings, tiny_blocks
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5003).selectExpr(
        "IF(id < 5000, 'long.csv', 'short.csv') AS file", "id % 5000 AS id"
    )
    output_dir = str(tmp_path / "lines")
    write_lines(
        df.orderBy(F.hash("id")),
        output_dir,
        ["file"],
        "id",
        F.col("id"),
        lines_per_part=500,
    )
    assert read_file_lines(output_dir) == {
        "long.csv": [str(line) for line in range(5000)],
        "short.csv": ["0", "1", "2"],
    }
    assert len(list(Path(output_dir).glob("file=long.csv/part-*"))) > 4
    assert len(list(Path(output_dir).glob("file=short.csv/part-*"))) == 1
    expected = [(row.file, row.id, str(row.id)) for row in df.collect()]
    assert sorted(read_lines(spark, output_dir, ["file"]).collect()) == expected


def test_small_file_writes_are_distributed_across_tasks(spark, tmp_path):
    df = spark.range(128).selectExpr("string(id % 64) AS file", "id")
    write_lines(df, str(tmp_path / "lines"), ["file"], "id", F.col("id"))
    assert read_file_lines(tmp_path / "lines") == {
        str(file): [str(file), str(file + 64)] for file in range(64)
    }
    task_ids = [
        part.name.split("-")[1] for part in (tmp_path / "lines").rglob("part-*")
    ]
    assert len(task_ids) == 64
    assert max(map(task_ids.count, task_ids)) <= 16


def test_line_order_is_preserved_with_special_file_names(spark, tmp_path):
    names = ["", "007", "a/b=c", "tést 1+%.csv", "_hidden"]
    rows = [
        (name, position, text)
        for name in names
        for position, text in [(30, "a\r\nb"), (10, None), (20, ""), (40, None)]
    ]
    df = spark.createDataFrame(rows, "file string, place int, text string")
    write_lines(df, str(tmp_path / "lines"), ["file"], "place", F.col("text"))
    expected = [
        (name, line_no, text)
        for name in names
        for line_no, text in enumerate(["", "", "a  b", ""])
    ]
    assert sorted(
        read_lines(spark, str(tmp_path / "lines"), ["file"]).collect()
    ) == sorted(expected)


def test_read_lines_supports_plain_text_files(spark, tmp_path):
    (tmp_path / "tree").mkdir()
    (tmp_path / "tree" / "test 1+1.csv").write_bytes(b"0.5\r\n\r\n1")
    lines = read_lines(spark, str(tmp_path), ["model", "file"]).collect()
    assert sorted(lines) == [
        ("tree", "test 1+1.csv", line_no, text)
        for line_no, text in enumerate(["0.5", "", "1"])
    ]
