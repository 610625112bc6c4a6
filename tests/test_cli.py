import pytest

from reelwright.cli import main
from reelwright.jobs import JOBS
from reelwright.sources.csv_tables import read_csv


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("reelwright.cli.build_session", lambda master: spark)


def test_job_accepts_options_and_writes_parquet_or_csv(spark, awkward_dir, tmp_path):
    base_args = ["preview_rows", "--data", awkward_dir, "--start", "3", "--stop", "5"]
    main([*base_args, "--to-parquet", str(tmp_path / "parquet")])
    main([*base_args, "--to-csv", str(tmp_path / "csv")])
    for output_df in (
        spark.read.parquet(str(tmp_path / "parquet")),
        read_csv(spark, str(tmp_path / "csv")),
    ):
        assert sorted(row.pos for row in output_df.collect()) == [3, 4]


def test_structured_options_are_parsed_as_json(awkward_dir, outputs, capsys):
    options = ["--weights", '{"tree": 1.0}', "--cadence", '{"files_per_batch": 1}']
    main(
        [
            "stream_score_blend",
            "--data",
            awkward_dir,
            "--output",
            outputs.folder.path,
            *options,
        ]
    )
    assert "True" in capsys.readouterr().out
    assert (outputs.folder / "blended_scores_progress/commits/1").exists()


def test_every_job_has_a_help_page(capsys):
    for arguments in ([], *([name] for name in JOBS)):
        with pytest.raises(SystemExit) as exc_info:
            main([*arguments, "--help"])
        assert exc_info.value.code == 0
    assert "--landing-dir" in capsys.readouterr().out
