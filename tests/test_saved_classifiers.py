"""Test saving classifiers and scoring with them after reloading, using synthetic files and a stub LLM client."""

import shutil

import pytest

from reelwright.models.tabular import boosted_trees
from reelwright.outputs import OutputStore
from reelwright.plans import ensembles
from reelwright.plans.score_files import ensemble_submission
from reelwright.plans.tabular_models import baseline_submission
from reelwright.streaming.labelling import stream_label_files
from tests.support import (
    collect_by_key,
    call,
    get_column,
    expected_lines,
    read_file_lines,
    delete_last_commit,
    hidden_ids,
    accuracy_gain_over_majority_baseline,
    title,
    write_tables,
)


@pytest.fixture(scope="module")
def saved_blend(spark, tmp_path_factory):
    """Save a blend trained on data where "bright" plots are highly rated; return (data_dir, model_dir, scores)."""
    titles = [
        title(row_id, tconst=f"tt{row_id}", label=row_id % 2 == 1)
        for row_id in range(100)
    ]
    titles += [
        title(row_id, tconst=f"tt{row_id}", split_name="test", file_name="test-1.csv")
        for row_id in (101, 102)
    ]
    plots = [
        call(i, tconst=f"tt{i}", task="plot", answer="bright" if i % 2 else "dull")
        for i in range(103)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("data"), titles=titles, completions=plots
    )
    model_dir = str(tmp_path_factory.mktemp("model"))
    return (
        data_dir,
        model_dir,
        collect_by_key(ensembles.score_with_saved_blend(spark, data_dir, model_dir)),
    )


def test_reloaded_blend_reproduces_original_scores(spark, saved_blend):
    _, model_dir, rows = saved_blend
    assert get_column(rows, "score") == pytest.approx(
        get_column(rows, "score_before"), abs=1e-12
    )
    assert read_file_lines(OutputStore(spark, model_dir).current("labels")) == {
        "test-1.csv": ["True", "False"]
    }


def test_missing_or_partially_saved_classifier_raises(spark, saved_blend, tmp_path):
    data_dir, model_dir, _ = saved_blend
    shutil.copytree(
        model_dir, tmp_path / "half", ignore=shutil.ignore_patterns("classifier.json")
    )
    for dir_name in ("half", "none"):
        with pytest.raises(FileNotFoundError):
            ensembles.score_titles(spark, data_dir, model_dir=str(tmp_path / dir_name))


def test_landing_files_are_labelled_exactly_once_after_crash(
    spark, saved_blend, tmp_path, outputs
):
    data_dir, model_dir, batch_scores = saved_blend
    (landing_dir := tmp_path / "landing").mkdir()

    def ingest_file(name: str, text: str, **options) -> list:
        (landing_dir / name).write_text(text)
        dirs = {"landing_dir": str(landing_dir), "model_dir": model_dir}
        return sorted(
            stream_label_files(
                spark, data_dir, outputs.folder.path, **dirs, **options
            ).collect()
        )

    def read_output(name: str):
        return spark.read.parquet(
            (outputs.folder / name).path, recursiveFileLookup=True
        )

    (landing_dir / "train-1.csv").write_text("h\n0,tt1,,,,,,,True\n")
    first_run = ingest_file(
        "test-1.csv", "h\n0,tt101,,,,,,\n\ncut,short\n1,tt102,,,,,,\n"
    )
    assert [(row.line_no, row.score) for row in first_run] == [
        (0, batch_scores[101].score),
        (2, batch_scores[102].score),
    ]
    delete_last_commit(outputs.folder.path)
    second_run = ingest_file(
        "validation-1.csv",
        "h\n0,,New,,,,,\n1,tt102,,,,,,",
        client=lambda prompt, **settings: "bright",
    )
    assert second_run[:2] == first_run and [row.score for row in second_run[2:]] == [
        row.score for row in first_run
    ]
    assert read_output("model_replies").count() == 2
    labels = [
        read_file_lines(path)
        for path in outputs.commits("label_files").paths().values()
    ]
    assert labels == [
        {"test-1.csv": ["True", "", "False"]},
        {"validation-1.csv": ["True", "False"]},
    ]
    assert read_output("rejected_records").collect() == [("test-1.csv", 1, "cut,short")]


def test_labels_come_from_best_of_four_saved_approaches(
    spark, sample_dir, flipped_dir, held_out, outputs
):
    def compare_approaches(data_dir: str, output_dir: str | None = None) -> dict:
        rows = ensembles.choose_best_submission(
            spark, data_dir, output_dir, learner=boosted_trees(maxIter=3)
        ).collect()
        names = sorted({row.approach for row in rows})
        return {
            name: {row.row_id: row for row in rows if row.approach == name}
            for name in names
        }

    results = compare_approaches(sample_dir, outputs.folder.path)
    assert list(results) == ["baseline", "blend", "stacked", "text"]
    n_correct = {
        name: sum(rows[key].prediction == held_out[key] for key in held_out)
        for name, rows in results.items()
    }
    best = max(n_correct, key=n_correct.get)
    for name, rows in results.items():
        assert rows.keys() == hidden_ids(sample_dir) | held_out.keys()
        assert (
            accuracy_gain_over_majority_baseline(held_out, get_column(rows, "p")) > 0.05
        )
        assert {(row.accuracy, row.is_best) for row in rows.values()} == {
            (n_correct[name] / len(held_out), name == best)
        }
        rescored = collect_by_key(
            ensembles.score_titles(
                spark, sample_dir, model_dir=outputs.folder.path, approach=name
            )
        )
        assert get_column(rescored, "score") == {key: rows[key].p for key in rescored}
    labels = {
        key: str(row.prediction)
        for key, row in results[best].items()
        if not row.is_holdout
    }
    assert read_file_lines(outputs.current("labels")) == expected_lines(
        sample_dir, labels
    )
    for name, rows in compare_approaches(flipped_dir).items():
        assert get_column(rows, "p") == pytest.approx(
            get_column(results[name], "p"), abs=1e-12
        )


@pytest.mark.parametrize(
    "job",
    [
        ensembles.classify_end_to_end,
        ensembles.stacked_submission,
        baseline_submission,
        ensemble_submission,
    ],
)
def test_train_rows_produce_empty_lines_in_mixed_split_file(
    spark, tmp_path, outputs, job
):
    splits = ["train", "test", "test", "train"]
    titles = [
        title(9),
        *(
            title(i, file_name="mixed.csv", split_name=split)
            for i, split in enumerate(splits)
        ),
    ]
    lines = [
        {"model_name": "tree", "file_name": "mixed.csv", "line_no": i, "line_text": "0"}
        for i in range(4)
    ]
    options = {"weights": {"tree": 1.0}} if job is ensemble_submission else {}
    job(
        spark,
        write_tables(tmp_path / "data", titles=titles, score_lines=lines),
        outputs.folder.path,
        **options,
    )
    assert read_file_lines(outputs.current("labels")) == {
        "mixed.csv": ["", "False", "False", ""]
    }
    assert options or outputs.read_report("training_report")["is_untrained"]
