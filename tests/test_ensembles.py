"""Tests for the ensemble jobs. The films and the language model client defined here are fake."""

import pytest

from reelwright.functions.tags import indicator_names
from reelwright.models.tabular import boosted_trees
from reelwright.outputs import OutputStore
from reelwright.plans import ensembles
from reelwright.plans.features import top_correlated_genres
from reelwright.plans.text_models import out_of_fold_text_scores
from tests.support import (
    collect_by_key,
    call,
    get_column,
    copy_data_dir,
    expected_lines,
    read_file_lines,
    hidden_ids,
    accuracy_gain_over_majority_baseline,
    read_table_rows,
    write_tables,
)


def test_end_to_end_beats_baseline_and_restarts_from_stored_answers(
    spark, exam_dir, held_out, tmp_path, outputs
):
    rows = collect_by_key(
        ensembles.classify_end_to_end(spark, exam_dir, outputs.folder.path)
    )
    assert rows.keys() == hidden_ids(exam_dir)
    assert (
        accuracy_gain_over_majority_baseline(held_out, get_column(rows, "score")) > 0.15
    )
    assert all(
        row.score == 0.5 * row.p_text + 0.5 * row.p_tree for row in rows.values()
    )
    assert all(row.prediction == str(row.score > 0.5) for row in rows.values())
    assert read_file_lines(outputs.current("labels")) == expected_lines(
        exam_dir, get_column(rows, "prediction")
    )
    assert all(
        lines == list(range(len(lines)))
        for lines in expected_lines(exam_dir, get_column(rows, "line_no")).values()
    )

    # The saved classifier reproduces the same scores and files without any training rows.
    unlabelled = [
        row for row in read_table_rows(exam_dir, "titles") if row["row_id"] in rows
    ]
    unlabelled_dir = copy_data_dir(exam_dir, tmp_path / "hidden", titles=unlabelled)
    scoring_store = OutputStore(spark, tmp_path / "scoring")
    assert (
        collect_by_key(
            ensembles.score_titles(
                spark,
                unlabelled_dir,
                scoring_store.folder.path,
                model_dir=outputs.folder.path,
            )
        )
        == rows
    )
    assert read_file_lines(scoring_store.current("labels")) == read_file_lines(
        outputs.current("labels")
    )

    # Scores are reproducible without the old call log or the other unlabelled rows. A new film's plot is picked up.
    titles = [
        row
        for row in read_table_rows(exam_dir, "titles")
        if row["row_id"] in held_out or row["row_id"] not in rows
    ]
    plots = dict(outputs.read_table("answers").select("tconst", "plot").collect())
    source_row = next(
        row
        for row in unlabelled
        if row["row_id"] in held_out and plots.get(row["tconst"])
    )
    rerun_dir = write_tables(
        tmp_path / "later",
        titles=[*titles, {**source_row, "row_id": -1, "tconst": "new"}],
        film_catalog=read_table_rows(exam_dir, "film_catalog"),
        completions=[
            call(1, tconst="new", task="plot", answer=plots[source_row["tconst"]])
        ],
    )
    rerun_rows = collect_by_key(
        ensembles.classify_end_to_end(spark, rerun_dir, outputs.folder.path)
    )
    assert rerun_rows.pop(-1).p_text == rerun_rows[source_row["row_id"]].p_text
    assert get_column(rerun_rows, "score") == pytest.approx(
        {key: rows[key].score for key in held_out}, abs=1e-12
    )


def test_end_to_end_runs_from_csv_files_with_a_live_client(spark, tmp_path, outputs):
    def make_csv_line(i: int) -> str:
        return f'{i},tt{i},"{"Sün" if i % 2 else "Fog"}, part {i}",,\\N,1999,90,{i}.0'

    header = (
        ",tconst,primaryTitle,originalTitle,startYear,endYear,runtimeMinutes,numVotes"
    )
    files = {
        "train-1.csv": [
            f"{header},label",
            *(f"{make_csv_line(i)},{i % 2 == 1}" for i in range(100)),
        ],
        "test_new.csv": [
            header,
            make_csv_line(101),
            "cut,short",
            make_csv_line(104),
            make_csv_line(103),
        ],
        "testimonials.csv": [header, make_csv_line(1)],
        "catalog.csv": [
            "Year,Name,Kind",
            *(f'1999,"SUN, PART {i}",Comedy' for i in range(1, 105, 2)),
        ],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
    ensembles.classify_end_to_end(
        spark,
        "unused",
        outputs.folder.path,
        titles_dir=str(tmp_path),
        catalog_csv=str(tmp_path / "catalog.csv"),
        catalog_schema="release_year bigint, title string, genre string",
        client=lambda prompt, **kwargs: (
            "A bright tale" if "Sün" in prompt else "A dull tale"
        ),
        learner=boosted_trees(maxIter=2),
    )
    assert read_file_lines(outputs.current("labels")) == {
        "test_new.csv": ["True", "False", "False", "True"]
    }


def test_stacking_beats_baseline_and_uses_top_correlated_genres(
    spark, exam_dir, held_out, outputs
):
    rows = collect_by_key(
        ensembles.stacked_submission(spark, exam_dir, outputs.folder.path)
    )
    assert rows.keys() == hidden_ids(exam_dir)
    assert accuracy_gain_over_majority_baseline(held_out, get_column(rows, "p")) > 0.15
    assert read_file_lines(outputs.current("labels")) == expected_lines(
        exam_dir, get_column(rows, "prediction")
    )
    genres = [row.tag for row in top_correlated_genres(spark, exam_dir).collect()]
    assert outputs.read_report("model_inputs")[14:] == [
        *indicator_names(genres, "genre"),
        "p_text",
    ]


def test_holdout_labels_do_not_leak_into_stacking_predictions(
    spark, sample_dir, flipped_dir, tmp_path
):
    def compute_confusion_counts(data_dir: str) -> list[int]:
        ensembles.stacked_submission(
            spark, data_dir, tmp_path, learner=boosted_trees(maxIter=3)
        )
        return [
            cell["n_cases"]
            for cell in OutputStore(spark, tmp_path).read_report("holdout_report")[
                "confusion_matrix"
            ]
        ]

    counts = compute_confusion_counts(sample_dir)
    assert compute_confusion_counts(flipped_dir) == counts[2:] + counts[:2]


def test_stacking_trains_on_out_of_fold_scores(spark, sample_dir):
    correlations = collect_by_key(
        ensembles.stacked_input_correlations(spark, sample_dir), "input_name"
    )
    out_of_fold_corr = (
        out_of_fold_text_scores(spark, sample_dir)
        .selectExpr("corr(p, int(label))")
        .first()[0]
    )
    top_genre = top_correlated_genres(spark, sample_dir).first()
    assert len(correlations) == 22
    assert correlations["p_text"][1:] == pytest.approx((out_of_fold_corr, 1.0))
    assert correlations[
        indicator_names([top_genre.tag], "genre")[0]
    ].with_label == pytest.approx(top_genre.correlation)
