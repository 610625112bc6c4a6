"""Tests for the text models. The plots defined here are synthetic test data."""

import os
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelwright.models.bags import BagOfWordsBatch
from reelwright.models.passes import (
    ROWS_PER_TASK_SETTING,
    average_over_tasks,
    partition_for_training,
)
from reelwright.models.text import LogisticHeads, TextModel, HashingTokenizer, fit_heads
from reelwright.plans import text_models
from reelwright.plans.answers_sql import ENRICH_PLOTS_AWARDS
from tests.support import (
    collect_by_key,
    call,
    get_column,
    copy_data_dir,
    expected_lines,
    read_file_lines,
    accuracy_gain_over_majority_baseline,
    run_sql,
    read_table_rows,
    title,
    write_tables,
)


def get_plots_by_row_id(data_dir: str) -> dict[int, str | None]:
    return {
        row["row_id"]: row["plot"] for row in run_sql(data_dir, ENRICH_PLOTS_AWARDS)
    }


@pytest.mark.parametrize(
    "plots", [["A  Plot", "<|endoftext|> 🎬", "", None], ["a " * 126, "a " * 127, "!"]]
)
def test_tokenize_plots_matches_reference_tokenizer(spark, tmp_path, plots):
    titles = [title(i, tconst=str(i)) for i in range(len(plots))]
    completions = [
        call(i, tconst=str(i), task="plot", answer=plot) for i, plot in enumerate(plots)
    ]
    result_df = text_models.tokenize_plots(
        spark, write_tables(tmp_path, titles=titles, completions=completions)
    )

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    tokenizer.encode_special_tokens = True
    token_ids = [
        tokenizer.encode(plot or "", add_special_tokens=False).ids for plot in plots
    ]
    sequences = [[49406, *ids[:126], 49407] for ids in token_ids]
    paddings = [
        [0] * (max(map(len, sequences)) - len(sequence)) for sequence in sequences
    ]
    assert sorted(result_df.collect()) == [
        (
            i,
            len(sequence),
            len(ids) > 126,
            sequence + padding,
            [1] * len(sequence) + padding,
        )
        for i, (ids, sequence, padding) in enumerate(
            zip(token_ids, sequences, paddings)
        )
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(7, 2))
    labels = rng.integers(2, size=(4, 2))
    batch = BagOfWordsBatch(
        pa.array([[0, 3], None, [3, 1, 4], []], pa.list_(pa.int32()))
    )

    def compute_loss(params):
        logits = LogisticHeads(params).logits(batch.pool(params))
        return np.sum(np.logaddexp(0, logits) - labels * logits)

    model = LogisticHeads(weights)
    pooled = batch.pool(weights)
    pooled_grad, head_grad = model.gradients(
        pooled, model.probabilities(pooled) - labels
    )
    gradient = np.zeros_like(weights)
    tokens, token_grad = batch.spread(pooled_grad)
    gradient[tokens], gradient[-len(head_grad) :] = token_grad, head_grad
    perturbations = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    numerical_grad = [
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
        for delta in perturbations
    ]
    assert gradient.ravel() == pytest.approx(numerical_grad, abs=1e-6)


def test_task_results_are_weighted_by_row_count(spark):
    def scale_by_mean_id(weights, batches):
        ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        return weights * np.mean(ids or 0)

    skewed_df = spark.range(1000, numPartitions=5).filter("id < 230")
    assert average_over_tasks(
        skewed_df, np.array([[1.0], [0.0]]), scale_by_mean_id, 64
    ).ravel() == pytest.approx([114.5, 0])


def test_long_text_is_truncated_only_when_max_words_is_set(spark):
    labels_df = spark.range(400).selectExpr("id % 2 = 0 AS label")
    texts_df = labels_df.selectExpr(
        "label", "repeat('so ', 500) || IF(label, 'GOOD', 'bad') AS text"
    )

    def get_scores_by_label(tokenizer):
        heads = fit_heads(
            texts_df.withColumn("tokens", tokenizer.tokens(F.col("text"))), tokenizer
        )
        return dict(
            texts_df.select(
                "label", TextModel(tokenizer, heads).score(spark, F.lower("text"))
            ).collect()
        )

    full_scores = get_scores_by_label(HashingTokenizer())
    truncated_scores = get_scores_by_label(HashingTokenizer(max_words=128))
    assert full_scores[False] < 0.4 and full_scores[True] > 0.6
    assert truncated_scores[False] == truncated_scores[True]


def test_classifier_beats_baseline_without_label_leakage(
    spark, sample_dir, flipped_dir, held_out
):
    rows = collect_by_key(text_models.text_classifier_holdout(spark, sample_dir))
    assert {key for key, row in rows.items() if row.is_holdout} == held_out.keys()
    assert accuracy_gain_over_majority_baseline(held_out, get_column(rows, "p")) > 0.1
    assert get_column(
        collect_by_key(text_models.text_classifier_holdout(spark, flipped_dir)), "p"
    ) == get_column(rows, "p")


def test_replica_scores_are_correlated_but_not_identical(spark, exam_dir, held_out):
    rows = (
        text_models.text_classifier_replicas(spark, exam_dir)
        .orderBy("row_id")
        .collect()
    )
    replica_scores = [
        {row.row_id: row.p for row in rows if row.replica_no == replica_no}
        for replica_no in (1, 2, 3, 4)
    ]
    assert len(rows) == 4 * len(read_table_rows(exam_dir, "titles"))
    assert all(
        accuracy_gain_over_majority_baseline(held_out, scores) > 0.1
        for scores in replica_scores
    )
    for a, b in combinations(replica_scores, 2):
        assert 0.5 < np.corrcoef(list(a.values()), list(b.values()))[0, 1] < 0.999


def test_out_of_fold_scores_are_independent_of_own_fold_labels(
    spark, sample_dir, tmp_path
):
    rows = collect_by_key(text_models.out_of_fold_text_scores(spark, sample_dir))
    assert (
        accuracy_gain_over_majority_baseline(
            get_column(rows, "label"), get_column(rows, "p")
        )
        > 0.1
    )
    fold_sizes = Counter(row.fold_no for row in rows.values())
    assert sorted(fold_sizes) == [0, 1, 2, 3, 4] and max(
        fold_sizes.values()
    ) < 1.3 * min(fold_sizes.values())
    film_fold_pairs = [(row.tconst, row.fold_no) for row in rows.values() if row.tconst]
    assert len(set(film_fold_pairs)) == len(dict(film_fold_pairs))

    first_fold_ids = {key for key, row in rows.items() if row.fold_no == 0}
    titles = [
        {**row, "label": True} if row["row_id"] in first_fold_ids else row
        for row in read_table_rows(sample_dir, "titles")
    ]
    rescored_rows = collect_by_key(
        text_models.out_of_fold_text_scores(
            spark, copy_data_dir(sample_dir, tmp_path, titles=titles)
        )
    )
    assert {
        key for key in rows if rescored_rows[key].p == rows[key].p
    } == first_fold_ids


def test_learning_curve_final_epoch_matches_fully_trained_model(
    spark, sample_dir, held_out
):
    curve = sorted(text_models.text_learning_curve(spark, sample_dir).collect())
    scores = get_column(
        collect_by_key(
            text_models.text_classifier_holdout(
                spark, sample_dir, hashing=text_models.FULL_PLOT_HASHING
            )
        ),
        "p",
    )
    assert [row[:3] for row in curve] == [
        (epoch, len(scores) - len(held_out), len(held_out)) for epoch in (1, 2, 3)
    ]
    assert curve[2].log_loss < curve[0].log_loss < 0.693
    true_class_probs = np.array(
        [scores[key] if label else 1 - scores[key] for key, label in held_out.items()]
    )
    assert curve[2][3:] == pytest.approx(
        (-np.log(true_class_probs).mean(), (true_class_probs > 0.5).mean())
    )


def test_submission_writes_model_and_files_for_every_split(
    spark, exam_dir, held_out, outputs
):
    rows = collect_by_key(
        text_models.text_model_submission(spark, exam_dir, outputs.folder.path)
    )
    plots = get_plots_by_row_id(exam_dir)
    assert rows.keys() == plots.keys()
    assert accuracy_gain_over_majority_baseline(held_out, get_column(rows, "p")) > 0.1
    assert len({(plots[key] or "", row.p) for key, row in rows.items()}) == len(
        {plot or "" for plot in plots.values()}
    )
    assert read_file_lines(outputs.current("labels")) == expected_lines(
        exam_dir, get_column(rows, "prediction")
    )
    scores = {
        name: list(map(float, lines))
        for name, lines in read_file_lines(outputs.current("scores")).items()
    }
    assert scores == expected_lines(exam_dir, get_column(rows, "p"))
    assert collect_by_key(outputs.read_table("titles_without_plot")).keys() == {
        key for key in plots if plots[key] is None
    }
    assert (
        TextModel.load(spark, outputs.current("text_model")).hashing
        == text_models.FIXED_WINDOW_HASHING
    )


def test_partitions_scale_with_row_count_and_averaged_model_beats_baseline(
    spark, sample_dir, held_out, settings
):
    settings({ROWS_PER_TASK_SETTING: "100"})
    assert [
        partition_for_training(spark.range(n_rows), "id", n_rows).rdd.getNumPartitions()
        for n_rows in (0, 300, 3000)
    ] == [1, 3, 30]
    scores = get_column(
        collect_by_key(text_models.text_classifier_holdout(spark, sample_dir)), "p"
    )
    assert accuracy_gain_over_majority_baseline(held_out, scores) > 0.1
