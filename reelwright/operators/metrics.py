"""Binary classification metrics, computed for any number of models at once.

Inputs must have a non-null boolean ``label``. The ``group_cols`` columns identify each model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.functions.basics import record
from reelwright.functions.numbers import ratio_or_zero, total
from reelwright.operators.positions import sort_into_blocks

# Confusion matrix cell names, keyed by (actual, predicted) class.
CONFUSION_CELLS = {
    (0, 0): "true_neg",
    (0, 1): "false_pos",
    (1, 0): "false_neg",
    (1, 1): "true_pos",
}

_CLASS_SCORES = ("precision_score", "recall_score", "f1_score")


def confusion_counts(
    df: DataFrame, group_cols: Sequence[str], prediction: Column
) -> DataFrame:
    """Return one row per model with the four confusion matrix counts used by the metric expressions below."""
    actual = F.col("label").cast("int")
    predicted = prediction.cast("int")
    cells = [
        F.count_if((actual == a) & (predicted == p)).alias(name)
        for (a, p), name in CONFUSION_CELLS.items()
    ]
    return df.groupBy(*group_cols).agg(*cells)


def n_cases() -> Column:
    return F.expr(" + ".join(CONFUSION_CELLS.values()))


def accuracy() -> Column:
    return ratio_or_zero(F.col("true_pos") + F.col("true_neg"), n_cases())


def confusion_matrix_rows() -> Column:
    """Return the confusion matrix as an array of four structs with ``actual``, ``predicted`` and ``n_cases``."""
    return F.array(
        *(
            record(actual=a, predicted=p, n_cases=F.col(name))
            for (a, p), name in CONFUSION_CELLS.items()
        )
    )


def class_scores() -> dict[str, dict[str, Column]]:
    """Return precision, recall, F1 and support for classes ``0`` and ``1``, plus ``macro`` and ``weighted`` averages.

    A metric with a zero denominator is 0.
    """
    per_class = {}
    for label, other in ((0, 1), (1, 0)):
        tp = F.col(CONFUSION_CELLS[label, label])
        support = tp + F.col(CONFUSION_CELLS[label, other])
        n_predicted = tp + F.col(CONFUSION_CELLS[other, label])
        per_class[str(label)] = {
            "precision_score": ratio_or_zero(tp, n_predicted),
            "recall_score": ratio_or_zero(tp, support),
            "f1_score": ratio_or_zero(2 * tp, support + n_predicted),
            "support": support,
        }
    neg = per_class["0"]
    pos = per_class["1"]
    n_total = n_cases()
    macro = {name: (neg[name] + pos[name]) / 2 for name in _CLASS_SCORES}
    weighted = {
        name: ratio_or_zero(
            neg[name] * neg["support"] + pos[name] * pos["support"], n_total
        )
        for name in _CLASS_SCORES
    }
    return {
        **per_class,
        "macro": {**macro, "support": n_total},
        "weighted": {**weighted, "support": n_total},
    }


def classification_report_rows() -> Column:
    """Return ``class_scores`` as an array with one struct per ``report_row``."""
    return F.array(
        *(record(report_row=name, **scores) for name, scores in class_scores().items())
    )


def compute_holdout_metrics(df: DataFrame, prediction: Column) -> dict:
    """Collect one model's accuracy, confusion matrix and per-class metrics into a dict for reporting."""
    metrics_df = confusion_counts(df, [], prediction).select(
        n_cases().alias("n_cases"),
        accuracy().alias("accuracy"),
        confusion_matrix_rows().alias("confusion_matrix"),
        classification_report_rows().alias("class_scores"),
    )
    return metrics_df.first().asDict(recursive=True)


def score_metrics(
    df: DataFrame, group_cols: Sequence[str], score_col: str, **mean_exprs: Column
) -> DataFrame:
    """Return one row per model with ``n_cases``, the exact ``roc_auc``, and the mean of each of ``mean_exprs``.

    ``roc_auc`` is the fraction of (positive, negative) pairs in which the positive scores higher, with
    ties counting half. It is null if a class is missing. Pairs are never materialized: rows are
    aggregated by score, and the distinct scores are sorted into blocks. Pairs within a block are
    counted with a running total, and pairs across blocks from the block totals.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("n_true", "n_false", *mean_exprs)]

    def count_concordant_pairs(
        counts_df: DataFrame, keys: Sequence[str], order: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        negatives_below = F.coalesce(
            F.sum("n_false").over(window).cast("double"), F.lit(0.0)
        )
        concordant_df = counts_df.withColumn(
            "wins", F.col("wins") + F.col("n_true") * negatives_below
        )
        return concordant_df.groupBy(*keys).agg(F.sum("wins").alias("wins"), *sum_exprs)

    per_score_df = df.groupBy(*group_cols, score_col).agg(
        F.count_if("label").alias("n_true"),
        F.count_if(~F.col("label")).alias("n_false"),
        *(
            F.sum(value.cast("double")).alias(name)
            for name, value in mean_exprs.items()
        ),
    )
    blocked_df = sort_into_blocks(per_score_df, [*group_cols, score_col]).withColumn(
        "wins", F.col("n_true") * 0.5 * F.col("n_false")
    )
    n_total = F.col("n_true") + F.col("n_false")
    return count_concordant_pairs(
        count_concordant_pairs(blocked_df, [*group_cols, "block"], score_col),
        group_cols,
        "block",
    ).select(
        *group_cols,
        n_total.alias("n_cases"),
        *((F.col(name) / n_total).alias(name) for name in mean_exprs),
        F.try_divide("wins", F.col("n_true").cast("double") * F.col("n_false")).alias(
            "roc_auc"
        ),
    )


def threshold_counts(df: DataFrame, group_cols: Sequence[str], p: Column) -> DataFrame:
    """Return confusion counts per model at each ``threshold_pct`` from 0 to 100, predicting positive at or above it.

    Rows are aggregated once by the highest threshold they meet, so the sweep runs on only 101 buckets.
    """
    nearest_pct = F.rint(p * 100)
    highest_passed = (nearest_pct - (p < nearest_pct / 100).cast("int")).cast("int")
    counts_df = df.groupBy(
        *group_cols, "label", highest_passed.alias("highest_passed")
    ).count()
    thresholds_df = counts_df.withColumn(
        "threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100)))
    )
    actual = F.col("label").cast("int")
    predicted = F.expr("int(highest_passed >= threshold_pct)")
    cells = [
        total("count", (actual == a) & (predicted == b)).alias(name)
        for (a, b), name in CONFUSION_CELLS.items()
    ]
    return thresholds_df.groupBy(*group_cols, "threshold_pct").agg(*cells)
