"""Binary classification metrics for rows with an ``actual`` class and a ``predicted`` score.

Rows are first counted per distinct score. All metrics are derived from those counts using
distributed running totals, so they are exact and a single large group is not a bottleneck. A row
is predicted positive when its score is at least the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.operators.joins import Lookup, join_lookups
from casebook.operators.ordering import with_running_totals
from casebook.sources.scratch import pin


def filter_valid_scores(predictions: DataFrame) -> DataFrame:
    """Keep rows whose class is 0 or 1 and whose score is between 0 and 1."""
    return predictions.filter(
        F.col("actual").isin(0, 1) & F.col("predicted").between(0, 1)
    )


def _class_counts() -> list[Column]:
    actual = F.col("actual")
    return [
        F.count_if(actual == 1).alias("ones"),
        F.count_if(actual == 0).alias("zeros"),
    ]


def _add_cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    cumulative_df = with_running_totals(
        counts, [F.desc("threshold")], ["ones", "zeros"], by
    )
    return cumulative_df.withColumnsRenamed(
        {
            "running_ones": "tp",
            "running_zeros": "fp",
            "total_ones": "n_positive",
            "total_zeros": "n_negative",
        }
    )


def build_threshold_table(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and distinct score, as input for this module's metrics.

    ``ones`` and ``zeros`` count the rows at that ``threshold``, ``tp`` and ``fp`` those at or
    above it, and ``n_positive`` and ``n_negative`` those in the whole group.
    """
    grouped_by_score = scores.groupBy(*by, F.col("predicted").alias("threshold"))
    return _add_cumulative_counts(grouped_by_score.agg(*_class_counts()), by)


def build_bounded_threshold_table(
    scores: DataFrame, by: Sequence[str], bits: int = 10
) -> DataFrame:
    """Build a threshold table with at most ``2 ** (bits + 1) + 1`` rows per group for any input.

    Scores are binned at quantiles of the positive rows, and each quantile value gets its own bin.
    A bin between two quantiles then holds at most about ``2 ** -bits`` of the positives. This
    bounds the ROC AUC error by half that fraction and the best-F1 error by twice that fraction,
    regardless of the score or class distribution. The ``by`` columns must not be null.
    """
    n_bins = 2**bits
    fractions = F.expr(
        f"array({', '.join(f'{i / n_bins}D' for i in range(1, n_bins))})"
    )
    score = F.col("predicted")
    cut_points = F.concat(
        F.percentile_approx(score, fractions, 10 * n_bins), F.array(F.max(score))
    )
    cut_points_df = (
        scores.filter(F.col("actual") == 1).groupBy(*by).agg(cut_points.alias("cuts"))
    )
    binned_df = join_lookups(scores, Lookup(pin(cut_points_df), by)).withColumn(
        "below", F.lit(0)
    )
    n_cuts_below = F.col("below")
    # Unrolled binary search for the number of cut points below the score.
    for step in (2**bit for bit in range(bits, -1, -1)):
        exceeds_cut = F.get("cuts", n_cuts_below + (step - 1)) < score
        binned_df = binned_df.withColumn(
            "below", F.when(exceeds_cut, n_cuts_below + step).otherwise(n_cuts_below)
        )
    grouped_by_bin = binned_df.groupBy(
        *by, "below", F.get("cuts", n_cuts_below).eqNullSafe(score)
    )
    counts_df = grouped_by_bin.agg(F.min(score).alias("threshold"), *_class_counts())
    return _add_cumulative_counts(
        counts_df.select(*by, "threshold", "ones", "zeros"), by
    )


def roc_points(thresholds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ROC counts and rates at every threshold. A rate is null if its class is absent."""
    return thresholds.select(
        *by,
        "threshold",
        "tp",
        "fp",
        F.try_divide("tp", "n_positive").alias("tpr"),
        F.try_divide("fp", "n_negative").alias("fpr"),
    )


def classifier_summary(thresholds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class counts, ROC AUC, Brier score, best F1 and best accuracy per group.

    ``auc`` is the fraction of positive-negative pairs that are ranked correctly, with ties counted
    as one half. If several thresholds share the best F1, the highest is chosen.
    """
    threshold = F.col("threshold")
    ones = F.col("ones")
    zeros = F.col("zeros")
    tp, fp = F.col("tp"), F.col("fp")
    positives = F.col("n_positive")
    negatives = F.col("n_negative")
    accuracy = (tp + negatives - fp) / (positives + negatives)
    f1 = 2 * tp / (tp + fp + positives)
    best = F.max(
        F.struct(f1.alias("f1"), threshold, accuracy.alias("accuracy"), tp, fp)
    )
    n = F.sum(ones + zeros)
    concordant_pairs = F.sum(zeros * (tp - ones / 2))
    return thresholds.groupBy(*by).agg(
        n.alias("n"),
        F.sum(ones).alias("n_positive"),
        F.sum(zeros).alias("n_negative"),
        F.try_divide(concordant_pairs, F.sum(ones).cast("double") * F.sum(zeros)).alias(
            "auc"
        ),
        (F.sum(ones * (1 - threshold) ** 2 + zeros * threshold**2) / n).alias("mse"),
        best["f1"].alias("best_f1"),
        best["threshold"].alias("f1_threshold"),
        best["tp"].alias("tp_at_f1"),
        best["fp"].alias("fp_at_f1"),
        best["accuracy"].alias("accuracy_at_f1"),
        F.max(accuracy).alias("best_accuracy"),
        (F.sum(F.when(threshold >= 0.5, ones).otherwise(zeros)) / n).alias(
            "accuracy_at_half"
        ),
    )


def confusion_at_best_f1(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expand each :func:`classifier_summary` row into a confusion matrix, one row per actual class."""

    def build_confusion_row(
        actual_class: int, class_size: Column, predicted_positive: Column
    ) -> Column:
        predicted_negative = class_size - predicted_positive
        return F.struct(
            F.lit(actual_class).cast("bigint").alias("actual_class"),
            F.col("f1_threshold").alias("threshold"),
            predicted_negative.alias("called_0"),
            predicted_positive.alias("called_1"),
            F.try_divide(
                predicted_negative if actual_class else predicted_positive, class_size
            ).alias("error_rate"),
        )

    negative_row = build_confusion_row(0, F.col("n_negative"), F.col("fp_at_f1"))
    positive_row = build_confusion_row(1, F.col("n_positive"), F.col("tp_at_f1"))
    return summary.select(*by, F.inline(F.array(negative_row, positive_row)))
