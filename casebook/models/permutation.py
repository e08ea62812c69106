"""Permutation importance: the drop in a holdout metric when one predictor at a time is shuffled.

Split-based importance favours high-cardinality predictors, such as keys and dates, even if they
only help the model overfit. Permutation importance shows what the predictions actually depend on.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.draws import deterministic_uniform
from casebook.functions.text import string_array_literal
from casebook.models.recipes import Recipe, TaskType
from casebook.models.selection import compute_roc_auc
from casebook.models.training import Model
from casebook.operators.ordering import with_row_numbers
from casebook.operators.regression import compute_regression_metrics
from casebook.schema import ROW_ID, SEED
from casebook.sources.scratch import pin

_BASELINE_VARIANT = ""
# Beyond this many digits, floating-point sums vary with the summation order.
_LOSS_DIGITS = 12


class PermutationLoss(NamedTuple):
    """A model's metric on ``n_test`` rows, before and after one predictor is permuted."""

    predictor: str
    n_test: int
    baseline: float | None = None
    shuffled: float | None = None
    loss: float | None = None


def build_permuted_variants(
    df: DataFrame, predictors: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Return the original rows plus one copy per predictor, with the permuted column named in ``variant``.

    The n-th row by ``_id`` takes its value from the n-th row in a seeded random order. The
    permutation is global rather than per partition, and does not depend on the partitioning.
    """
    sort_key = deterministic_uniform(F.col(ROW_ID), seed, "permutation").alias("draw")
    keyed_df = df.select(sort_key, ROW_ID, F.struct(*predictors).alias("donor"))
    permuted_df = with_row_numbers(keyed_df, ["draw", ROW_ID], "place").select(
        "place", "donor"
    )
    joined_df = with_row_numbers(df, [ROW_ID], "place").join(permuted_df, "place")
    variant = F.col("variant")
    permuted_cols = {
        c: F.when(variant == c, F.col("donor")[c]).otherwise(F.col(c))
        for c in predictors
    }
    variants_df = joined_df.withColumn(
        "variant", F.explode(string_array_literal([_BASELINE_VARIANT, *predictors]))
    )
    return variants_df.withColumns(permuted_cols).drop("place", "donor")


def compute_permutation_losses(
    recipe: Recipe, model: Model, test_df: DataFrame
) -> list[PermutationLoss]:
    """Return each predictor's drop in ROC AUC (R-squared for regression), largest first.

    The metrics are ``None`` if the model has no fitted trees or the target is constant.
    """
    labelled_df = recipe.labelled(test_df).select(ROW_ID, "actual", *recipe.predictors)
    predictions_df = model.predict(
        build_permuted_variants(labelled_df, recipe.predictors)
    )
    scores_df = pin(predictions_df.select("variant", "actual", "predicted"))
    if recipe.task is TaskType.PROBABILITY:
        metrics_df = compute_roc_auc(scores_df, ["variant"]).select("variant", "auc")
    else:
        metrics_df = compute_regression_metrics(scores_df, ["variant"]).select(
            "variant", "r2"
        )
    metrics = dict(metrics_df.collect())
    n_test = labelled_df.count()
    if model.trees is None or (baseline := metrics.get(_BASELINE_VARIANT)) is None:
        return [PermutationLoss(name, n_test) for name in sorted(recipe.predictors)]
    losses = (
        PermutationLoss(
            name,
            n_test,
            baseline,
            metrics[name],
            round(baseline - metrics[name], _LOSS_DIGITS),
        )
        for name in recipe.predictors
    )
    return sorted(losses, key=lambda result: (-result.loss, result.predictor))
