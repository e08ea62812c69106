"""Tree depth tuning and feature selection for classifiers, based on holdout ROC AUC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.concurrency import run_concurrently
from casebook.models.recipes import Recipe
from casebook.models.training import Model, fit, fit_depths, compute_training_metadata
from casebook.operators.classification import classifier_summary, build_threshold_table
from casebook.operators.correlation import pearson_pairs
from casebook.operators.sampling import assign_fold
from casebook.sources.scratch import pin


def compute_roc_auc(scores_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the row count and exact ROC AUC of each group."""
    return classifier_summary(
        build_threshold_table(scores_df, group_cols), group_cols
    ).select(*group_cols, "n", "auc")


def score_out_of_fold(
    recipe: Recipe,
    encoded_df: DataFrame,
    key: Column,
    depths: Sequence[int],
    n_folds: int,
) -> DataFrame:
    """Score every labelled row at each ``max_depth``, using a model fitted on the other folds."""
    folds_df = encoded_df.withColumn("fold", assign_fold(key, n_folds))

    def score_fold(fold: int) -> DataFrame:
        is_held_out = F.col("fold") == fold
        models = fit_depths(recipe, folds_df.filter(~is_held_out), depths)
        validation_df = recipe.labelled(folds_df.filter(is_held_out))
        scored_dfs = (
            model.predict(validation_df).withColumn(
                "max_depth", F.lit(depth).cast("bigint")
            )
            for depth, model in zip(depths, models)
        )
        # Materialise per fold so each model is sent only to the tasks that score with it.
        return pin(reduce(DataFrame.union, scored_dfs).drop(*recipe.predictors))

    fold_jobs = [partial(score_fold, fold) for fold in range(n_folds)]
    # Limit concurrency because each fit caches its own copy of the rows.
    fold_scores = run_concurrently(encoded_df.sparkSession, fold_jobs, at_once=3)
    return reduce(DataFrame.unionByName, fold_scores)


@dataclass(frozen=True)
class EliminationStep:
    """One backward elimination step: the model fitted after removing ``dropped`` for ``reason``."""

    dropped: str | None
    reason: str | None
    recipe: Recipe
    model: Model
    auc: float | None
    accepted: bool = True


def select_predictor_to_drop(
    importances: Mapping[str, float], correlated_pairs: Sequence[tuple[str, str]]
) -> tuple[str, str]:
    """Return the next predictor to drop and the reason.

    Picks the less important predictor of the first correlated pair whose members both remain,
    falling back to the least important predictor overall.
    """
    for pair in correlated_pairs:
        if all(name in importances for name in pair):
            return min(pair, key=importances.get), "correlated"
    return min(importances, key=importances.get), "unimportant"


def compute_holdout_auc(
    recipe: Recipe, model: Model, holdout_df: DataFrame
) -> float | None:
    """Return a model's ROC AUC on encoded rows, or ``None`` unless both classes are present."""
    return compute_roc_auc(model.predict(recipe.labelled(holdout_df))).first().auc


def eliminate_predictors(
    recipe: Recipe,
    train_df: DataFrame,
    validation_df: DataFrame,
    min_correlation: float = 0.6,
    tolerance: float = 0.01,
) -> list[EliminationStep]:
    """Run backward elimination: drop one predictor at a time and refit until validation AUC falls.

    A drop is rejected if the AUC is more than ``tolerance`` below the best so far. If the predictor
    was dropped as correlated, it is restored and the search continues; otherwise the search ends.
    """
    abs_correlation = F.abs("r")
    pairs_df = pearson_pairs(train_df, recipe.predictors).filter(
        abs_correlation >= min_correlation
    )
    correlated_pairs = [
        (row.col_a, row.col_b)
        for row in pairs_df.orderBy(abs_correlation.desc()).collect()
    ]
    metadata = compute_training_metadata(recipe, train_df)
    model = fit(recipe, train_df, metadata)
    current = EliminationStep(
        None, None, recipe, model, compute_holdout_auc(recipe, model, validation_df)
    )
    steps = [current]
    while current.auc is not None and len(current.recipe.predictors) > 1:
        dropped, reason = select_predictor_to_drop(
            current.model.importances(), correlated_pairs
        )
        reduced_recipe = current.recipe.without(dropped)
        model = fit(reduced_recipe, train_df, metadata)
        auc = compute_holdout_auc(reduced_recipe, model, validation_df)
        accepted = auc >= max(step.auc for step in steps) - tolerance
        steps.append(
            EliminationStep(dropped, reason, reduced_recipe, model, auc, accepted)
        )
        if accepted:
            current = steps[-1]
        elif reason == "correlated":
            correlated_pairs = [
                pair for pair in correlated_pairs if dropped not in pair
            ]
        else:
            break
    return steps
