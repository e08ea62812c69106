"""Train models from recipes, and apply, save and load them."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain
from posixpath import join
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.concurrency import run_concurrently
from casebook.functions.numbers import finite_or_null
from casebook.models.binning import TargetStats, bin_edges, cached_blocks
from casebook.models.ensemble import Ensemble
from casebook.models.features import get_fill_values
from casebook.models.forest import Forest
from casebook.models.recipes import Recipe, TaskType
from casebook.sources.folders import read_json, write_json

_WITHOUT_EVIDENCE = {
    TaskType.PROBABILITY: 0.5,
    TaskType.NUMBER: 0.0,
    TaskType.CLASS: None,
}


def _impute_features(fills: Mapping[str, float]) -> Column:
    values = (
        F.coalesce(finite_or_null(F.col(c).cast("double")), F.lit(fill))
        for c, fill in fills.items()
    )
    return F.array(*values)


@dataclass(frozen=True)
class Model:
    """A fitted tree ensemble and the imputation value for each predictor, in feature order.

    A model trained on an empty dataset has no ``trees`` and predicts a constant.
    """

    task: TaskType
    fills: Mapping[str, float]
    trees: PipelineModel | None

    def predict(self, encoded: DataFrame) -> DataFrame:
        """Add ``predicted``: the probability of class 1, a class code or a regression estimate."""
        if self.trees is None:
            default_prediction = F.lit(_WITHOUT_EVIDENCE[self.task]).cast("double")
            return encoded.withColumn("predicted", default_prediction)
        scored_df = self.trees.transform(
            encoded.withColumn("features", _impute_features(self.fills))
        )
        return scored_df.select(
            *encoded.columns, F.col("prediction").alias("predicted")
        )

    def importances(self) -> dict[str, float]:
        """Return each predictor's share of the total split gain; all 0 if there are no splits."""
        if self.trees is None:
            return dict.fromkeys(self.fills, 0.0)
        return dict(zip(self.fills, self.trees.stages[-1].importances()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees together with the imputation values."""
        is_fitted = self.trees is not None
        if is_fitted:
            self.trees.stages[-1].save(path)
        metadata = {
            "task": self.task.value,
            "fills": dict(self.fills),
            "fitted": is_fitted,
        }
        write_json(spark, join(path, "model.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load a model written by :meth:`save`."""
        metadata = read_json(spark, join(path, "model.json"))
        trees = (
            PipelineModel([Ensemble.load(spark, path)]) if metadata["fitted"] else None
        )
        return cls(TaskType(metadata["task"]), metadata["fills"], trees)


def class_weights(n_rows: int, n_positive: int) -> list[float]:
    """Return balanced weights that give classes 0 and 1 half of the total weight each.

    The low-order bits are rounded off so that all sums of weights are exact. Summation order
    across tasks therefore cannot affect tie-breaking between splits.
    """
    step = math.ulp(8.0 * n_rows)
    return [
        round(n_rows / (2 * max(n, 1)) / step) * step
        for n in (n_rows - n_positive, n_positive)
    ]


class TrainingMetadata(NamedTuple):
    """Target statistics and per-predictor bin edges for a training set."""

    target: TargetStats
    edges: Mapping[str, Sequence[float]]


def _build_examples(recipe: Recipe, training: DataFrame) -> DataFrame:
    features = _impute_features(get_fill_values(recipe.predictors))
    return recipe.labelled(training).select(features.alias("features"), "actual")


def compute_training_metadata(
    recipe: Recipe, training: DataFrame
) -> TrainingMetadata | None:
    """Compute the metadata to fit on these predictors or a subset; ``None`` if there are no rows."""
    examples_df = _build_examples(recipe, training)
    actual = F.col("actual")
    aggregates = F.count("*"), F.count_if(actual == 1), F.max(F.abs(actual))
    n_rows, n_positive, max_abs_target = examples_df.agg(*aggregates).first()
    if n_rows == 0:
        return None
    target_stats = TargetStats(
        n_rows,
        max_abs_target,
        is_class=recipe.task is not TaskType.NUMBER,
        width=max(2, int(max_abs_target) + 1) if recipe.task is TaskType.CLASS else 1,
        class_weights=class_weights(n_rows, n_positive) if recipe.balanced else None,
    )
    predictors = get_fill_values(recipe.predictors)
    return TrainingMetadata(
        target_stats,
        dict(zip(predictors, bin_edges(examples_df, n_rows, len(predictors)))),
    )


def fit(
    recipe: Recipe, training: DataFrame, outline: TrainingMetadata | None = None
) -> Model:
    """Train a recipe's model on the labelled rows of the encoded ``training`` data.

    The result is deterministic regardless of cluster or input partitioning, even if a lost
    executor's partitions are recomputed during training. Fits on the same rows can share
    precomputed metadata via ``outline``, which saves each of them two passes over the data.
    """
    return _fit_on_same_rows([recipe], training, outline)[0]


def _fit_on_same_rows(
    recipes: Sequence[Recipe],
    training: DataFrame,
    outline: TrainingMetadata | None = None,
) -> list[Model]:
    """Fit recipes that share a task, target and predictors, binning the rows only once."""
    # Prefer a balanced recipe: its metadata covers the others and also includes the class weights.
    base_recipe = max(recipes, key=lambda recipe: recipe.balanced)
    spark = training.sparkSession
    fills = get_fill_values(base_recipe.predictors)
    outline = outline or compute_training_metadata(base_recipe, training)
    if outline is None:
        return [Model(recipe.task, fills, None) for recipe in recipes]
    edges = [outline.edges[name] for name in fills]
    models = []
    unweighted_stats = replace(outline.target, class_weights=None)
    with cached_blocks(
        _build_examples(base_recipe, training), unweighted_stats.n_rows, edges
    ) as blocks:
        for recipe in recipes:
            target_stats = outline.target if recipe.balanced else unweighted_stats
            trees = recipe.learner(**recipe.settings).fit(
                spark, blocks, target_stats, edges
            )
            models.append(Model(recipe.task, fills, PipelineModel([trees])))
    return models


def fit_all(recipes: Iterable[Recipe], training: DataFrame) -> dict[str, Model]:
    """Return the :func:`fit` result for each recipe by name. Different targets run concurrently."""
    recipes_by_name = {recipe.name: recipe for recipe in recipes}
    groups = {}
    for recipe in recipes_by_name.values():
        groups.setdefault((recipe.task, recipe.target, *recipe.predictors), []).append(
            recipe
        )
    fit_jobs = [
        partial(_fit_on_same_rows, group, training) for group in groups.values()
    ]
    models = chain(*run_concurrently(training.sparkSession, fit_jobs))
    models_by_name = {
        recipe.name: model for recipe, model in zip(chain(*groups.values()), models)
    }
    return {name: models_by_name[name] for name in recipes_by_name}


def fit_depths(
    recipe: Recipe, training: DataFrame, depths: Sequence[int]
) -> list[Model]:
    """Return the :func:`fit` result for each ``maxDepth`` in ``depths``.

    A forest is trained only once, since pruning the deepest trees yields the shallower ones.
    """
    if recipe.learner is not Forest:
        return [fit(recipe.tuned(maxDepth=depth), training) for depth in depths]
    deepest_model = fit(
        recipe.tuned(maxDepth=max(depths), prunable_to=depths), training
    )

    def prune_to_depth(depth: int) -> Model:
        if deepest_model.trees is None or depth == max(depths):
            return deepest_model
        trees = deepest_model.trees.stages[-1].pruned(
            Forest(**recipe.settings).numTrees, depth
        )
        return replace(deepest_model, trees=PipelineModel([trees]))

    return [prune_to_depth(depth) for depth in depths]
