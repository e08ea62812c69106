"""Model training and evaluation on a train/test split."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.models.features import features_from_incidents, encode_and_write
from casebook.models.recipes import Recipe, TaskType
from casebook.models.scoring import Scorer
from casebook.models.training import Model, fit, fit_all
from casebook.operators.classification import (
    classifier_summary,
    confusion_at_best_f1,
    roc_points,
    build_threshold_table,
)
from casebook.operators.dictionaries import decode_columns
from casebook.operators.rankings import count_by
from casebook.operators.regression import compute_regression_metrics
from casebook.operators.sampling import TEST, TRAIN, incident_key, split_label
from casebook.schema import EVENT_ID, ROW_ID
from casebook.sources.outputs import JobOutputs

# The ``eventid`` predictor is numeric. This column preserves the original string.
EVENT_TEXT = "eventid_text"
# Rows that share this key are always assigned to the same split and fold.
SPLIT_KEY = "split_key"


@dataclass(frozen=True)
class TrialResult:
    """A fitted model, its test metrics, and all labelled rows with their predictions.

    ``predicted`` is null on training rows.
    """

    model: Model
    metrics: Mapping[str, Any]
    predictions: DataFrame


def write_importances(models: Mapping[str, Model], outputs: JobOutputs) -> DataFrame:
    """Write each model's feature importances, ranked and scaled to a maximum of 1."""
    rows = []
    for model_name, model in models.items():
        importances = model.importances()
        max_importance = max(importances.values()) or 1.0
        ranked_predictors = sorted(
            importances, key=lambda predictor: (-importances[predictor], predictor)
        )
        for rank, predictor in enumerate(ranked_predictors, start=1):
            importance = importances[predictor]
            rows.append(
                (model_name, predictor, importance, importance / max_importance, rank)
            )
    schema = "model_name string, predictor string, importance double, scaled double, rank bigint"
    return outputs.write_rows("importances", rows, schema)


def _evaluate_regression(held_out: DataFrame, outputs: JobOutputs) -> dict[str, Any]:
    return compute_regression_metrics(held_out).drop("n_skipped").first().asDict()


def _evaluate_probabilities(held_out: DataFrame, outputs: JobOutputs) -> dict[str, Any]:
    thresholds_df = build_threshold_table(held_out)
    tables = outputs.write_all(
        {
            "roc_curve": roc_points(thresholds_df),
            "thresholds": classifier_summary(thresholds_df),
        }
    )
    outputs.write(
        "confusion_matrix", confusion_at_best_f1(tables["thresholds"].filter("n > 0"))
    )
    return tables["thresholds"].first().asDict() | _evaluate_regression(
        held_out, outputs
    )


def _evaluate_classes(held_out: DataFrame, outputs: JobOutputs) -> dict[str, Any]:
    confusion_df = outputs.write(
        "confusion_matrix", count_by(held_out, "actual", "predicted")
    )
    n_correct = F.sum(
        F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)
    )
    metric_cols = F.sum("n").alias("n"), F.try_divide(n_correct, F.sum("n")).alias(
        "accuracy"
    )
    return confusion_df.agg(*metric_cols).first().asDict()


_EVALUATORS = {
    TaskType.NUMBER: _evaluate_regression,
    TaskType.PROBABILITY: _evaluate_probabilities,
    TaskType.CLASS: _evaluate_classes,
}


@dataclass(frozen=True)
class Experiment:
    """A stored feature table and its dictionaries, with one train/test split shared by all models."""

    encoded: DataFrame
    dictionaries: DataFrame
    outputs: JobOutputs

    @classmethod
    def on_table(
        cls, features_df: DataFrame, key: Column, outputs: JobOutputs
    ) -> Experiment:
        """Encode a feature table, using ``key`` as the train/test split key."""
        return cls(
            *encode_and_write(features_df.withColumn(SPLIT_KEY, key), outputs), outputs
        )

    @classmethod
    def on_incidents(cls, incidents: DataFrame, outputs: JobOutputs) -> Experiment:
        """Encode cleaned incidents, keeping all records of an incident in the same split."""
        features_df = features_from_incidents(
            incidents, ROW_ID, F.col(EVENT_ID).alias(EVENT_TEXT)
        )
        return cls.on_table(features_df, incident_key(EVENT_TEXT), outputs)

    @classmethod
    def for_fitting(cls, incidents: DataFrame, outputs: JobOutputs) -> Experiment:
        """Like :meth:`on_incidents`, but omit the ID columns that link predictions to records."""
        features_df = features_from_incidents(
            incidents, incident_key().alias(SPLIT_KEY)
        )
        return cls.on_table(features_df, F.col(SPLIT_KEY), outputs)

    @classmethod
    def open(cls, outputs: JobOutputs) -> Experiment:
        """Load an experiment previously written to ``outputs``."""
        return cls(outputs.read("encoded"), outputs.read("dictionaries"), outputs)

    def side(self, split: str) -> DataFrame:
        """Return the ``'train'`` or ``'test'`` rows, with a ``split`` column added."""
        split_df = self.encoded.withColumn("split", split_label(F.col(SPLIT_KEY)))
        return split_df.filter(F.col("split") == split)

    def fit(self, recipe: Recipe) -> Model:
        """Fit a recipe on the training rows."""
        return fit(recipe, self.side(TRAIN))

    def fit_all(self, recipes: Iterable[Recipe]) -> dict[str, Model]:
        """Fit several recipes on the training rows, binning the rows once per target."""
        return fit_all(recipes, self.side(TRAIN))

    def run(self, recipe: Recipe, reload: bool = False) -> TrialResult:
        """Fit a recipe, score the test rows, and write the results under the recipe's name.

        Writes the ``model`` for :meth:`Scorer.load`, the predictions, importances and metrics,
        plus a confusion matrix for classifiers and a ROC curve for probability models.
        Class labels are decoded to strings. If ``reload`` is set, scoring uses the saved model.
        """
        outputs = self.outputs.section(recipe.name)
        model = self.fit(recipe)
        Scorer(model, self.dictionaries).save(outputs.path("model"), recipe.target)
        if reload:
            model = Scorer.load(outputs.spark, outputs.path("model")).model
        scored_df = model.predict(recipe.labelled(self.side(TEST)))
        combined_df = scored_df.unionByName(
            recipe.labelled(self.side(TRAIN)), allowMissingColumns=True
        )
        if recipe.task is TaskType.CLASS:
            combined_df = self._with_class_names(combined_df, recipe.target)
        predictions_df = outputs.write(
            "predictions", combined_df.drop(*recipe.predictors)
        )
        write_importances({recipe.name: model}, outputs)
        metrics = _EVALUATORS[recipe.task](
            predictions_df.filter(F.col("split") == TEST), outputs
        )
        outputs.report("metrics", **metrics)
        return TrialResult(model, metrics, predictions_df)

    def _with_class_names(self, df: DataFrame, target: str) -> DataFrame:
        label_cols = ["actual", "predicted"]
        target_dictionary = self.dictionaries.filter(F.col("column_name") == target)
        label_dictionaries = target_dictionary.withColumn(
            "column_name", F.explode(F.lit(label_cols))
        )
        codes_df = df.withColumns(
            {name: F.col(name).cast("bigint") for name in label_cols}
        )
        return decode_columns(codes_df, label_dictionaries, label_cols, fallback=None)
