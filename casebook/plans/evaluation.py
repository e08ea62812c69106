"""Jobs that evaluate the models in the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators.classification import (
    build_bounded_threshold_table,
    classifier_summary,
    confusion_at_best_f1,
    roc_points,
    build_threshold_table,
    filter_valid_scores,
)
from casebook.operators.regression import (
    compute_calibration_bins,
    compute_regression_metrics,
    compute_score_drift,
)
from casebook.sources.tables import read_table
from casebook.warehouse.analytic import with_region
from casebook.warehouse.star import FACTS, LOCATION, read_exported_tables

_MODEL = ["model_name"]


def _read_prediction_log(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log").filter(F.col("task") == task)


def _read_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(_read_prediction_log(spark, data_dir, "classification"))


def _summarize_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier_summary(
        build_threshold_table(_read_classifier_scores(spark, data_dir), _MODEL), _MODEL
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's true and false positives at every distinct score threshold."""
    return roc_points(
        build_threshold_table(_read_classifier_scores(spark, data_dir), _MODEL), _MODEL
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's exact ROC AUC, or null if only one class is present."""
    return _summarize_classifiers(spark, data_dir).select(
        *_MODEL, "n_positive", "n_negative", "auc"
    )


def best_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's best F1 score, its threshold and accuracy metrics.

    Accuracy is reported at the best-F1 threshold, at its maximum and at a threshold of 0.5.
    """
    accuracy_columns = ["accuracy_at_f1", "best_accuracy", "accuracy_at_half"]
    return _summarize_classifiers(spark, data_dir).select(
        *_MODEL, "n", "best_f1", "f1_threshold", *accuracy_columns
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's confusion matrix at its best-F1 threshold."""
    return confusion_at_best_f1(_summarize_classifiers(spark, data_dir), _MODEL)


def approx_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each classifier's ROC AUC and best F1 within 0.005 from a bounded threshold set."""
    thresholds = build_bounded_threshold_table(
        _read_classifier_scores(spark, data_dir), _MODEL
    )
    summary = classifier_summary(thresholds, _MODEL)
    return summary.select(*_MODEL, "n", "auc", "best_f1", "f1_threshold")


def probability_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's calibration metrics per probability bin (width 0.1) and overall."""
    return compute_calibration_bins(_read_classifier_scores(spark, data_dir), _MODEL)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE and R-squared for each regression model."""
    return compute_regression_metrics(
        _read_prediction_log(spark, data_dir, "regression"), _MODEL
    )


def model_quality_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's ROC AUC and Brier score by warehouse region for error analysis."""
    group_cols = [*_MODEL, "region_txt"]
    scores = with_region(
        _read_classifier_scores(spark, data_dir),
        read_exported_tables(spark, data_dir, FACTS, LOCATION),
    )
    summary = classifier_summary(build_threshold_table(scores, group_cols), group_cols)
    return summary.select(*group_cols, "n", "n_positive", "auc", "mse")


def weekly_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's weekly error and score drift to indicate when to retrain."""
    week_start = F.trunc(F.col("scored_at").cast("date"), "week")
    return compute_score_drift(
        _read_classifier_scores(spark, data_dir).withColumn("week", week_start),
        _MODEL,
        "week",
    )
