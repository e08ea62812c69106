"""Regression, calibration and drift metrics over numeric ``actual`` and ``predicted`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.numbers import finite_or_null

OVERALL_BIN = -1


def _squared_error_metrics(actual: Column, predicted: Column) -> list[Column]:
    mse = F.avg((predicted - actual) ** 2)
    has_variance = F.min(actual) < F.max(actual)
    r2 = F.when(has_variance, 1 - F.try_divide(mse, F.var_pop(actual)))
    return [mse.alias("mse"), F.sqrt(mse).alias("rmse"), r2.alias("r2")]


def compute_regression_metrics(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute MSE, RMSE, MAE and R-squared per group, over rows where both values are finite.

    R-squared is null when the actual value is constant.
    """
    actual, predicted = (
        finite_or_null(F.col(name).cast("double")) for name in ("actual", "predicted")
    )
    is_valid = actual.isNotNull() & predicted.isNotNull()
    mse, rmse, r2 = _squared_error_metrics(F.when(is_valid, actual), predicted)
    return predictions.groupBy(*by).agg(
        F.count_if(is_valid).alias("n"),
        F.count_if(~is_valid).alias("n_skipped"),
        mse,
        rmse,
        F.avg(F.abs(predicted - actual)).alias("mae"),
        r2,
    )


def _score_bin(n_bins: int) -> Column:
    return F.least(F.floor(F.col("predicted") * n_bins), F.lit(n_bins - 1))


def compute_calibration_bins(
    scores: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compare predicted probabilities with 0/1 outcomes, per score bin and overall (``band`` -1)."""
    actual = F.col("actual")
    predicted = F.col("predicted")
    return (
        scores.withColumn(
            "band", F.explode(F.array(_score_bin(n_bins), F.lit(OVERALL_BIN)))
        )
        .groupBy(*by, "band")
        .agg(
            F.count("*").alias("n"),
            F.avg(predicted).alias("mean_predicted"),
            F.avg(actual).alias("positive_rate"),
            *_squared_error_metrics(actual, predicted),
        )
    )


def compute_score_drift(
    scores: DataFrame, by: Sequence[str], period: str, n_bins: int = 10
) -> DataFrame:
    """Compute error metrics and score distribution drift per group and ``period``.

    ``drift`` is the total variation distance, from 0 to 1, between the period's binned scores and
    the group's over all periods. The windows run over counts pre-aggregated by period and bin.
    """
    actual = F.col("actual")
    predicted = F.col("predicted")
    n = F.col("n")
    bin_totals = scores.groupBy(*by, period, _score_bin(n_bins).alias("band")).agg(
        F.count("*").alias("n"),
        F.sum(predicted).alias("mean_predicted"),
        F.sum(actual).alias("positive_rate"),
        F.sum((predicted - actual) ** 2).alias("mse"),
    )

    def count_over(*keys: str) -> Column:
        return F.sum(n).over(Window.partitionBy(*by, *keys))

    excess = F.greatest(
        n / count_over(period) - count_over("band") / count_over(), F.lit(0.0)
    )
    means = (
        (F.sum(c) / F.sum(n)).alias(c)
        for c in ("mean_predicted", "positive_rate", "mse")
    )
    metrics = F.sum(n).alias("n"), *means, F.sum("excess").alias("drift")
    return bin_totals.withColumn("excess", excess).groupBy(*by, period).agg(*metrics)
