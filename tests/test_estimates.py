"""Tests that approximate jobs stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from casebook.operators import classification, sketches
from casebook.plans import evaluation, evaluation_sql, quality
from casebook.plans.shared_sql import CLEAN_SUBQUERY, integer
from casebook.schema import SOURCE_DATA_COLUMNS
from tests.helpers import assert_rows_equal, run_duckdb_query


def test_approx_distinct_counts_within_error_bound(spark, data_dir):
    count_exprs = ", ".join(
        f"count(DISTINCT nullif({name}, ''))" for name in SOURCE_DATA_COLUMNS
    )
    subquery = f"(SELECT *, coalesce({integer('iyear')}, 0) AS year FROM incidents)"
    sql = f"SELECT year, {count_exprs} FROM {subquery} GROUP BY ROLLUP (year) HAVING count(*) > 0"
    exact = {
        (name, year): n
        for year, *row in run_duckdb_query(data_dir, sql)
        for name, n in zip(SOURCE_DATA_COLUMNS, row)
    }
    estimates = quality.approx_distinct_values(spark, data_dir).collect()
    assert {row[:2]: row.estimate for row in estimates} == pytest.approx(
        exact, rel=0.05
    )


def test_distinct_estimates_ignore_duplicates_and_partitioning(spark):
    def estimate(df):
        return sketches.estimate_distinct_counts(df, ["text"], F.col("year"))

    input_df = spark.range(0, 90_000, numPartitions=1).selectExpr(
        "id % 2 AS year", "hex(id) AS text"
    )
    assert_rows_equal(
        estimate(input_df.union(input_df).repartition(5)), estimate(input_df)
    )
    assert estimate(input_df).agg(F.sum("estimate")).first()[0] == pytest.approx(
        180_000, rel=0.05
    )


def test_approx_quartiles_within_rank_error_bound(spark, data_dir):
    estimates = quality.approx_quartiles(spark, data_dir).collect()
    assert len(estimates) == 27
    for column, quantile, n, estimate in estimates:
        values = np.array(
            run_duckdb_query(data_dir, f"SELECT {column}::DOUBLE FROM {CLEAN_SUBQUERY}")
        ).ravel()
        assert n == len(values)
        if n == 0:
            assert estimate is None
        else:
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.001) * n + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * n - 1


def test_approx_frequent_values_within_error_bound(spark, data_dir):
    columns = quality.OPEN_ENDED_COLUMNS
    rows = run_duckdb_query(data_dir, f"SELECT {', '.join(columns)} FROM incidents")
    exact = Counter(
        (name, value) for row in rows for name, value in zip(columns, row) if value
    )
    estimates = {
        r[:2]: r.estimate
        for r in quality.approx_frequent_values(spark, data_dir).collect()
    }
    assert {value for value, n in exact.items() if n >= 0.005 * len(rows)} <= set(
        estimates
    )
    for value, estimate in estimates.items():
        assert exact[value] >= 0.003 * len(rows)
        assert abs(estimate - exact[value]) <= 0.001 * len(rows)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    text_expr = "CASE WHEN id % 200 = 0 THEN 'often' WHEN id % 350 = 1 THEN 'seldom' ELSE hex(id) END"
    input_df = spark.range(400_000).select(F.expr(text_expr).alias("text"))
    ((_, value, estimate),) = sketches.find_frequent_values(
        input_df, ["text"]
    ).collect()
    assert (value, estimate) == ("often", pytest.approx(2000, abs=400))


def test_approx_classifier_metrics_within_error_bound(spark, data_dir):
    exact_sql = f"({evaluation_sql.ROC_AUC}) NATURAL JOIN ({evaluation_sql.BEST_THRESHOLD_METRICS})"
    expected = run_duckdb_query(
        data_dir, f"SELECT model_name, n, auc, best_f1 FROM {exact_sql} ORDER BY 1"
    )
    estimates = sorted(evaluation.approx_classifier_metrics(spark, data_dir).collect())
    assert [row[:4] for row in estimates] == [
        pytest.approx(row, abs=0.005) for row in expected
    ]


@pytest.mark.parametrize(
    ("positive_share", "spread"), [(0.5, 0.05), (0.002, 1e-9), (0.99, 1e-9)]
)
def test_bounded_thresholds_with_concentrated_scores_and_class_imbalance(
    spark, positive_share, spread
):
    rng = np.random.default_rng(5)
    actual = rng.random(60_000) < positive_share
    predicted = 0.5 + spread * rng.normal(2 * actual)
    scores_df = spark.createDataFrame(
        pd.DataFrame({"actual": actual * 1.0, "predicted": predicted})
    )
    thresholds_df = classification.build_bounded_threshold_table(
        scores_df.withColumn("m", F.lit("m")), ["m"]
    )
    n_cut_points = 2**10
    assert thresholds_df.count() <= n_cut_points + (n_cut_points + 1)
    estimate = classification.classifier_summary(thresholds_df).first()
    exact = classification.classifier_summary(
        classification.build_threshold_table(scores_df)
    ).first()
    predicted_positive = predicted >= estimate.f1_threshold
    true_f1 = (
        2
        * (predicted_positive & actual).sum()
        / (predicted_positive.sum() + actual.sum())
    )
    assert estimate.auc == pytest.approx(exact.auc, abs=0.005)
    assert [estimate.best_f1, true_f1] == pytest.approx([exact.best_f1] * 2, abs=0.005)
