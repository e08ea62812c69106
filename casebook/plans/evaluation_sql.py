"""DuckDB reference queries for the exact model evaluation metrics."""

from casebook.plans.shared_sql import count_where

SCORES = """(
SELECT * FROM prediction_log
WHERE task = 'classification' AND actual IN (0, 1) AND predicted BETWEEN 0 AND 1)"""

_THRESHOLD_COUNTS = f"""(
SELECT model_name, predicted AS threshold,
       (sum(ones) OVER downwards)::BIGINT AS tp, (sum(zeros) OVER downwards)::BIGINT AS fp,
       (sum(ones) OVER model)::BIGINT AS positives, (sum(zeros) OVER model)::BIGINT AS negatives
FROM (
    SELECT model_name, predicted,
           {count_where("actual = 1")} AS ones, {count_where("actual = 0")} AS zeros
    FROM {SCORES} GROUP BY ALL
)
WINDOW model AS (PARTITION BY model_name),
       downwards AS (PARTITION BY model_name ORDER BY predicted DESC))"""

_BEST_F1_METRICS = f"""(
SELECT *, max(accuracy) OVER (PARTITION BY model_name) AS best_accuracy
FROM (
    SELECT *, 2 * tp / (2 * tp + fp + (positives - tp)) AS f1,
           (tp + negatives - fp) / (positives + negatives) AS accuracy
    FROM {_THRESHOLD_COUNTS}
)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1)"""

_MSE = "avg((predicted - actual) ** 2)"
_R2 = f"if(min(actual) < max(actual), 1 - {_MSE} / var_pop(actual), NULL)"


def rank_sum_auc(scores: str, by: str) -> str:
    """Build a subquery for class counts, Brier score and rank-sum ROC AUC per group."""
    return f"""(
    SELECT {by}, count(*) AS n,
           {count_where("actual = 1")} AS n_positive, {count_where("actual = 0")} AS n_negative,
           (sum(actual * midrank) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc,
           {_MSE} AS mse
    FROM (
        SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS midrank
        FROM {scores} WINDOW upwards AS (PARTITION BY {by} ORDER BY predicted)
    )
    GROUP BY {by})"""


ROC_CURVE = f"""
SELECT model_name, threshold, tp, fp,
       tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
FROM {_THRESHOLD_COUNTS}
"""

ROC_AUC = f"""
SELECT model_name, n_positive, n_negative, auc FROM {rank_sum_auc(SCORES, "model_name")}
"""

BEST_THRESHOLD_METRICS = f"""
SELECT model_name, n, f1 AS best_f1, threshold AS f1_threshold, accuracy AS accuracy_at_f1,
       best_accuracy, accuracy_at_half
FROM {_BEST_F1_METRICS} JOIN (
    SELECT model_name, count(*) AS n,
           {count_where("(predicted >= 0.5) = (actual = 1)")} / count(*) AS accuracy_at_half
    FROM {SCORES} GROUP BY model_name
) USING (model_name)
"""

CONFUSION_MATRIX = f"""
WITH best AS {_BEST_F1_METRICS}
SELECT model_name, 0::BIGINT AS actual_class, threshold, negatives - fp AS called_0,
       fp AS called_1, fp / nullif(negatives, 0) AS error_rate
FROM best
UNION ALL
SELECT model_name, 1, threshold, positives - tp, tp, (positives - tp) / nullif(positives, 0)
FROM best
"""

PROBABILITY_ERROR = f"""
SELECT model_name, coalesce(tenth, -1) AS band, count(*) AS n, avg(predicted) AS mean_predicted,
       avg(actual) AS positive_rate, {_MSE} AS mse, sqrt({_MSE}) AS rmse, {_R2} AS r2
FROM (SELECT *, least(floor(10 * predicted), 9)::BIGINT AS tenth FROM {SCORES})
GROUP BY model_name, ROLLUP (tenth)
"""

REGRESSION_METRICS = f"""
SELECT model_name, count(actual) AS n, count(*) - count(actual) AS n_skipped, {_MSE} AS mse,
       sqrt({_MSE}) AS rmse, avg(abs(predicted - actual)) AS mae, {_R2} AS r2
FROM (
    SELECT * REPLACE (if(isfinite(actual) AND isfinite(predicted), actual, NULL) AS actual)
    FROM prediction_log WHERE task = 'regression'
)
GROUP BY model_name
"""

MODEL_QUALITY_BY_REGION = f"""
WITH places AS (
    SELECT id_ataque, min(id_ubicacion) AS id_ubicacion FROM dw_fact_ataques GROUP BY id_ataque
), placed AS (
    SELECT * FROM {SCORES}
    LEFT JOIN places USING (id_ataque) LEFT JOIN dw_ubicacion USING (id_ubicacion)
)
SELECT * EXCLUDE (n_negative) FROM {rank_sum_auc("placed", "model_name, region_txt")}
"""

WEEKLY_SCORE_DRIFT = f"""
WITH banded AS (
    SELECT *, date_trunc('week', scored_at)::DATE AS week, least(floor(10 * predicted), 9) AS band
    FROM {SCORES}
), usual AS (
    SELECT model_name, band AS usual_band,
           count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS usual_share
    FROM banded GROUP BY model_name, band
), gaps AS (
    SELECT model_name, week, abs(avg(if(band = usual_band, 1, 0)) - usual_share) AS gap
    FROM banded JOIN usual USING (model_name) GROUP BY model_name, week, usual_band, usual_share
)
SELECT * FROM (
    SELECT model_name, week, count(*) AS n, avg(predicted) AS mean_predicted,
           avg(actual) AS positive_rate, {_MSE} AS mse
    FROM banded GROUP BY model_name, week
)
JOIN (SELECT model_name, week, sum(gap) / 2 AS drift FROM gaps GROUP BY ALL)
USING (model_name, week)
"""
