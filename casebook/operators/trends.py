"""Incident time series. Window functions run on yearly or per-period aggregates, not raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.dates import incident_date
from casebook.functions.numbers import percentage
from casebook.functions.text import outcome_label
from casebook.operators.rankings import count_by
from casebook.sources.scratch import pin


def format_yearly_report(counts: DataFrame) -> DataFrame:
    """Format counts by year and success flag as the yearly report, sorted by year."""
    outcome = outcome_label(F.col("success")).alias("outcome")
    return counts.select("iyear", "success", outcome, "n").orderBy("iyear", "success")


def count_yearly_outcomes(incidents: DataFrame) -> DataFrame:
    """Count typed incidents per year and outcome. Years without incidents are omitted."""
    return format_yearly_report(count_by(incidents, "iyear", "success"))


def compute_year_over_year(incidents: DataFrame, key: str) -> DataFrame:
    """Compute yearly counts, year-over-year changes and running totals for each key.

    Missing years between a key's first and last year are zero-filled. Years outside 1 to 9999
    and null keys are excluded.
    """
    year = F.col("iyear")
    year_window = Window.partitionBy(key).orderBy("iyear")
    yearly_counts = (
        incidents.filter(F.col(key).isNotNull() & year.between(1, 9999))
        .groupBy(key, "iyear")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("success") == 1).alias("n_success"),
        )
        .withColumn("until", F.coalesce(F.lead(year).over(year_window) - 1, year))
    )
    exploded = yearly_counts.withColumn("covered", F.explode(F.sequence(year, "until")))
    zero_filled = exploded.select(
        key,
        F.col("covered").alias("iyear"),
        *(
            F.when(exploded.covered == exploded.iyear, F.col(name))
            .otherwise(0)
            .alias(name)
            for name in ("n", "n_success")
        ),
    )
    previous_count = F.lag("n").over(year_window)
    return zero_filled.withColumns(
        {
            "delta": F.col("n") - previous_count,
            "delta_pct": percentage(F.col("n") - previous_count, previous_count),
            "running_total": F.sum("n").over(year_window),
        }
    )


def sessionize_incidents(
    incidents: DataFrame, key: str, max_gap_days: int = 365
) -> DataFrame:
    """Split each key's dated incidents into sessions at gaps longer than ``max_gap_days``.

    Dates are bucketed into periods too short to contain such a gap. Incidents are pre-aggregated
    per period, and session boundaries are then detected between periods.
    """
    dated = incidents.filter(F.col(key).isNotNull()).withColumn("date", incident_date())
    period = F.floor(F.unix_date("date") / (max_gap_days + 1))
    per_period = dated.groupBy(key, period.alias("period"), "country_txt").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("n"),
        F.count_if(F.col("success") == 1).alias("n_success"),
    )
    # Drop null dates after aggregating: filtering first would evaluate every date twice.
    period_stats = pin(per_period.filter(F.col("first_date").isNotNull()))
    date_range_aggs = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    period_window = Window.partitionBy(key).orderBy("period")
    gap_days = F.datediff("first_date", F.lag("last_date").over(period_window))
    session_ids = (
        period_stats.groupBy(key, "period")
        .agg(*date_range_aggs)
        .withColumn("after_gap", gap_days > max_gap_days)
        .select(
            key, "period", F.count_if("after_gap").over(period_window).alias("spell")
        )
    )
    return (
        period_stats.join(session_ids, [key, "period"])
        .groupBy(key, "spell")
        .agg(
            *date_range_aggs,
            F.sum("n").alias("n"),
            F.sum("n_success").alias("n_success"),
            F.count_distinct(F.nullif("country_txt", F.lit(""))).alias("n_countries"),
        )
        .drop("spell")
    )
