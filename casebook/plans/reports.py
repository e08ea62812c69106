"""Descriptive reports on the cleaned incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators.hotspots import connect_cells, find_dense_cells
from casebook.operators.rankings import (
    compute_shares_with_tail,
    compute_shares,
    top_n_by_outcome,
)
from casebook.operators.trends import (
    sessionize_incidents,
    compute_year_over_year,
    count_yearly_outcomes,
)
from casebook.plans.inputs import read_clean_incidents
from casebook.schema import UNKNOWN_LABEL
from casebook.sources.outputs import JobOutputs

TOP_COUNTRIES = 15
TOP_GROUPS = 10


def top_countries(incidents: DataFrame, top_n: int = TOP_COUNTRIES) -> DataFrame:
    """Return incident counts by outcome for the countries with the most incidents."""
    return top_n_by_outcome(incidents, "country_txt", top_n)


def top_groups(
    incidents: DataFrame, top_n: int = TOP_GROUPS, exclude_unknown: bool = True
) -> DataFrame:
    """Return incident counts by outcome for the groups with the most incidents."""
    return top_n_by_outcome(
        incidents, "gname", top_n, UNKNOWN_LABEL if exclude_unknown else None
    )


def store_reports(
    incidents: DataFrame,
    outputs: JobOutputs,
    n_countries: int = TOP_COUNTRIES,
    n_groups: int = TOP_GROUPS,
    exclude_unknown: bool = True,
) -> dict[str, DataFrame]:
    """Overwrite the four standard reports and return the stored DataFrames."""
    return outputs.write_all(
        {
            "top_countries": top_countries(incidents, n_countries),
            "top_groups": top_groups(incidents, n_groups, exclude_unknown),
            "weapon_shares": compute_shares_with_tail(incidents, "weaptype1_txt"),
            "yearly_trend": count_yearly_outcomes(incidents),
        }
    )


def top_countries_by_outcome(
    spark: SparkSession, data_dir: str, top_n: int = TOP_COUNTRIES
) -> DataFrame:
    """Return success and failure counts for the countries with the most incidents."""
    return top_countries(read_clean_incidents(spark, data_dir), top_n)


def top_groups_by_outcome(
    spark: SparkSession,
    data_dir: str,
    top_n: int = TOP_GROUPS,
    exclude_unknown: bool = True,
) -> DataFrame:
    """Return outcome counts for the most active groups, excluding ``Unknown`` by default."""
    return top_groups(read_clean_incidents(spark, data_dir), top_n, exclude_unknown)


def weapon_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count and percentage per weapon type, in descending order."""
    shares = compute_shares(read_clean_incidents(spark, data_dir), "weaptype1_txt")
    return shares.orderBy(F.desc("n"), "weaptype1_txt")


def weapon_share_folded(
    spark: SparkSession, data_dir: str, min_percentage: float = 5.0
) -> DataFrame:
    """Return weapon shares for charting, with rare types grouped into one final row."""
    return compute_shares_with_tail(
        read_clean_incidents(spark, data_dir), "weaptype1_txt", min_percentage
    )


def yearly_trend_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed incidents per year."""
    return count_yearly_outcomes(read_clean_incidents(spark, data_dir))


def country_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled yearly counts per country with year-over-year change and running total."""
    return compute_year_over_year(read_clean_incidents(spark, data_dir), "country_txt")


def group_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each known group's incidents; a gap of more than 365 days starts a new session."""
    attributed = read_clean_incidents(spark, data_dir).filter(
        ~F.col("gname").isin("", UNKNOWN_LABEL)
    )
    return sessionize_incidents(attributed, "gname")


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent dense grid cells into hotspots, ignoring place names and borders."""
    return connect_cells(find_dense_cells(read_clean_incidents(spark, data_dir)))
