"""Republish the standard reports after a batch of updates and compare them with the baseline."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators.cleaning import clean
from casebook.operators.duplicates import count_duplicates
from casebook.operators.versions import get_earliest_records
from casebook.plans.cleaning import write_clean_table
from casebook.plans.inputs import fingerprint_tables
from casebook.plans.reports import TOP_COUNTRIES, TOP_GROUPS, store_reports
from casebook.plans.updates import upsert_incident_updates
from casebook.schema import EVENT_ID
from casebook.sources.outputs import JobOutputs
from casebook.sources.tables import read_incidents
from casebook.warehouse.keys import union_by_name

# Maps each report table to its short name and the column that labels its rows.
_REPORTS = {
    "top_countries": ("country", "country_txt"),
    "top_groups": ("group", "gname"),
    "weapon_shares": ("weapon", "weaptype1_txt"),
    "yearly_trend": ("year", "iyear"),
}


def _compare_reports(**snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Return every report row found in any snapshot, with its count and rank in each snapshot."""
    combined_df = union_by_name(
        reports[table].withColumns(
            {
                "side": F.lit(snapshot),
                "report": F.lit(name),
                "item": F.col(item_col).cast("string"),
            }
        )
        for snapshot, reports in snapshots.items()
        for table, (name, item_col) in _REPORTS.items()
    )
    agg_exprs = (
        F.max(F.when(F.col("side") == snapshot, F.col(metric))).alias(
            f"{metric}_{snapshot}"
        )
        for metric in ("n", "rank")
        for snapshot in snapshots
    )
    is_folded = F.col("folded").eqNullSafe(True).alias("folded")
    return combined_df.groupBy("report", "item", "success", is_folded).agg(*agg_exprs)


def update_published_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_countries: int = TOP_COUNTRIES,
    n_groups: int = TOP_GROUPS,
    exclude_unknown: bool = True,
    duplicate_key: str = EVENT_ID,
) -> DataFrame:
    """Apply the update feed, republish the four reports, and return a before/after comparison.

    "Before" is always the baseline table, so rerunning after an interruption or with a longer feed
    matches a fresh run. If the raw incidents change, a new table is created alongside the old one.
    """
    outputs = JobOutputs.for_job(spark, "update_published_reports", output_dir)
    table_outputs = outputs.section(
        f"input-{fingerprint_tables(spark, data_dir, 'incidents')}"
    )
    publish = partial(
        store_reports,
        n_countries=n_countries,
        n_groups=n_groups,
        exclude_unknown=exclude_unknown,
    )
    raw_df = read_incidents(spark, data_dir)
    outputs.write("duplicates", count_duplicates(raw_df, duplicate_key))
    baseline_df = table_outputs.write_once(
        "clean_before", clean(get_earliest_records(raw_df))
    )
    baseline_reports = publish(baseline_df, outputs.section("reports_before"))
    updated_df = write_clean_table(
        upsert_incident_updates(spark, data_dir, table_outputs.root), outputs
    )
    return _compare_reports(
        before=baseline_reports, after=publish(updated_df, outputs.section("reports"))
    )
