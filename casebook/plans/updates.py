"""Apply batches of corrections, new incidents and withdrawals to stored incident tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators.cleaning import clean
from casebook.operators.joins import having_keys
from casebook.operators.versions import (
    UPDATE_ID,
    with_initial_version,
    diff_against_release,
    get_earliest_records,
    has_event_id,
    filter_newer_updates,
    get_latest_updates,
    build_version_history,
    without_withdrawals,
)
from casebook.plans.inputs import fingerprint_feed, read_updates
from casebook.schema import ANALYSIS_COLUMNS, EVENT_ID
from casebook.sources.outputs import JobOutputs
from casebook.sources.partitioned import BY_YEAR, PartitionedTable
from casebook.sources.scratch import pin
from casebook.sources.tables import read_incidents


def init_incident_table(incidents: DataFrame, path: str) -> PartitionedTable:
    """Create a table of each incident's earliest record, unless one already exists at ``path``."""
    initial_df = with_initial_version(get_earliest_records(incidents))
    return PartitionedTable(incidents.sparkSession, path, initial_df.schema).create(
        initial_df
    )


def apply_updates(table: PartitionedTable, updates: DataFrame, change_id: str) -> None:
    """Upsert a batch of updates into a table created by :func:`init_incident_table`.

    Rows are versioned and withdrawals leave a tombstone, so batches can arrive out of order.
    """

    def compute_changes() -> DataFrame:
        return pin(
            filter_newer_updates(
                get_latest_updates(updates), table.read_around(updates)
            )
        )

    table.upsert(change_id, compute_changes)


def read_active_incidents(table: PartitionedTable) -> DataFrame:
    """Read the non-withdrawn incidents, each with the ID of the update that last changed it."""
    return without_withdrawals(table.read()).select(*ANALYSIS_COLUMNS, UPDATE_ID)


def upsert_incident_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed into the stored incident table without a full reload.

    Records and updates without an eventid cannot be matched and are quarantined.
    """
    outputs = JobOutputs.for_job(spark, "upsert_incident_updates", output_dir)
    incidents = read_incidents(spark, data_dir)
    updates = read_updates(spark, data_dir)
    change_id = fingerprint_feed(spark, data_dir)
    outputs.section("quarantine").write_all(
        {
            "incidents": incidents.filter(~has_event_id()),
            f"updates/change={change_id}": updates.filter(~has_event_id()),
        }
    )
    table = init_incident_table(incidents, outputs.path("incidents"))
    apply_updates(table, updates, change_id)
    return read_active_incidents(table)


def rewrite_changed_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the year-partitioned clean table, rewriting only the partitions the feed affects.

    Returns each year's row counts before and after, and whether it was rewritten.
    """
    outputs = JobOutputs.for_job(spark, "rewrite_changed_years", output_dir)
    clean_df = clean(get_earliest_records(read_incidents(spark, data_dir)))
    table = PartitionedTable(
        spark, outputs.path("clean"), clean_df.schema, BY_YEAR
    ).create(clean_df)
    updates = read_updates(spark, data_dir)
    change_id = fingerprint_feed(spark, data_dir)
    counts_before = outputs.write_once(
        f"years_before/change={change_id}",
        table.read().groupBy("iyear").agg(F.count("*").alias("rows_before")),
    )
    rewritten_years = table.upsert(
        change_id,
        changes=lambda: pin(get_latest_updates(updates)),
        new_rows=lambda latest_updates: clean(without_withdrawals(latest_updates)),
    )
    agg_exprs = F.count("*").alias("rows_after"), F.sum("nkill").alias("killed_after")
    yearly_stats = counts_before.join(
        table.read().groupBy("iyear").agg(*agg_exprs), "iyear", "full"
    )
    return yearly_stats.fillna(0).withColumn(
        "touched", F.col("iyear").isin(rewritten_years)
    )


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents the feed adds, removes or changes, along with the changed columns."""
    latest_updates = pin(get_latest_updates(read_updates(spark, data_dir)))
    # Only incidents in the feed can differ, so filter out the rest before deduplicating.
    affected_incidents = having_keys(
        read_incidents(spark, data_dir), latest_updates.select(EVENT_ID)
    )
    return diff_against_release(
        latest_updates, get_earliest_records(affected_incidents)
    )


def incident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's version history for point-in-time queries."""
    return build_version_history(read_updates(spark, data_dir))
