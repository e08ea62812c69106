"""Warehouse load jobs: pre-load validation, full refresh and incremental merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators.rankings import count_by
from casebook.plans.inputs import (
    fingerprint_feed,
    read_clean_incidents,
    read_updates,
    fingerprint_tables,
)
from casebook.sources.outputs import JobOutputs
from casebook.warehouse.analytic import flatten
from casebook.warehouse.audit import compute_round_trip_loss
from casebook.warehouse.conform import find_load_violations
from casebook.warehouse.dimensions import build_dimension, with_surrogate_keys
from casebook.warehouse.keys import summarize_tables
from casebook.warehouse.merge import merge_updates
from casebook.warehouse.refresh import WarehouseRefresh
from casebook.warehouse.repair import repair_keys
from casebook.warehouse.star import LOCATION, TABLES, read_exported_tables
from casebook.warehouse.store import Warehouse


def _create_refresh(data_dir: str, outputs: JobOutputs) -> WarehouseRefresh:
    """Create a refresh from the raw table. Unchanged files reuse the load ID, so it can resume."""
    spark = outputs.spark
    load_id = f"refresh-{fingerprint_tables(spark, data_dir, 'incidents')}"
    return WarehouseRefresh(
        Warehouse(spark, outputs.root), read_clean_incidents(spark, data_dir), load_id
    )


def validate_before_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List clean incidents that violate warehouse key or type constraints, and report pass or fail.

    No warehouse table is modified.
    """
    outputs = JobOutputs.for_job(spark, "validate_before_load", output_dir)
    violations = outputs.write(
        "violations", find_load_violations(read_clean_incidents(spark, data_dir))
    )
    counts_by_rule = dict(count_by(violations, "rule_name").collect())
    outputs.report("validation", passed=not counts_by_rule, violations=counts_by_rule)
    return violations


def build_location_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the location dimension, write incidents with its keys, and count them per location."""
    outputs = JobOutputs.for_job(spark, "build_location_dimension", output_dir)
    incidents = read_clean_incidents(spark, data_dir)
    locations = outputs.write(LOCATION.name, build_dimension(incidents, LOCATION))
    keyed_incidents = outputs.write(
        "incidents", with_surrogate_keys(incidents, {LOCATION: locations})
    )
    incident_counts = keyed_incidents.groupBy(LOCATION.id).agg(
        F.count("*").alias("n_incidents")
    )
    return locations.join(incident_counts, LOCATION.id)


def refresh_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the eight warehouse tables from the raw incidents and return them denormalized."""
    refresh = _create_refresh(
        data_dir, JobOutputs.for_job(spark, "refresh_warehouse", output_dir)
    )
    refresh.run()
    return flatten(refresh.warehouse.read())


def resume_warehouse_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dimensions, resume the refresh from them in a second run, and audit the tables.

    This exercises the crash recovery path, which must produce the same warehouse as a single run.
    """
    outputs = JobOutputs.for_job(spark, "resume_warehouse_refresh", output_dir)
    _create_refresh(data_dir, outputs).write_dimensions()
    _create_refresh(data_dir, outputs).run()
    return summarize_tables(Warehouse(spark, outputs.root).read())


def warehouse_round_trip_loss(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the warehouse and count, per column, the values lost in the round trip.

    A null in any natural key column excludes an incident from that entire dimension: for example,
    an incident with a null city also loses its country.
    """
    refresh = _create_refresh(
        data_dir, JobOutputs.for_job(spark, "warehouse_round_trip_loss", output_dir)
    )
    refresh.run()
    return compute_round_trip_loss(
        refresh.accepted(), flatten(refresh.warehouse.read())
    )


def merge_updates_into_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the update feed into a copy of the exported warehouse and return it denormalized.

    Existing surrogate keys are preserved, so references to them remain valid.
    """
    outputs = JobOutputs.for_job(spark, "merge_updates_into_warehouse", output_dir)
    warehouse = Warehouse(spark, outputs.root)
    if not warehouse.exists():
        warehouse.copy_from(read_exported_tables(spark, data_dir), "copy")
    merge_updates(
        warehouse,
        read_updates(spark, data_dir),
        f"merge-{fingerprint_feed(spark, data_dir)}",
    )
    return flatten(warehouse.read())


def repair_warehouse_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the exported warehouse without duplicate or orphaned keys, and audit the copy.

    An existing copy is rebuilt if the source files have changed.
    """
    warehouse = Warehouse(
        spark, JobOutputs.for_job(spark, "repair_warehouse_keys", output_dir).root
    )
    load_id = f"repair-{fingerprint_tables(spark, data_dir, *(table.export_name for table in TABLES))}"
    if not warehouse.includes(load_id):
        warehouse.reset()
        warehouse.append(repair_keys(read_exported_tables(spark, data_dir)), load_id)
    return summarize_tables(warehouse.read())
