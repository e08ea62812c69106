"""Incident versioning: latest-version resolution, release diffs and version history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.text import is_non_empty, matching_names
from casebook.operators.duplicates import (
    drop_exact_duplicates,
    first_per_key,
    keep_last_per_key,
)
from casebook.operators.ordering import with_running_totals
from casebook.operators.sifting import apply_with_bloom_filter
from casebook.schema import ANALYSIS_COLUMNS, EVENT_ID, ROW_ID
from casebook.sources.scratch import pin

UPDATE_ID = "update_id"

# The latest change takes precedence, with ties broken by the higher update ID.
VERSION_ORDER = ("changed_at", UPDATE_ID)


def is_withdrawn() -> Column:
    """Return whether an update withdraws its incident, treating a null flag as false."""
    return F.col("withdrawn").eqNullSafe(True)


def has_event_id() -> Column:
    """Return whether a record has a non-empty event ID."""
    return is_non_empty(F.col(EVENT_ID))


def without_withdrawals(updates: DataFrame) -> DataFrame:
    """Filter out updates that withdraw their incident."""
    return updates.filter(~is_withdrawn())


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate updates by ID. In streaming, state holds every update ID seen but no payload."""
    return drop_exact_duplicates(updates, UPDATE_ID)


def get_earliest_records(incidents: DataFrame) -> DataFrame:
    """Return the analysis columns of the earliest loaded record for each incident.

    Most incidents have a single record, which is not shuffled.
    """
    records = incidents.filter(has_event_id()).select(ROW_ID, *ANALYSIS_COLUMNS)
    duplicate_keys = (
        records.groupBy(EVENT_ID).count().filter(F.col("count") > 1).select(EVENT_ID)
    )
    keep_earliest = partial(first_per_key, key=EVENT_ID, order=[ROW_ID])
    return apply_with_bloom_filter(records, duplicate_keys, keep_earliest).drop(ROW_ID)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each incident's latest update, including withdrawals, regardless of arrival order."""
    return keep_last_per_key(updates.filter(has_event_id()), EVENT_ID, VERSION_ORDER)


def with_initial_version(records: DataFrame) -> DataFrame:
    """Add version columns to initial records, with a null version that any update supersedes."""
    return records.withColumns(
        {
            UPDATE_ID: F.lit(None).cast("bigint"),
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "withdrawn": F.lit(False),
        }
    )


def filter_newer_updates(latest_updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep updates that are newer than the stored version or whose incident is not yet stored."""
    stored_versions = stored.select(EVENT_ID, F.struct(*VERSION_ORDER).alias("_stored"))
    is_newer = F.col("_stored").isNull() | (F.struct(*VERSION_ORDER) > F.col("_stored"))
    return (
        latest_updates.join(stored_versions, EVENT_ID, "left")
        .filter(is_newer)
        .select(*latest_updates.columns)
    )


def diff_against_release(latest_updates: DataFrame, release: DataFrame) -> DataFrame:
    """Return incidents added, removed or changed relative to ``release``, with the changed columns.

    Both inputs must have one row per incident. No-op updates are omitted.
    """
    value_columns = [name for name in release.columns if name != EVENT_ID]
    old = F.col("_old")
    stored = release.select(EVENT_ID, F.struct(*value_columns).alias("_old"))
    joined = latest_updates.join(stored, EVENT_ID, "left")
    in_both = old.isNotNull() & ~is_withdrawn()
    changed_columns = matching_names(
        {name: ~F.col(name).eqNullSafe(old[name]) for name in value_columns}
    )
    change_kind = (
        F.when(old.isNull() & ~is_withdrawn(), "added")
        .when(old.isNotNull() & is_withdrawn(), "removed")
        .when(F.size("changed_columns") > 0, "changed")
    )
    return (
        joined.withColumn(
            "changed_columns", F.when(in_both, changed_columns).otherwise(F.array())
        )
        .select(EVENT_ID, change_kind.alias("change_kind"), "changed_columns")
        .filter(F.col("change_kind").isNotNull())
    )


def build_version_history(updates: DataFrame) -> DataFrame:
    """Return one numbered version per distinct update, with its validity range and changed columns.

    Versions are numbered using range partitioning and self-joined to adjacent versions by number,
    so an incident with millions of updates does not cause partition skew.
    """
    value_columns = [name for name in ANALYSIS_COLUMNS if name != EVENT_ID]
    deduplicated = deduplicate_updates(updates.filter(has_event_id())).select(
        EVENT_ID,
        *VERSION_ORDER,
        is_withdrawn().alias("withdrawn"),
        F.struct(*value_columns).alias("new"),
    )
    numbered = with_running_totals(
        deduplicated.withColumn("n", F.lit(1)), VERSION_ORDER, ["n"], [EVENT_ID]
    )
    versions = pin(numbered.withColumnRenamed("running_n", "version"))
    version_col = F.col("version")
    previous_versions = versions.select(
        EVENT_ID, (version_col + 1).alias("version"), F.col("new").alias("old")
    )
    next_versions = versions.select(
        EVENT_ID,
        (version_col - 1).alias("version"),
        F.col("changed_at").alias("valid_to"),
    )
    old, new = F.col("old"), F.col("new")
    changed_columns = matching_names(
        {c: old.isNotNull() & ~new[c].eqNullSafe(old[c]) for c in value_columns}
    )
    join_keys = [EVENT_ID, "version"]
    return (
        versions.join(previous_versions, join_keys, "left")
        .join(next_versions, join_keys, "left")
        .select(
            *join_keys,
            UPDATE_ID,
            "withdrawn",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
            changed_columns.alias("changed_columns"),
        )
    )
