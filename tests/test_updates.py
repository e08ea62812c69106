"""Tests for applying update batches to stored tables."""

from __future__ import annotations

import pytest

from casebook.plans import updates, updates_sql
from casebook.plans.inputs import read_updates
from casebook.sources import partitioned
from casebook.sources.partitioned import PartitionedTable
from casebook.sources.tables import read_incidents
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    crash_in,
    get_parquet_mtimes,
    run_duckdb_query,
)
from tests.tables import create_table_df, make_incident, update, write_tables


def test_upsert_handles_out_of_order_and_replayed_batches(spark, odd_dir, tmp_path):
    table = updates.init_incident_table(read_incidents(spark, odd_dir), str(tmp_path))
    updates_df = read_updates(spark, odd_dir)
    for batch_index, condition in enumerate(
        ["day(changed_at) > 2", "day(changed_at) <= 2", "true"]
    ):
        updates.apply_updates(
            table, updates_df.filter(condition), f"batch-{batch_index}"
        )
    assert_matches_sql(
        updates.read_active_incidents(table),
        updates_sql.UPSERT_INCIDENT_UPDATES,
        odd_dir,
    )


def test_rows_without_a_key_are_quarantined(spark, odd_dir, tmp_path):
    updates.upsert_incident_updates(spark, odd_dir, str(tmp_path))
    for folder, table in (("incidents", "incidents"), ("updates", "incident_updates")):
        missing_key_rows = run_duckdb_query(
            odd_dir, f"SELECT city FROM {table} WHERE coalesce(eventid, '') = ''"
        )
        quarantine_df = spark.read.parquet(str(tmp_path / "quarantine" / folder))
        assert_rows_equal(quarantine_df.select("city"), missing_key_rows)


@pytest.mark.parametrize(
    "step", [(PartitionedTable, "_stage"), (partitioned, "list_names")]
)
def test_crashed_rewrite_completes_on_retry(spark, odd_dir, tmp_path, step):
    with crash_in(*step):
        updates.rewrite_changed_years(spark, odd_dir, str(tmp_path))
    year_summary_df = updates.rewrite_changed_years(spark, odd_dir, str(tmp_path))
    assert_matches_sql(year_summary_df, updates_sql.REWRITE_CHANGED_YEARS, odd_dir)


def test_interrupted_batch_is_fully_visible_and_recovered_before_next_batch(
    spark, tmp_path
):
    def apply_batch(change_id, *update_rows):
        updates.apply_updates(
            table,
            create_table_df(spark, "incident_updates", list(update_rows)),
            change_id,
        )

    incidents_df = create_table_df(
        spark, "incidents", [make_incident(i) for i in range(3)]
    )
    table = updates.init_incident_table(incidents_df, str(tmp_path))
    with crash_in(PartitionedTable, "_stage"):
        apply_batch("first", update(1, 0, city="Lima"), update(2, 1, withdrawn=True))
    assert_rows_equal(
        updates.read_active_incidents(table).select("city"), [("Lima",), ("x",)]
    )
    apply_batch("second", update(3, 2, city="Quito"))
    assert_rows_equal(
        updates.read_active_incidents(table).select("city"), [("Lima",), ("Quito",)]
    )


def test_rewrite_overwrites_only_affected_partitions_and_clears_empty_ones(
    spark, tmp_path
):
    def run_rewrite(update_rows):
        records = [make_incident(i) for i in range(4)]
        data_dir = write_tables(
            tmp_path / "data", incidents=records, incident_updates=update_rows
        )
        return updates.rewrite_changed_years(spark, data_dir, str(tmp_path))

    run_rewrite([])
    mtimes_before = get_parquet_mtimes(tmp_path / "clean")
    update_rows = [
        update(1, 1, iyear="2005"),
        update(2, 2, withdrawn=True),
        update(3, 3, nkill="8"),
    ]
    assert_rows_equal(
        run_rewrite(update_rows),
        [
            (2000, 1, 1, 1, False),
            (2001, 1, 0, 0, True),
            (2002, 1, 0, 0, True),
            (2003, 1, 1, 8, True),
            (2005, 0, 1, 1, True),
        ],
    )
    unchanged_files = (
        mtimes_before.items() & get_parquet_mtimes(tmp_path / "clean").items()
    )
    assert {path.parent.name for path, _ in unchanged_files} == {"iyear=2000"}
    assert spark.read.parquet(str(tmp_path / "clean")).count() == 3
