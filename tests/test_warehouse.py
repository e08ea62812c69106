"""Tests for star schema storage, refresh, merge and key repair."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casebook.operators.cleaning import clean
from casebook.operators.columns import MissingColumnsError
from casebook.plans import loads, loads_sql
from casebook.plans.warehouse_reports import dimension_member_usage
from casebook.warehouse import refresh as refresh_module
from casebook.warehouse import store
from casebook.warehouse.analytic import flatten
from casebook.warehouse.keys import KeyViolationError, assert_keys_hold
from casebook.warehouse.merge import merge_updates
from casebook.warehouse.refresh import WarehouseRefresh
from casebook.warehouse.repair import repair_keys
from casebook.warehouse.star import (
    BRIDGE,
    FACTS,
    GROUP,
    LOCATION,
    TABLES,
    WEAPON,
    read_exported_tables,
    run_sql,
)
from casebook.warehouse.store import Load, NotPublishedError, Warehouse
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    crash_in,
    get_parquet_mtimes,
    report,
)
from tests.tables import (
    make_event_id,
    create_table_df,
    make_incident,
    update,
    write_tables,
)

RECORDS = [
    make_incident(1, city="Lima"),
    make_incident(2, city=""),
    make_incident(3, city=None, weapsubtype1_txt=None),
    make_incident(4, eventid="0" + make_event_id(1), city="Quito"),
    make_incident(5, eventid="pending"),
    make_incident(6, eventid=None),
]

EXISTING_ROWS = {
    GROUP: [
        {"id_grupo": 7, "gname": "x", "subgname": "x"},
        {"id_grupo": 4, "gname": "x", "subgname": "x"},
    ],
    WEAPON: [{"id_arma": 1, "weaptype1_txt": "old"}],
    FACTS: [
        {"id_ataque": int(make_event_id(1)), "id_grupo": 7, "nkill": 1},
        {"id_ataque": int(make_event_id(1)), "id_grupo": 7, "nkill": 5},
        {"id_ataque": int(make_event_id(2)), "id_grupo": 8},
    ],
    BRIDGE: [{"id_ataque": int(make_event_id(n)), "id_arma": 1} for n in (1, 1, 3)],
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def create_star_schema_dfs(spark, rows_by_table, tables=TABLES):
    return {
        table: create_table_df(spark, table.export_name, rows_by_table.get(table, []))
        for table in tables
    }


def create_refresh(warehouse, records, load_id):
    return WarehouseRefresh(
        warehouse,
        clean(create_table_df(warehouse.spark, "incidents", records)),
        load_id,
    )


def read_cities(warehouse):
    return flatten(warehouse.read()).select("city", "country_txt")


def test_create_append_query_and_reset(spark, warehouse):
    with pytest.raises(NotPublishedError):
        warehouse.read()
    for table, df in warehouse.create().read().items():
        assert df.isEmpty() and dict(df.dtypes) == table.types
    for _ in range(2):
        warehouse.create().append(
            create_star_schema_dfs(spark, EXISTING_ROWS, [GROUP]), "groups"
        )
    filtered_df = run_sql(
        warehouse.read(), "SELECT id_grupo FROM {GRUPO} WHERE id_grupo > :id", id=5
    )
    assert_rows_equal(filtered_df, [(7,)])
    warehouse.reset()
    assert warehouse.read()[GROUP].isEmpty()


@pytest.mark.parametrize(("table", "fault"), [(GROUP, "repeated"), (BRIDGE, "missing")])
def test_rows_violating_key_constraints_are_not_published(
    spark, warehouse, table, fault
):
    warehouse.create().append(
        create_star_schema_dfs(spark, EXISTING_ROWS, [GROUP]), "groups"
    )
    version_before = warehouse.current()
    with pytest.raises(KeyViolationError, match=fault):
        warehouse.append(
            create_star_schema_dfs(spark, EXISTING_ROWS, [table]), "faulty"
        )
    assert warehouse.current() == version_before


def test_stale_load_cannot_overwrite_concurrent_commit(spark, warehouse):
    Load(warehouse.create(), "slow").base()
    warehouse.append(create_star_schema_dfs(spark, EXISTING_ROWS, [GROUP]), "fast")
    with pytest.raises(FileExistsError):
        warehouse.append(create_star_schema_dfs(spark, EXISTING_ROWS, [WEAPON]), "slow")
    assert warehouse.includes("fast")


def test_refresh_fails_on_missing_columns_before_writing(spark, warehouse, tmp_path):
    with pytest.raises(MissingColumnsError, match="eventid"):
        WarehouseRefresh(
            warehouse,
            clean(create_table_df(spark, "incidents", RECORDS)).drop("eventid"),
            "load",
        )
    assert not list(tmp_path.iterdir())


def test_refresh_quarantines_invalid_keys_and_assigns_consecutive_surrogate_keys(
    warehouse,
):
    refresh = create_refresh(warehouse, RECORDS, "load")
    refresh.run()
    assert_rows_equal(
        refresh.rejected().select(F.substring("_id", -1, 1), "reason"),
        [("4", "repeated_eventid"), ("5", "bad_eventid"), ("6", "missing_eventid")],
    )
    assert_rows_equal(
        warehouse.read()[LOCATION].select(LOCATION.id, "city"), [(1, ""), (2, "Lima")]
    )
    assert_rows_equal(read_cities(warehouse), [("Lima", "x"), ("", "x"), (None, None)])
    assert warehouse.read()[BRIDGE].count() == 2


def test_crashed_refresh_stays_unpublished_and_resumes_with_same_surrogate_keys(
    warehouse, tmp_path
):
    create_refresh(warehouse, [make_incident(9, city="Old")], "old").run()
    with crash_in(refresh_module, "build_facts"):
        create_refresh(warehouse, RECORDS[:2], "new").run()
    assert_rows_equal(read_cities(warehouse), [("Old", "x")])
    mtimes_after_crash = get_parquet_mtimes(tmp_path)
    create_refresh(warehouse, RECORDS[:2], "new").run()
    mtimes_after_retry = get_parquet_mtimes(tmp_path)
    assert mtimes_after_crash.items() < mtimes_after_retry.items()
    assert_rows_equal(read_cities(warehouse), [("Lima", "x"), ("", "x")])
    create_refresh(warehouse, RECORDS[:2], "new").run()
    assert get_parquet_mtimes(tmp_path) == mtimes_after_retry


def test_merge_reuses_members_skips_orphaned_ids_and_preserves_other_partitions(
    spark, warehouse
):
    warehouse.copy_from(create_star_schema_dfs(spark, EXISTING_ROWS), "copy")
    update_rows = [
        update(1, 1),
        update(2, 5, gname="new"),
        update(3, 9, eventid="pending"),
    ]
    merge_updates(
        warehouse, create_table_df(spark, "incident_updates", update_rows), "merge"
    )
    star = warehouse.read()
    assert_rows_equal(
        star[GROUP].select("id_grupo", "gname"), [(4, "x"), (7, "x"), (9, "new")]
    )
    expected_fact_keys = [
        (int(make_event_id(n)), group_id) for n, group_id in ((1, 4), (2, 8), (5, 9))
    ]
    assert_rows_equal(star[FACTS].select("id_ataque", "id_grupo"), expected_fact_keys)
    assert (
        "loads/copy/FACT_ATAQUES/period=2002" in warehouse.current().folders[FACTS.name]
    )
    quarantine_df = spark.read.parquet(Load(warehouse, "merge").path("quarantine"))
    assert_rows_equal(quarantine_df.select("update_id"), [(3,)])


def test_max_long_sentinel_id_does_not_overflow_new_surrogate_keys(spark, warehouse):
    rows_by_table = EXISTING_ROWS | {
        FACTS: [{"id_ataque": int(make_event_id(2)), "id_grupo": 2**63 - 1}]
    }
    warehouse.copy_from(create_star_schema_dfs(spark, rows_by_table), "copy")
    merge_updates(
        warehouse,
        create_table_df(spark, "incident_updates", [update(1, 5, gname="new")]),
        "merge",
    )
    assert_rows_equal(warehouse.read()[FACTS].select("id_grupo"), [(2**63 - 1,), (8,)])


def test_merge_is_idempotent_after_crash(spark, odd_dir, tmp_path):
    def run_merge():
        return loads.merge_updates_into_warehouse(spark, odd_dir, str(tmp_path))

    with crash_in(store, "assert_keys_hold"):
        run_merge()
    assert Warehouse(spark, str(tmp_path)).current().loads == ["copy"]
    for _ in range(2):
        assert_matches_sql(run_merge(), loads_sql.MERGE_UPDATES_INTO_WAREHOUSE, odd_dir)


def test_repair_deduplicates_keeping_highest_fatality_count_and_smallest_id(spark):
    star = repair_keys(create_star_schema_dfs(spark, EXISTING_ROWS))
    assert_rows_equal(star[FACTS].select("nkill", "id_grupo"), [(5, 4), (None, None)])
    assert_rows_equal(star[BRIDGE], [(int(make_event_id(1)), 1)])


def test_repair_fixes_all_key_violations_without_adding_rows(spark, odd_dir):
    invalid_star = read_exported_tables(spark, odd_dir)
    with pytest.raises(KeyViolationError):
        assert_keys_hold(invalid_star)
    repaired_star = repair_keys(invalid_star)
    assert_keys_hold(repaired_star)
    assert flatten(repaired_star).subtract(flatten(invalid_star)).isEmpty()


@pytest.mark.parametrize(
    ("n_records", "violations"), [(3, {}), (4, {"repeated_eventid": 1})]
)
def test_validation_reports_status_and_violation_counts(
    spark, tmp_path, n_records, violations
):
    data_dir = write_tables(tmp_path / "data", incidents=RECORDS[:n_records])
    loads.validate_before_load(spark, data_dir, str(tmp_path))
    assert report(tmp_path, "validation") == {
        "passed": not violations,
        "violations": violations,
    }


def test_unused_dimension_members_are_listed(spark, tmp_path):
    tables = {table.export_name: rows for table, rows in EXISTING_ROWS.items()}
    dimension_member_usage(
        spark, write_tables(tmp_path / "data", **tables), str(tmp_path)
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "unused_members")), [("dw_grupo", 4)]
    )
