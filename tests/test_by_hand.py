"""Tests that run jobs on a few synthetic rows and compare against hand-computed results."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from casebook.catalog import JOBS
from casebook.warehouse.star import BRIDGE, FACTS, GROUP, LOCATION, TIME, WEAPON
from tests.helpers import assert_rows_equal
from tests.tables import (
    BASE_TIMESTAMP,
    make_archive_row,
    make_event_id,
    make_incident,
    update,
    write_parquet_file,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def stored(table, columns, *rows):
    return {table.export_name: [dict(zip(columns.split(), row)) for row in rows]}


def make_prediction_log(task, *rows):
    defaults = {"id_ataque": 0, "task": task, "scored_at": BASE_TIMESTAMP}
    columns = ["model_name", "actual", "predicted", "id_ataque", "scored_at"]
    return {"prediction_log": [defaults | dict(zip(columns, row)) for row in rows]}


def records(column, values):
    return [
        make_incident(index, **{column: value}) for index, value in enumerate(values)
    ]


def test_quartiles_are_interpolated_and_unparseable_numbers_count_as_zero(run):
    rows = [
        *records("nkill", ["n/a", "2.9", "4", "10"]),
        make_incident(9, nkill="99", iday="0"),
    ]
    assert_rows_equal(
        run("describe_clean_numbers", incidents=rows).filter("column_name = 'nkill'"),
        [("nkill", 4, 4.0, math.sqrt((16 + 4 + 0 + 36) / 3), 0.0, 1.5, 3.0, 5.5, 10.0)],
    )


def test_cleaning_preserves_nulls_only_in_text_columns(run):
    rows = [*records("city", [None, None, "", "Unknown"]), make_incident(8, nkill=None)]
    counts = run(
        "clean_null_counts", incidents=[*rows, make_incident(9, gname=None, imonth="")]
    ).first()
    assert {name: n for name, n in counts.asDict().items() if n} == {"city": 2}


def test_cleaning_audit_counts_each_value_in_exactly_one_category(run):
    values = [None, "", " ", "3+", "1e30", "0.5", "0.0", "2.0", " 7 "]
    rows = [
        make_incident(n, nkill=value, propvalue=value) for n, value in enumerate(values)
    ]
    assert_rows_equal(
        run("cleaning_loss_audit", incidents=rows).filter("n_blank > 0"),
        [("nkill", 2, 3, 1, 1, 2), ("propvalue", 2, 2, 0, 1, 4)],
    )


def test_distinguishes_exact_from_conflicting_duplicates(run):
    versions = [
        ("a", {}),
        ("a", {}),
        ("b", {"city": None}),
        ("b", {"city": "", "nkill": "1.0"}),
    ]
    versions += [("b", {"city": None}), ("c", {}), ("", {}), ("", {})]
    rows = [
        make_incident(n, eventid=key, iyear="1", **fields)
        for n, (key, fields) in enumerate(versions)
    ]
    assert_rows_equal(
        run("conflicting_duplicates", incidents=rows),
        [("a", 2, 1, f"{0:024x}", []), ("b", 3, 2, f"{2:024x}", ["city", "nkill"])],
    )


def test_detects_primary_and_foreign_key_violations(run):
    facts = [(1, None, 7), (1, None, 7), (2, 1, 8), (2, 2, 8), (2, 2, 8), (3, 0, None)]
    tables = (
        stored(FACTS, "id_ataque nkill id_grupo", *facts)
        | stored(GROUP, "id_grupo", [7])
        | stored(WEAPON, "id_arma", [5])
        | stored(BRIDGE, "id_ataque id_arma", (1, 5), (1, 5), (1, 6), (9, 6))
    )
    facts = FACTS.export_name
    bridge = BRIDGE.export_name
    assert_rows_equal(
        run("primary_key_violations", **tables),
        [(facts, 1, None, 2, 1), (facts, 2, None, 3, 2), (bridge, 1, 5, 2, 1)],
    )
    assert_rows_equal(
        run("foreign_key_violations", **tables),
        [
            (facts, "id_grupo", 8, 3),
            (bridge, "id_arma", 6, 2),
            (bridge, "id_ataque", 9, 1),
        ],
    )


def test_round_trip_loses_location_attributes_when_city_is_null(run):
    rows = [*records("city", ["Lima", "", None]), make_incident(9, eventid="pending")]
    lost_columns = ["country_txt", "region_txt", "provstate", "latitude", "longitude"]
    assert_rows_equal(
        run("warehouse_round_trip_loss", incidents=rows).filter("n_after < 3"),
        [("city", 2, 2, 0, 0), *((name, 3, 2, 1, 0) for name in lost_columns)],
    )


def test_totals_by_location_year_and_month(run):
    dates = (1, date(2000, 3, 1)), (2, date(2001, 3, 9))
    facts = [
        (1, 1, 2, None, 1, 10.0),
        (1, 2, 3, 1, 0, -99.0),
        (9, 2, None, 4, 1, math.inf),
    ]
    tables = (
        stored(FACTS, "id_ubicacion id_tiempo nkill nwound success propvalue", *facts)
        | stored(LOCATION, "id_ubicacion region_txt country_txt", (1, "South", "Peru"))
        | stored(TIME, "id_tiempo fecha", *dates)
    )
    peru_totals = (2, 1, 5, 1, 10.0)
    unmatched_totals = (1, 1, 0, 4, 0.0)
    assert_rows_equal(
        run("casualty_rollup", **tables),
        [
            (3, "South", "Peru", 2000, 1, 1, 2, 0, 10.0),
            (3, "South", "Peru", 2001, 1, 0, 3, 1, 0.0),
            (3, None, None, 2001, *unmatched_totals),
            (2, "South", "Peru", None, *peru_totals),
            (2, None, None, None, *unmatched_totals),
            (1, "South", None, None, *peru_totals),
            (1, None, None, None, *unmatched_totals),
            (0, None, None, None, 3, 2, 5, 5, 10.0),
        ],
    )
    assert_rows_equal(run("seasonal_totals", **tables), [(3, 3, 2, 5, 2)])


def test_deaths_are_allocated_across_incident_weapon_types(run):
    tables = (
        stored(FACTS, "id_ataque nkill", (1, 2), (1, 6), (2, 1), (3, None))
        | stored(WEAPON, "id_arma weaptype1_txt", (1, "A"), (2, "A"), (3, "B"))
        | stored(
            BRIDGE, "id_ataque id_arma", (1, 1), (1, 2), (1, 3), (2, 1), (2, 1), (9, 3)
        )
    )
    assert_rows_equal(
        run("weapon_totals_through_bridge", **tables),
        [("A", 2, 7, 1.5, 4.0), ("B", 1, 6, 0.5, 3.0), (None, 1, 0, 1.0, 0.0)],
    )


def test_top_groups_aggregate_by_name_and_share_denominator_includes_unranked(run):
    groups = [*enumerate("abcdefghijkl"), (12, "l"), (13, "Unknown")]
    tables = (
        stored(
            FACTS, "id_ubicacion id_grupo success", *((1, n, n % 2) for n, _ in groups)
        )
        | stored(LOCATION, "id_ubicacion country_txt", (1, "Peru"))
        | stored(GROUP, "id_grupo gname", *groups)
    )
    other_rows = [
        ("Peru", n + 2, name, 1, n % 2, 1 - n % 2, 100 / 13) for n, name in groups[:9]
    ]
    top_row = ("Peru", 1, "l", 2, 1, 1, 200 / 13)
    assert_rows_equal(run("top_groups_per_country", **tables), [top_row, *other_rows])


def test_regression_metrics(run):
    rows = [
        ("m", 1, 2),
        ("m", 5, 2),
        ("m", None, 2),
        ("flat", 3, 5),
        ("none", 1, math.nan),
    ]
    assert_rows_equal(
        run("regression_metrics", **make_prediction_log("regression", *rows)),
        [
            ("m", 2, 1, 5.0, math.sqrt(5), 2.0, 1 - 5 / 4),
            ("flat", 1, 0, 4.0, 2.0, 2.0, None),
            ("none", 0, 1, None, None, None, None),
        ],
    )


def test_probability_errors_by_score_bin(run):
    rows = [("m", 1, 1.0), ("m", 0, 0.9), ("m", 0, 0.2), ("m", 1, 1.5)]
    assert_rows_equal(
        run("probability_error", **make_prediction_log("classification", *rows)),
        [
            ("m", 9, 2, 0.95, 0.5, 0.405, math.sqrt(0.405), 1 - 0.405 / 0.25),
            ("m", 2, 1, 0.2, 0.0, 0.04, 0.2, None),
            (
                "m",
                -1,
                3,
                0.7,
                1 / 3,
                0.85 / 3,
                math.sqrt(0.85 / 3),
                1 - 0.85 / 3 / (2 / 9),
            ),
        ],
    )


def test_predictions_for_duplicate_fact_key_map_to_one_region(run):
    rows = [("m", 1, 0.5, 1), ("m", 0, 0.5, 1), ("m", 0, 0.1, 1), ("m", 1, 0.8, 2)]
    tables = (
        make_prediction_log("classification", *rows)
        | stored(FACTS, "id_ataque id_ubicacion", (1, None), (1, 5), (1, 4))
        | stored(LOCATION, "id_ubicacion region_txt", (4, "South"), (5, "North"))
    )
    assert_rows_equal(
        run("model_quality_by_region", **tables),
        [("m", "South", 3, 1, 0.75, 0.17), ("m", None, 1, 1, None, 0.04)],
    )


def test_score_drift_is_total_variation_distance(run):
    next_week = BASE_TIMESTAMP + timedelta(days=7)
    rows = [
        ("m", 0, 0.0),
        ("m", 1, 0.0),
        ("m", 0, 0.0, 0, next_week),
        ("m", 1, 1.0, 0, next_week),
    ]
    assert_rows_equal(
        run("weekly_score_drift", **make_prediction_log("classification", *rows)),
        [
            ("m", date(2023, 2, 27), 2, 0.0, 0.5, 0.5, 0.25),
            ("m", date(2023, 3, 6), 2, 0.5, 0.5, 0.0, 0.25),
        ],
    )


def test_chi_square_includes_empty_cells(run):
    # Observed counts are 2, 0, 1, 1; expected counts are 1.5, 0.5, 1.5, 0.5.
    observations = ["Aa", "Aa", "Ba", "Bb", ("B", "")]
    rows = [
        make_incident(n, country_txt=c, gname=g)
        for n, (c, g) in enumerate(observations)
    ]
    pairs = run("category_association", incidents=rows).collect()
    assert len(pairs) == 21
    assert_rows_equal(
        (pair for pair in pairs if pair.chi_square is not None),
        [("country_txt", "gname", 4, 2, 2, 4 / 3, math.sqrt(1 / 3))],
    )


def test_years_without_incidents_are_zero_filled(run):
    rows = records("iyear", ["2000", "2000", "2002", "0"])
    rows.append(make_incident(9, iyear="2002", success="0"))
    assert_rows_equal(
        run("country_year_over_year", incidents=rows).drop("country_txt"),
        [
            (2000, 2, 2, None, None, 2),
            (2001, 0, 0, -2, -100.0, 2),
            (2002, 2, 1, 2, None, 4),
        ],
    )


def test_activity_period_splits_only_when_gap_exceeds_365_days(run):
    rows = [
        *records("iyear", ["1999", "2000", "2001"]),
        make_incident(9, gname="Unknown"),
    ]
    rows.append(make_incident(8, iyear="2000", country_txt="Peru", success="0"))
    jan_1999, jan_2000, jan_2001 = (date(year, 1, 1) for year in (1999, 2000, 2001))
    assert_rows_equal(
        run("group_activity_spells", incidents=rows),
        [("x", jan_1999, jan_2000, 3, 2, 2), ("x", jan_2001, jan_2001, 1, 1, 1)],
    )


def test_release_diff_excludes_no_op_updates(run):
    updates = [
        update(1, 0),
        update(2, 1, withdrawn=True),
        update(3, 8),
        update(4, 9, withdrawn=True),
    ]
    updates += [
        update(5, 2, hour=2, nkill="1.0", city=None),
        update(6, 2, hour=1, withdrawn=True),
    ]
    assert_rows_equal(
        run(
            "release_diff",
            incidents=[make_incident(n) for n in range(4)],
            incident_updates=updates,
        ),
        [
            (make_event_id(1), "removed", []),
            (make_event_id(2), "changed", ["city", "nkill"]),
            (make_event_id(8), "added", []),
        ],
    )


def test_history_orders_versions_by_changed_at(run):
    updates = [update(1, 0, hour=2, city="Lima"), update(2, 0), update(2, 0)]
    changed_at = BASE_TIMESTAMP + timedelta(hours=2)
    assert_rows_equal(
        run("incident_history", incident_updates=updates).drop("eventid"),
        [
            (1, 2, False, BASE_TIMESTAMP, changed_at, []),
            (2, 1, False, changed_at, None, ["city"]),
        ],
    )


def test_earliest_file_with_same_content_is_not_flagged_as_duplicate(run):
    # Files with higher IDs arrive earlier.
    files = [
        make_archive_row(n, ".csv", content)
        for n, content in enumerate([b"ab", b"c", b"ab"])
    ]
    assert_rows_equal(
        run("repeated_deliveries", incident_files=files), [(0, "export 0.csv", 2, 2)]
    )


def test_key_repair_rerun_reflects_warehouse_changes(spark, tmp_path):
    for n_facts in (1, 3):
        facts = stored(FACTS, "id_ataque", *zip(range(n_facts)))
        data_dir = write_tables(tmp_path / "data", **facts)
        summary = JOBS["repair_warehouse_keys"](
            spark, data_dir, str(tmp_path / "output")
        )
        assert (
            summary.filter(summary.table_name == FACTS.name).first().n_rows == n_facts
        )


def test_published_reports_reflect_appended_updates(spark, tmp_path):
    def publish():
        options = {"n_countries": 1, "exclude_unknown": False, "duplicate_key": "city"}
        return JOBS["update_published_reports"](
            spark, data_dir, str(tmp_path / "out"), **options
        )

    rows = records("country_txt", ["Peru", "Peru", "Chad"])
    first_update = update(
        1, 0, country_txt="Chad", gname="Unknown", weaptype1_txt=None, success="0"
    )
    data_dir = write_tables(tmp_path, incidents=rows, incident_updates=[first_update])
    assert publish().filter("report = 'year' AND item = '2001'").first()[-4:] == (
        1,
        1,
        None,
        None,
    )
    new_updates_path = tmp_path / "incident_updates.parquet" / "more.parquet"
    write_parquet_file(
        new_updates_path,
        "incident_updates",
        [first_update, update(2, 1, withdrawn=True)],
    )
    assert_rows_equal(
        publish().filter("NOT folded").drop("folded"),
        [
            ("country", "Peru", 1, 2, None, 1, None),
            ("country", "Chad", 1, None, 1, None, 1),
            ("country", "Chad", 0, None, 1, None, 1),
            ("group", "x", 1, 3, 1, 1, 2),
            ("group", "Unknown", 0, None, 1, None, 1),
            ("weapon", "x", None, 3, 1, 1, 1),
            ("weapon", None, None, None, 1, None, 2),
            ("year", "2000", 1, 1, None, None, None),
            ("year", "2000", 0, None, 1, None, None),
            ("year", "2001", 1, 1, None, None, None),
            ("year", "2002", 1, 1, 1, None, None),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / "duplicates")), [(3, 1, 2)]
    )
