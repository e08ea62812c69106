"""Check that physical plans retain the properties needed to scale to large tables."""

from __future__ import annotations

import re

import pytest

from casebook.catalog import JOBS
from casebook.plans.inputs import read_clean_incidents
from tests.helpers import get_query_plan


def nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_cleaning_uses_single_scan_without_shuffle_or_python_udfs(spark, sample_dir):
    plan = get_query_plan(read_clean_incidents(spark, sample_dir))
    assert (nodes(plan, "Scan"), nodes(plan, "Exchange")) == (1, 0)
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "missing_value_report",
        "missing_values_by_year",
        "describe_raw_columns",
        "cleaning_loss_audit",
        "approx_distinct_values",
        "approx_quartiles",
        "approx_frequent_values",
        "probability_error",
    ],
)
def test_multi_column_profiles_use_single_scan(spark, sample_dir, name):
    assert nodes(get_query_plan(JOBS[name](spark, sample_dir)), "Scan parquet") == 1


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_countries_by_outcome", {"imonth", "iday", "success", "country_txt"}),
        ("weapon_share_folded", {"imonth", "iday", "weaptype1_txt"}),
        ("duplicate_key_count", {"eventid"}),
        (
            "weapon_totals_through_bridge",
            {"id_ataque", "nkill", "id_arma", "weaptype1_txt"},
        ),
    ],
)
def test_reports_prune_unused_columns(spark, sample_dir, name, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(JOBS[name](spark, sample_dir))
    )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("casualty_rollup", ["dw_ubicacion", "dw_tiempo"]),
        ("top_groups_per_country", ["dw_ubicacion", "dw_grupo"]),
        ("weapon_totals_through_bridge", ["dw_puente_usa", "dw_arma"]),
        ("correlation_by_country", ["dw_ubicacion"]),
        ("model_quality_by_region", ["dw_ubicacion", "prediction_log"]),
    ],
)
def test_reports_read_only_required_tables(spark, odd_dir, tmp_path, name, tables):
    for table in ["dw_fact_ataques", *tables]:
        (tmp_path / f"{table}.parquet").symlink_to(f"{odd_dir}/{table}.parquet")
    assert JOBS[name](spark, str(tmp_path)).collect()


def test_prediction_log_filters_are_pushed_down(spark, sample_dir):
    assert "EqualTo(task,regression)" in get_query_plan(
        JOBS["regression_metrics"](spark, sample_dir)
    )


@pytest.mark.parametrize("name", ["top_groups_per_country", "category_domains"])
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(JOBS[name](spark, sample_dir))
    )


@pytest.mark.parametrize(
    "name", ["casualty_rollup", "release_diff", "decode_categories"]
)
def test_unbounded_tables_are_not_broadcast_above_threshold(
    spark_at_scale, odd_dir, name
):
    plan = get_query_plan(JOBS[name](spark_at_scale, odd_dir))
    assert "Broadcast" not in plan and "Cartesian" not in plan
