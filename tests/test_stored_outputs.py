"""Tests for the outputs that jobs write in addition to their returned result."""

from __future__ import annotations

import pytest

from casebook.models.features import CODED_COLUMNS
from casebook.operators.dictionaries import decode
from casebook.plans.encoding import prepare_model_table
from casebook.plans.encoding_sql import TARGET_TYPE_CODES
from casebook.plans.loads import build_location_dimension
from casebook.plans.loads_sql import BUILD_LOCATION_DIMENSION
from casebook.plans.shared_sql import CLEAN_SUBQUERY
from casebook.plans.warehouse_reports import extract_analytic_table
from casebook.plans.warehouse_reports_sql import EXTRACT_ANALYTIC_TABLE
from casebook.sources.outputs import JobOutputs
from casebook.warehouse.star import LOCATION
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb_query,
    report,
)


@pytest.fixture
def outputs(spark, tmp_path):
    return JobOutputs(spark, str(tmp_path))


def test_all_clean_rows_are_stored_with_nullable_location_id(spark, odd_dir, outputs):
    build_location_dimension(spark, odd_dir, outputs.root)
    assert outputs.read(LOCATION.name).columns == LOCATION.columns
    location_join_sql = (
        f"{CLEAN_SUBQUERY} NATURAL LEFT JOIN ({BUILD_LOCATION_DIMENSION})"
    )
    stored_df = outputs.read("incidents").select("_id", "id_ubicacion")
    assert_matches_sql(
        stored_df, f"SELECT _id, id_ubicacion FROM {location_join_sql}", odd_dir
    )


def test_extract_reports_row_count(spark, odd_dir, tmp_path):
    extract_analytic_table(spark, odd_dir, str(tmp_path))
    assert report(tmp_path, "extract") == {
        "rows": len(run_duckdb_query(odd_dir, EXTRACT_ANALYTIC_TABLE))
    }


def test_stored_model_table_can_be_decoded(spark, odd_dir, outputs):
    prepare_model_table(spark, odd_dir, outputs.root)
    decoded_df = decode(
        outputs.read("encoded"), outputs.read("dictionaries"), fallback=""
    )
    select_list = ", ".join(f"coalesce({name}::VARCHAR, '')" for name in CODED_COLUMNS)
    expected = run_duckdb_query(
        odd_dir, f"SELECT eventid, {select_list} FROM ({EXTRACT_ANALYTIC_TABLE})"
    )
    assert_rows_equal(decoded_df.select("eventid", *CODED_COLUMNS), expected)
    assert_matches_sql(outputs.read("target_type_codes"), TARGET_TYPE_CODES, odd_dir)
