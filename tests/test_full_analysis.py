"""End-to-end tests for the analysis pipeline, from CSV ingestion to small tree ensembles."""

from __future__ import annotations

from pathlib import Path
from threading import Barrier, get_ident
from unittest.mock import patch

from casebook.concurrency import run_concurrently
from casebook.models import recipes
from casebook.plans import full_analysis
from casebook.plans.full_analysis import MODEL_STAGES, AnalysisPipeline
from casebook.plans.reports_sql import TOP_COUNTRIES_BY_OUTCOME
from casebook.schema import SOURCE_DATA_COLUMNS
from tests.helpers import assert_matches_sql, crash_in, get_parquet_mtimes
from tests.tables import to_csv_bytes, make_incident, write_tables

SMALL_RECIPES = (
    recipes.SUCCESS_FOREST.tuned(numTrees=5, maxDepth=3, featureSubsetStrategy="all"),
    recipes.TARGET_CODE_FOREST.tuned(
        numTrees=5, maxDepth=3, featureSubsetStrategy="all"
    ),
    recipes.SUCCESS_BOOSTING.tuned(maxIter=3),
)


def collect_stage_metrics(summary_df):
    return {
        stage: metric if n is None else n for stage, n, metric in summary_df.collect()
    }


def test_pipeline_resumes_after_failure_without_rerunning_completed_stages(
    spark, tmp_path
):
    records = [
        make_incident(
            n, success=str(n % 2), attacktype1_txt=str(n % 2), targtype1_txt=str(n % 2)
        )
        for n in range(200)
    ]
    records += [
        records[0],
        make_incident(300, eventid="pending"),
        make_incident(301, iday="0"),
    ]
    header = [*SOURCE_DATA_COLUMNS, "source"]
    rows = [[record.get(name) for name in header] for record in records]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "incidents.csv").write_bytes(
        to_csv_bytes([header, *rows, ["short"]])
    )
    pipeline = AnalysisPipeline(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), SMALL_RECIPES
    )
    output_root = Path(pipeline.outputs.root)

    with crash_in(full_analysis, "store_correlations"):
        pipeline.run()
    completed_mtimes = (
        get_parquet_mtimes(output_root).items()
        - get_parquet_mtimes(output_root / "correlations").items()
    )
    restarted_pipeline = AnalysisPipeline(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), SMALL_RECIPES
    )

    assert collect_stage_metrics(restarted_pipeline.run()) == {
        "raw": 203,
        "quarantined": 1,
        "clean": 202,
        "facts": 200,
        "rejected": 2,
        "analytic": 200,
        "encoded": 200,
        "correlation": 55,
        **dict.fromkeys(MODEL_STAGES, 1.0),
    }
    assert completed_mtimes <= get_parquet_mtimes(output_root).items()
    assert pipeline.outputs.read("checks/missing_values").first().variable == "source"
    reference_dir = write_tables(tmp_path / "tables", incidents=records)
    top_countries_df = pipeline.outputs.read("reports/top_countries")
    assert_matches_sql(top_countries_df, TOP_COUNTRIES_BY_OUTCOME, reference_dir)


def test_empty_input_yields_zero_rows_and_null_metrics(spark, empty_dir, tmp_path):
    summary = collect_stage_metrics(
        full_analysis.run_full_analysis(spark, empty_dir, str(tmp_path))
    )
    assert (
        collect_stage_metrics(
            full_analysis.run_full_analysis(spark, empty_dir, str(tmp_path))
        )
        == summary
    )
    assert [summary.pop(stage) for stage in ("correlation", *MODEL_STAGES)] == [
        55,
        *[None] * 3,
    ]
    assert list(summary.values()) == [0] * 7


def test_stage_runs_queries_sequentially_then_releases_resources(spark, tmp_path):
    (tmp_path / "in").mkdir()
    pipeline = AnalysisPipeline(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert (
        pipeline._stage("a", lambda: run_concurrently(spark, [get_ident] * 3))
        == [get_ident()] * 3
    )
    with patch.object(full_analysis, "release_unused") as mock_release:
        assert pipeline._stage("b", lambda: mock_release.call_count) == 0
    mock_release.assert_called_once_with(spark)
    assert sorted(run_concurrently(spark, [Barrier(2, timeout=30).wait] * 2)) == [0, 1]
