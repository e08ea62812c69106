"""Tests for scratch storage, progress tracking, concurrency and the CLI."""

from __future__ import annotations

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from casebook import cli
from casebook.catalog import JOBS
from casebook.concurrency import run_concurrently
from casebook.plans.cleaning_sql import CLEAN_INCIDENTS, INCIDENT_DATES
from casebook.sources.folders import ProgressTracker
from casebook.sources.outputs import JobOutputs
from casebook.sources.scratch import new_scratch_path, pin, get_shared_folder
from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.tables import make_incident, write_tables


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = pin(spark.range(5))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 5
    )
    assert Path(new_scratch_path(spark, "job")).is_relative_to(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_job_outputs_do_not_overwrite_external_files(spark, tmp_path):
    outputs = JobOutputs(spark, str(tmp_path))
    spark.range(3).write.parquet(outputs.path("theirs"))
    with pytest.raises(FileExistsError):
        outputs.write("theirs", spark.range(1))
    assert outputs.read("theirs").count() == 3
    assert [outputs.write("ours", spark.range(n)).count() for n in (2, 1)] == [2, 1]


def test_progress_tracker_records_only_completed_steps(spark, tmp_path):
    with pytest.raises(ZeroDivisionError):
        ProgressTracker(spark, str(tmp_path)).once("step", lambda: 1 / 0)
    assert ProgressTracker(spark, str(tmp_path)).once("step", lambda: {"rows": 3}) == {
        "rows": 3
    }
    assert ProgressTracker(spark, str(tmp_path)).once("step", lambda: 1 / 0) == {
        "rows": 3
    }


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))]
        )
    assert completed


def test_cli_lists_all_jobs(capsys):
    cli.main(["list"])
    job_lines = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[:1] == " "
    ]
    assert [name for name, *description in job_lines if description] == list(JOBS)


@pytest.mark.parametrize(
    ("name", "sql", "folders"),
    [
        ("clean_incidents", CLEAN_INCIDENTS, {"clean", "result"}),
        ("incident_dates", INCIDENT_DATES, {"result"}),
    ],
    ids=["storing", "computing"],
)
def test_cli_runs_job(spark, odd_dir, tmp_path, name, sql, folders):
    cli.main(["run", name, odd_dir, str(tmp_path)])
    assert {path.name for path in tmp_path.glob("[!.]*/")} == folders
    assert_matches_sql(spark.read.parquet(str(tmp_path / "result")), sql, odd_dir)


@pytest.mark.parametrize(
    ("arguments", "column", "expected"),
    [
        ("top_countries_by_outcome --top-n 1", "country_txt", ["Peru"]),
        ("top_groups_by_outcome --top-n 1", "gname", ["Ash"]),
        ("top_groups_by_outcome --top-n 1 --no-exclude-unknown", "gname", ["Unknown"]),
        ("duplicate_key_count --key city", "duplicates", [2]),
    ],
)
def test_cli_forwards_job_arguments(spark, tmp_path, arguments, column, expected):
    country_groups = [("Peru", "Unknown"), ("Peru", "Unknown"), ("Chad", "Ash")]
    records = [
        make_incident(n, country_txt=c, gname=g)
        for n, (c, g) in enumerate(country_groups)
    ]
    cli.main(
        [
            "run",
            *arguments.split(),
            write_tables(tmp_path, incidents=records),
            str(tmp_path),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")).select(column), zip(expected)
    )
