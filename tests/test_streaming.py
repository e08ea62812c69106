"""Tests that streaming results are unaffected by out-of-order input, duplicates and restarts."""

from __future__ import annotations

from functools import partial
from random import Random

import pytest

from casebook.catalog import discover_jobs
from casebook.plans import backfills, backfills_sql
from casebook.sources.csv_files import read_chunks
from casebook.sources.folders import ChangedInputError, ProgressTracker
from casebook.sources.tables import read_incidents
from casebook.streaming.ingest import CsvIngestJob
from casebook.streaming.reports import DailyQualityJob, YearlyTrendJob
from casebook.streaming.updates import CleanUpdatesJob, CurrentIncidentsJob
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    crash_in,
    get_parquet_mtimes,
)
from tests.tables import (
    to_csv_bytes,
    create_table_df,
    make_incident,
    generate_edge_case_tables,
    update,
    write_parquet_file,
    write_tables,
)


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "feed").mkdir()
    return str(tmp_path / "feed"), str(tmp_path / "output")


@pytest.fixture
def deliver(tmp_path):
    def write_batch(rows):
        file_index = len(list(tmp_path.glob("feed/*")))
        write_parquet_file(
            tmp_path / "feed" / f"{file_index}.parquet", "incident_updates", rows
        )

    return write_batch


@pytest.mark.parametrize(
    ("kind", "batch_step", "sql"),
    [
        (CleanUpdatesJob, "catch_up", backfills_sql.STREAM_CLEAN_UPDATES),
        (CurrentIncidentsJob, "_apply", backfills_sql.STREAM_CURRENT_INCIDENTS),
        (YearlyTrendJob, "_apply", backfills_sql.STREAM_YEARLY_TREND),
        (DailyQualityJob, "_store", backfills_sql.STREAM_DAILY_QUALITY),
    ],
    ids=["clean", "current", "trend", "quality"],
)
def test_stream_matches_sql_after_out_of_order_overlapping_batches_and_crash(
    spark, tmp_path, folders, deliver, kind, batch_step, sql
):
    tables = generate_edge_case_tables()
    updates = tables["incident_updates"]
    Random(2).shuffle(updates)
    batch_1 = updates[:120]
    batch_2 = updates[80:200]
    batch_3 = updates[200:] + updates[:40]
    data_dir = write_tables(
        tmp_path / "data",
        incidents=tables["incidents"],
        incident_updates=batch_1 + batch_2 + batch_3,
    )
    extra_args = [read_incidents(spark, data_dir)] if kind is YearlyTrendJob else []
    create_job = partial(kind, spark, *folders, *extra_args)
    deliver(batch_1)
    create_job().catch_up()
    deliver(batch_2)
    with crash_in(kind, batch_step):
        create_job().catch_up()
    deliver(batch_3)
    create_job().catch_up()
    assert_matches_sql(create_job().result(), sql, data_dir)


def test_redeliveries_are_deduplicated_before_stateful_operator(
    spark, folders, deliver
):
    deliver([update(1, 1)] * 5000 + [update(2, 2)])
    job = CleanUpdatesJob(spark, *folders)
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        == 0
    )
    assert_rows_equal(job.result().select("update_id"), [(1,), (2,)])


def test_late_stale_version_does_not_restore_withdrawn_incident(
    spark, folders, deliver
):
    job = CurrentIncidentsJob(spark, *folders)
    history = [
        (update(1, 1, hour=1), [(1, 1)]),
        (update(2, 1, hour=3, withdrawn=True), []),
        (update(3, 1, hour=2), []),
        (update(4, 1, hour=3), [(4, 4)]),
    ]
    query = job.start()
    try:
        for version, expected in history:
            deliver([version])
            query.processAllAvailable()
            assert_rows_equal(job.result().select("update_id", "n_versions"), expected)
    finally:
        query.stop()


def test_withdrawal_deletes_stored_row_and_rewrites_one_bucket(
    spark, folders, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr("casebook.streaming.job.SHUFFLE_PARTITIONS_PER_BUCKET", 4)
    job = CurrentIncidentsJob(spark, *folders)
    table_path = tmp_path / "output" / "current"
    deliver([update(n, n) for n in range(1000)])
    job.catch_up()
    original_files = {
        path
        for path in get_parquet_mtimes(table_path)
        if path.parent.parent == table_path
    }
    deliver([update(1000, 7, withdrawn=True)])
    job.catch_up()
    assert_rows_equal(
        spark.read.parquet(str(table_path)).select("update_id"),
        zip({*range(1000)} - {7}),
    )
    rewritten_files = original_files - get_parquet_mtimes(table_path).keys()
    assert [
        len({path.parent for path in paths})
        for paths in (original_files, rewritten_files)
    ] == [8, 1]


def test_small_batch_reads_only_affected_placements_bucket(
    spark, folders, deliver, tmp_path
):
    job = YearlyTrendJob(
        spark,
        *folders,
        create_table_df(spark, "incidents", [make_incident(n) for n in range(3)]),
    )
    for path in get_parquet_mtimes(tmp_path / "output" / "placements"):
        if path.parent.name != "bucket=2001":
            path.write_text(
                "Corrupted for the test, so that any read of this file fails."
            )
    deliver([update(1, 1, iyear="2002")])
    job.catch_up()
    assert_rows_equal(job.result(), [(2000, 1, "Exitoso", 1), (2002, 1, "Exitoso", 2)])


def test_batch_reads_only_its_own_files_and_preserves_extra_columns(
    spark, folders, tmp_path, monkeypatch
):
    def read_chunks_spy(*args):
        chunks_df = read_chunks(*args)
        file_counts.append(len(chunks_df.inputFiles()))
        return chunks_df

    file_counts = []
    job = CsvIngestJob(spark, *folders)
    monkeypatch.setattr("casebook.streaming.ingest.read_chunks", read_chunks_spy)
    for file_stem, extra_column in [("a", "desk"), ("[a]", "Desk"), ("{a}*", "a.b")]:
        (tmp_path / "feed" / f"{file_stem}.csv").write_text(
            f"city,{extra_column}\nLima,x\n"
        )
        job.catch_up()
    assert file_counts == [1, 1, 1]
    stored_df = job.intake().loaded.select("desk", "Desk_2", "`a.b`")
    assert_rows_equal(
        stored_df, [("x", None, None), (None, "x", None), (None, None, "x")]
    )


def test_corrected_incident_is_retracted_from_previous_group(spark, folders, deliver):
    job = YearlyTrendJob(
        spark,
        *folders,
        create_table_df(spark, "incidents", [make_incident(0), make_incident(1)]),
    )
    assert_rows_equal(job.result(), [(2000, 1, "Exitoso", 1), (2001, 1, "Exitoso", 1)])
    deliver([update(1, 1, iyear="2000", success="0")])
    job.catch_up()
    assert_rows_equal(job.result(), [(2000, 1, "Exitoso", 1), (2000, 0, "Fallido", 1)])


def test_each_file_is_ingested_exactly_once_after_crash(spark, folders, tmp_path):
    content = to_csv_bytes(
        [["eventid", "city"], ["1", "Lima"], ["1", "Quito"], ["short"]]
    )
    assert CsvIngestJob(spark, *folders).result().isEmpty()
    (tmp_path / "feed" / "Peña desk 100%_1.csv").write_bytes(content)
    with crash_in(CsvIngestJob, "_load"):
        CsvIngestJob(spark, *folders).catch_up()
    (tmp_path / "feed" / "drop_2.csv").write_bytes(content)
    (tmp_path / "feed" / "notes_3.txt").write_bytes(content)
    job = CsvIngestJob(spark, *folders)
    job.catch_up()
    assert_rows_equal(job.result().drop("file_name"), [(1, 2, 1, 1), (2, 2, 1, 1)])


def test_backfill_is_idempotent_and_preserves_session_config(spark, odd_dir, tmp_path):
    original_conf = spark.conf.getAll
    for _ in range(2):
        daily_quality_df = backfills.stream_daily_quality(spark, odd_dir, str(tmp_path))
        assert_matches_sql(
            daily_quality_df, backfills_sql.STREAM_DAILY_QUALITY, odd_dir
        )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("name", discover_jobs(backfills))
def test_backfill_refuses_to_resume_after_input_grows(spark, tmp_path, name):
    run_backfill = partial(
        discover_jobs(backfills)[name], spark, output_dir=str(tmp_path / "output")
    )
    with crash_in(ProgressTracker, "bind_to"):
        run_backfill(write_tables(tmp_path / "data"))
    with pytest.raises(ChangedInputError, match="use a new folder"):
        run_backfill(write_tables(tmp_path / "data", **generate_edge_case_tables()))
