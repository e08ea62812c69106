"""Backfill the streaming jobs' tables by replaying archived deliveries.

The archive is replayed in arrival order, in a few batches. After each batch the job resumes from
its checkpoint and stops again, so a backfill uses the same code path as a scheduled run.

Each output directory is bound to a fingerprint of the input tables. An interrupted backfill
resumes there, or raises :class:`~casebook.sources.folders.ChangedInputError` if the inputs changed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from casebook.plans.inputs import read_clean_incidents, read_updates, fingerprint_tables
from casebook.plans.modelling import save_outcome_model
from casebook.sources.outputs import JobOutputs, replace_table
from casebook.sources.replay import (
    read_archived_files,
    arrival_cuts,
    split_by_arrival_time,
    unpack_files,
)
from casebook.sources.tables import read_incidents
from casebook.streaming.ingest import CsvIngestJob
from casebook.streaming.job import StreamJob
from casebook.streaming.reports import DailyQualityJob, YearlyTrendJob
from casebook.streaming.updates import (
    CleanUpdatesJob,
    CurrentIncidentsJob,
    ScoredUpdatesJob,
)

N_PARTS = 2

_FILES = "incident_files"
_FEED = "incident_updates"
_RAW = "incidents"

JobFactory = Callable[[SparkSession, str, str], StreamJob]


def _replay(
    archive: DataFrame,
    arrived_at: str,
    write_batch: Callable[[DataFrame, str, int], None],
    job_factory: JobFactory,
    outputs: JobOutputs,
) -> DataFrame:
    """Write each archive batch to the source directory once, running the job after each batch."""
    source_dir = outputs.path("arrivals")
    job = job_factory(outputs.spark, source_dir, outputs.root)
    boundaries = outputs.progress.once(
        "cuts", partial(arrival_cuts, archive, arrived_at, N_PARTS)
    )
    for batch_id, batch in enumerate(
        split_by_arrival_time(archive, arrived_at, boundaries)
    ):
        outputs.progress.once(
            f"part-{batch_id}", partial(write_batch, batch, source_dir, batch_id)
        )
        job.catch_up()
    return job.result()


def _create_job_outputs(
    spark: SparkSession, data_dir: str, job: str, output_dir: str | None, *tables: str
) -> JobOutputs:
    outputs = JobOutputs.for_job(spark, job, output_dir)
    outputs.progress.bind_to(f"{job}-{fingerprint_tables(spark, data_dir, *tables)}")
    return outputs


def _replay_updates(
    data_dir: str, job_factory: JobFactory, outputs: JobOutputs
) -> DataFrame:
    def write_batch(updates: DataFrame, source_dir: str, batch_id: int) -> None:
        replace_table(updates, join(source_dir, f"delivery-{batch_id}"))

    archive = read_updates(outputs.spark, data_dir)
    return _replay(archive, "received_at", write_batch, job_factory, outputs)


def stream_ingest_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the delivered CSV files into the raw table and return per-file ingestion counts."""

    def write_batch(files: DataFrame, source_dir: str, batch_id: int) -> None:
        unpack_files(files, source_dir)

    outputs = _create_job_outputs(
        spark, data_dir, "stream_ingest_csv_files", output_dir, _FILES
    )
    archive = read_archived_files(spark, data_dir, ".csv")
    counts = _replay(archive, "arrived_at", write_batch, CsvIngestJob, outputs).drop(
        "file_name"
    )
    return archive.select("file_id").join(counts, "file_id", "left").fillna(0)


def stream_clean_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the update feed into a typed table, dropping withdrawals and duplicate deliveries."""
    outputs = _create_job_outputs(
        spark, data_dir, "stream_clean_updates", output_dir, _FEED
    )
    return _replay_updates(data_dir, CleanUpdatesJob, outputs)


def stream_current_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the update feed into a table holding the latest version of each incident."""
    outputs = _create_job_outputs(
        spark, data_dir, "stream_current_incidents", output_dir, _FEED
    )
    return _replay_updates(data_dir, CurrentIncidentsJob, outputs)


def stream_yearly_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the yearly outcome report as updates change and withdraw incidents."""
    outputs = _create_job_outputs(
        spark, data_dir, "stream_yearly_trend", output_dir, _FEED, _RAW
    )
    job_factory = partial(YearlyTrendJob, incidents=read_incidents(spark, data_dir))
    return _replay_updates(data_dir, job_factory, outputs)


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the feed's late, withdrawn and incomplete updates by change date."""
    outputs = _create_job_outputs(
        spark, data_dir, "stream_daily_quality", output_dir, _FEED
    )
    return _replay_updates(data_dir, DailyQualityJob, outputs)


def stream_score_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the boosted outcome model, then score each update as it arrives.

    Restarts reuse the saved model so that all stored scores come from the same model.
    """
    outputs = _create_job_outputs(
        spark, data_dir, "stream_score_updates", output_dir, _FEED, _RAW
    )
    train_model = partial(
        save_outcome_model, read_clean_incidents(spark, data_dir), outputs
    )
    model_dir = outputs.progress.once("model", train_model)
    return _replay_updates(
        data_dir, partial(ScoredUpdatesJob, model_dir=model_dir), outputs
    )
