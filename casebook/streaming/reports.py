"""Reports maintained incrementally from the update feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from casebook.functions.dates import has_complete_date
from casebook.functions.numbers import lenient_integer
from casebook.operators.cleaning import convert_numbers
from casebook.operators.duplicates import first_per_key
from casebook.operators.trends import format_yearly_report
from casebook.operators.versions import (
    UPDATE_ID,
    VERSION_ORDER,
    with_initial_version,
    has_event_id,
    is_withdrawn,
    get_latest_updates,
    deduplicate_updates,
)
from casebook.schema import ANALYSIS_COLUMNS, EVENT_ID, ROW_ID
from casebook.streaming.job import StreamJob, read_update_stream

_DATE_OUTCOME_COLUMNS = ["iyear", "imonth", "iday", "success"]
_INITIAL_BATCH_ID = -1


def _with_report_keys(versions_df: DataFrame) -> DataFrame:
    """Return each version's yearly report grouping keys and whether the report counts it."""
    is_counted = (has_complete_date() & ~is_withdrawn()).alias("counted")
    return convert_numbers(versions_df).select(
        EVENT_ID, *VERSION_ORDER, "iyear", "success", is_counted
    )


def _to_count_deltas(report_keys_df: DataFrame, delta: int) -> DataFrame:
    return report_keys_df.filter("counted").select(
        "iyear", "success", F.lit(delta).alias("n")
    )


def _sum_count_deltas(deltas_df: DataFrame) -> DataFrame:
    return (
        deltas_df.groupBy("iyear", "success")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") != 0)
    )


class YearlyTrendJob(StreamJob):
    """Incrementally updates the yearly outcome report of ``incidents`` from the update feed.

    A keyed table stores each incident's current report keys. Each micro-batch looks up its
    incidents there, upserts newer versions and adds the net deltas to the previous batch's counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str,
        incidents: DataFrame,
    ):
        super().__init__(spark, source_dir, output_dir)
        records_df = incidents.filter(has_event_id()).select(
            ROW_ID, EVENT_ID, *_DATE_OUTCOME_COLUMNS
        )
        deduplicated_df = first_per_key(convert_numbers(records_df), EVENT_ID, [ROW_ID])
        initial_df = _with_report_keys(with_initial_version(deduplicated_df))
        self.placements = self._keyed_table("placements", initial_df.schema).create(
            initial_df
        )
        self.outputs.progress.once(
            "start",
            lambda: self._publish(
                _to_count_deltas(self.placements.read(), 1), _INITIAL_BATCH_ID
            ),
        )

    def writer(self) -> DataStreamWriter:
        report_keys_df = _with_report_keys(
            read_update_stream(self.spark, self.source_dir)
        )
        return report_keys_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = self._store_batch(
            "changes", get_latest_updates(batch_df), batch_id
        )
        existing_df = self.placements.read_around(incoming_df).select(
            EVENT_ID, F.struct("*").alias("old")
        )
        old_version = F.struct(
            *(F.col(f"old.{name}").alias(name) for name in VERSION_ORDER)
        )
        newer_df = incoming_df.join(existing_df, EVENT_ID, "left").filter(
            F.struct(*VERSION_ORDER) > old_version
        )
        # Write the changes before the upsert, so that a retry computes the same deltas.
        changes_df = self.outputs.write_once(f"moves/batch={batch_id}", newer_df)
        self.placements.upsert(str(batch_id), lambda: changes_df)
        deltas_df = _to_count_deltas(changes_df, 1).union(
            _to_count_deltas(changes_df.select("old.*"), -1)
        )
        self._publish(
            self.outputs.read(f"counts/batch={batch_id - 1}").union(deltas_df), batch_id
        )

    def _publish(self, deltas_df: DataFrame, batch_id: int) -> None:
        counts_df = self._store_batch("counts", _sum_count_deltas(deltas_df), batch_id)
        self.outputs.write("report", format_yearly_report(counts_df))

    def result(self) -> DataFrame:
        return self.outputs.read("report")


def _quality_metrics() -> dict[str, Column]:
    """Build the per-update expressions that are summed into daily data quality metrics."""
    fields = F.array(*ANALYSIS_COLUMNS)
    month, day = (lenient_integer(F.col(name)) for name in ("imonth", "iday"))
    completeness_metrics = {
        "nulos": F.size(F.filter(fields, lambda value: value.isNull())),
        "vacios": F.size(F.filter(fields, lambda value: value == "")),
        "n_incomplete": (month == 0) | (day == 0),
    }
    metrics = {
        "n_updates": F.lit(1),
        "n_late": F.col("received_at") - F.col("changed_at")
        > F.expr("INTERVAL 24 HOURS"),
        "n_withdrawn": is_withdrawn(),
        **{
            name: F.when(~is_withdrawn(), metric)
            for name, metric in completeness_metrics.items()
        },
    }
    return {name: metric.cast("bigint") for name, metric in metrics.items()}


def daily_quality(updates_df: DataFrame) -> DataFrame:
    """Aggregate data quality metrics by change date.

    Delivery counts include duplicates; lateness, withdrawal and completeness metrics use
    deduplicated updates. The input may be a streaming or batch DataFrame. Updates are projected to
    their metrics before the shuffle.
    """
    metrics = _quality_metrics()
    change_date = F.col("changed_at").cast("date").alias("changed_on")
    metrics_df = updates_df.select(
        UPDATE_ID, change_date, *(value.alias(name) for name, value in metrics.items())
    )
    deliveries_df = updates_df.select(change_date, F.lit(1).alias("n_deliveries"))
    combined_df = deliveries_df.unionByName(
        deduplicate_updates(metrics_df), allowMissingColumns=True
    )
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ["n_deliveries", *metrics]
    )
    return combined_df.groupBy("changed_on").agg(*sums)


class DailyQualityJob(StreamJob):
    """Maintains a :func:`daily_quality` table. Late rows count toward their change date."""

    def _days(self) -> DataFrame:
        return daily_quality(read_update_stream(self.spark, self.source_dir))

    def writer(self) -> DataStreamWriter:
        return self._days().writeStream.outputMode("complete").foreachBatch(self._store)

    def _store(self, daily_metrics_df: DataFrame, batch_id: int) -> None:
        self.outputs.write("daily_quality", daily_metrics_df)

    def result(self) -> DataFrame:
        return self.outputs.read("daily_quality", self._days().schema)
