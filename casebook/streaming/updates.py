"""Tables maintained from the update feed: cleaned updates, scores and current incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from casebook.models.features import OUTCOME, features_from_incidents
from casebook.models.scoring import Scorer
from casebook.operators.cleaning import clean
from casebook.operators.versions import (
    UPDATE_ID,
    VERSION_ORDER,
    has_event_id,
    deduplicate_updates,
    without_withdrawals,
)
from casebook.schema import ANALYSIS_COLUMNS, EVENT_ID
from casebook.sources.tables import build_string_schema
from casebook.streaming.job import StreamJob, read_update_stream


def _clean_updates(updates_df: DataFrame) -> DataFrame:
    return clean(without_withdrawals(updates_df), keep=[UPDATE_ID])


class CleanUpdatesJob(StreamJob):
    """Appends valid, typed updates to a table, dropping duplicates however late they arrive."""

    def _rows(self) -> DataFrame:
        return deduplicate_updates(
            _clean_updates(read_update_stream(self.spark, self.source_dir))
        )

    def writer(self) -> DataStreamWriter:
        return (
            self._rows()
            .writeStream.format("parquet")
            .option("path", self.outputs.path("clean"))
        )

    def result(self) -> DataFrame:
        return self.outputs.read("clean", self._rows().schema)


class ScoredUpdatesJob(StreamJob):
    """Scores each valid update with the model in ``model_dir`` and appends the results."""

    def __init__(
        self, spark: SparkSession, source_dir: str, output_dir: str, model_dir: str
    ):
        super().__init__(spark, source_dir, output_dir)
        self.scorer = Scorer.load(spark, model_dir)

    def writer(self) -> DataStreamWriter:
        features_df = features_from_incidents(
            _clean_updates(read_update_stream(self.spark, self.source_dir)), UPDATE_ID
        )
        return deduplicate_updates(features_df).writeStream.foreachBatch(self._score)

    def _score(self, batch_df: DataFrame, batch_id: int) -> None:
        features_df = self._store_batch("model_columns", batch_df, batch_id)
        self._store_batch(
            "scores", self.scorer.score(features_df, UPDATE_ID, OUTCOME), batch_id
        )

    def result(self) -> DataFrame:
        schema = f"{UPDATE_ID} bigint, {OUTCOME} bigint, score double"
        return self.outputs.read("scores", schema).drop("batch")


class CurrentIncidentsJob(StreamJob):
    """Maintains a table with the latest version of every incident that is not withdrawn.

    Withdrawals stay in the streaming state as tombstones, so a late, older version cannot restore
    an incident. Each micro-batch is upserted into ``current``, which is readable as plain Parquet.
    """

    _SCHEMA = f"{build_string_schema(ANALYSIS_COLUMNS)}, {UPDATE_ID} bigint, n_versions bigint"

    def __init__(self, spark: SparkSession, source_dir: str, output_dir: str):
        super().__init__(spark, source_dir, output_dir)
        self.table = self._keyed_table(
            "current", StructType.fromDDL(self._SCHEMA)
        ).create()

    def writer(self) -> DataStreamWriter:
        updates_df = deduplicate_updates(
            read_update_stream(self.spark, self.source_dir).filter(has_event_id())
        )
        value_columns = [name for name in ANALYSIS_COLUMNS if name != EVENT_ID]
        latest_version = F.max(
            F.struct(*VERSION_ORDER, "withdrawn", *value_columns)
        ).alias("newest")
        incidents_df = updates_df.groupBy(EVENT_ID).agg(
            latest_version, F.count("*").alias("n_versions")
        )
        changes_df = incidents_df.select(EVENT_ID, "newest.*", "n_versions")
        return changes_df.writeStream.outputMode("update").foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = self._store_batch("changes", batch_df, batch_id)
        self.table.upsert(str(batch_id), lambda: changes_df, without_withdrawals)

    def result(self) -> DataFrame:
        return self.table.read()
