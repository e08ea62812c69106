"""Full refresh: rebuild all eight tables from cleaned incidents.

To resume an interrupted refresh, rerun it with the same load id. Tables and ids that were already
written are reused, and readers see the previous release until the refresh is published.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casebook.concurrency import run_concurrently
from casebook.operators.columns import require_columns
from casebook.sources.landing import LOADED, QUARANTINED, record_status
from casebook.sources.outputs import replace_folders
from casebook.warehouse.conform import REQUIRED_COLUMNS, conform, with_rejection_reason
from casebook.warehouse.dimensions import build_bridge, build_dimension, build_facts
from casebook.warehouse.keys import assert_keys_hold
from casebook.warehouse.star import BRIDGE, DIMENSIONS, FACTS
from casebook.warehouse.store import TableFolders, Load, Warehouse


class WarehouseRefresh:
    """A full rebuild of ``warehouse`` from ``incidents``. Missing columns raise before writing."""

    def __init__(self, warehouse: Warehouse, incidents: DataFrame, load_id: str):
        require_columns(incidents, REQUIRED_COLUMNS)
        self.warehouse = warehouse
        self.incidents = incidents.select(*REQUIRED_COLUMNS)
        self.load = Load(warehouse, load_id)

    def accepted(self) -> DataFrame:
        """Return the valid incidents, conformed to the warehouse schema."""
        return conform(self._screened().filter(F.col("status") == LOADED))

    def rejected(self) -> DataFrame:
        """Return the quarantined incidents, each with its rejection ``reason``."""
        return self._screened().filter(F.col("status") == QUARANTINED).drop("status")

    def write_dimensions(self) -> TableFolders:
        """Run the first phase of a refresh: create the tables if absent and write dimensions."""
        _, accepted_df = run_concurrently(
            self.warehouse.spark, [self.warehouse.create, self.accepted]
        )
        return self.load.write(
            {d: partial(build_dimension, accepted_df, d) for d in DIMENSIONS}
        )

    def run(self) -> None:
        """Run the remaining refresh steps, validate the keys and publish the release."""
        if self.warehouse.exists() and self.warehouse.current().loads == [self.load.id]:
            return
        folders = self.write_dimensions()
        inputs = self.accepted(), self.warehouse.read(folders)
        folders |= self.load.write(
            {
                FACTS: partial(build_facts, *inputs),
                BRIDGE: partial(build_bridge, *inputs),
            }
        )
        assert_keys_hold(self.warehouse.read(folders))
        self.warehouse.replace_with(self.load, folders)

    def _screened(self) -> DataFrame:
        """Return the input with its validation status, staged once so all tables are consistent."""
        path = self.load.path("incidents")

        def stage_incidents() -> dict:
            checked_df = with_rejection_reason(self.incidents)
            staged_df = checked_df.select("*", record_status(F.col("reason").isNull()))
            replace_folders(staged_df, path, "status")
            return staged_df.schema.jsonValue()

        schema = StructType.fromJson(
            self.load.progress.once("incidents", stage_incidents)
        )
        return self.warehouse.spark.read.schema(schema).parquet(path)
