"""End-to-end analysis pipeline, from CSV ingestion to three evaluated models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casebook.concurrency import one_at_a_time
from casebook.models.experiment import Experiment
from casebook.models.recipes import STANDARD_RECIPES, Recipe, TaskType
from casebook.operators import profile
from casebook.operators.columns import drop_columns
from casebook.operators.duplicates import count_duplicates
from casebook.plans.cleaning import write_clean_table
from casebook.plans.correlation import store_correlations
from casebook.plans.ingest import load_csv_folder
from casebook.plans.reports import store_reports
from casebook.schema import DETAIL_COLUMNS, EVENT_ID, ROW_ID
from casebook.session import release_unused
from casebook.sources.landing import (
    LOADED,
    QUARANTINED,
    LINEAGE_COLUMNS,
    LandingTable,
    fingerprint,
)
from casebook.sources.outputs import JobOutputs
from casebook.sources.replay import read_archived_files, unpack_files
from casebook.sources.tables import table_path
from casebook.warehouse.analytic import flatten
from casebook.warehouse.refresh import WarehouseRefresh
from casebook.warehouse.star import FACTS
from casebook.warehouse.store import Warehouse

MODEL_STAGES = ("forest_classifier", "forest_regressor", "boosted_classifier")

_HEADLINE_METRIC = {
    TaskType.PROBABILITY: "auc",
    TaskType.NUMBER: "r2",
    TaskType.CLASS: "accuracy",
}


class StageError(RuntimeError):
    """Raised when a pipeline stage fails. Completed stages are preserved for the next run."""


class AnalysisPipeline:
    """Resumable analysis pipeline for the CSV files in ``input_dir``.

    Outputs are written to a subdirectory of ``output_dir`` named after the input fingerprint.
    Each stage reads the persisted outputs of earlier stages, so a rerun on the same files skips
    completed stages, and a run on different files does not overwrite these outputs.

    Stages and their queries run sequentially to limit peak Spark driver memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        recipes: Sequence[Recipe] = STANDARD_RECIPES,
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.recipes = dict(zip(MODEL_STAGES, recipes, strict=True))
        self.outputs = JobOutputs(spark, output_dir).section(
            f"input-{fingerprint(spark, input_dir)}"
        )
        self.warehouse = Warehouse(spark, self.outputs.path("warehouse"))

    def run(self) -> DataFrame:
        """Run all pending stages and return a summary of row counts and holdout metrics."""
        ingest_result = self._stage("ingest", self._ingest)
        schema = StructType.fromJson(ingest_result["schema"])
        raw = LandingTable(self.outputs.read("records", schema)).loaded.drop(
            *LINEAGE_COLUMNS
        )
        counts = {
            "raw": ingest_result[LOADED],
            "quarantined": ingest_result[QUARANTINED],
        }
        counts["clean"] = self._stage(
            "clean", lambda: write_clean_table(raw, self.outputs).count()
        )
        self._stage("checks", partial(self._check, raw))
        self._stage("reports", self._report)
        counts |= self._stage("warehouse", self._load)
        counts["encoded"] = self._stage("encode", self._encode)
        counts["correlation"] = self._stage("correlation", self._correlate)
        metrics = {
            stage: self._stage(stage, partial(self._train, recipe))
            for stage, recipe in self.recipes.items()
        }
        rows = [(stage, n, None) for stage, n in counts.items()]
        rows += [(stage, None, metric) for stage, metric in metrics.items()]
        return self.outputs.write_rows(
            "summary", rows, "stage string, n_rows long, metric double"
        )

    def _stage(self, name: str, stage_fn: Callable[[], Any]) -> Any:
        try:
            with one_at_a_time():
                result = self.outputs.progress.once(name, stage_fn)
        except Exception as error:
            raise StageError(f"The {name} stage failed: {error}") from error
        release_unused(self.spark)
        return result

    def _ingest(self) -> dict[str, Any]:
        landing_table = load_csv_folder(self.input_dir, self.outputs)
        return {
            **landing_table.counts(),
            "schema": landing_table.records.schema.jsonValue(),
        }

    def _check(self, raw: DataFrame) -> None:
        incidents = self.outputs.read("clean").drop(ROW_ID)
        self.outputs.section("checks").write_all(
            {
                "missing_values": profile.rank_incomplete_columns(raw),
                "duplicates": count_duplicates(raw, EVENT_ID),
                "raw_summary": profile.describe_text_columns(raw),
                "clean_nulls": profile.count_nulls(incidents),
                "category_domains": profile.summarize_cardinality(incidents),
            }
        )

    def _report(self) -> None:
        store_reports(self.outputs.read("clean"), self.outputs.section("reports"))

    def _load(self) -> dict[str, int]:
        refresh = WarehouseRefresh(
            self.warehouse, self.outputs.read("clean"), "refresh"
        )
        refresh.run()
        star_tables = self.warehouse.read()
        return {
            "facts": star_tables[FACTS].count(),
            "rejected": refresh.rejected().count(),
            "analytic": self.outputs.write("analytic", flatten(star_tables)).count(),
        }

    def _encode(self) -> int:
        features_df = drop_columns(self.outputs.read("analytic"), DETAIL_COLUMNS)
        split_key = F.col(EVENT_ID).cast("string")
        return Experiment.on_table(
            features_df, split_key, self.outputs.section("models")
        ).encoded.count()

    def _correlate(self) -> int:
        encoded_df = Experiment.open(self.outputs.section("models")).encoded
        return store_correlations(
            encoded_df, self.outputs.section("correlations")
        ).count()

    def _train(self, recipe: Recipe) -> float | None:
        result = Experiment.open(self.outputs.section("models")).run(recipe)
        return result.metrics[_HEADLINE_METRIC[recipe.task]]


def run_full_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run quality checks, reports, warehouse load, correlations and training on the source CSVs."""
    outputs = JobOutputs.for_job(spark, "run_full_analysis", output_dir)
    # Unpack the archive only once so that a restart sees the same input files.
    landing_name = (
        f"landing-{fingerprint(spark, table_path(data_dir, 'incident_files'))}"
    )
    unpack = partial(
        unpack_files,
        read_archived_files(spark, data_dir, ".csv"),
        outputs.path(landing_name),
    )
    return AnalysisPipeline(
        spark, outputs.progress.once(landing_name, unpack), outputs.root
    ).run()
