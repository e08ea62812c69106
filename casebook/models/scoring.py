"""Batch scoring of new records with a saved model and its encoding dictionaries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.models.training import Model
from casebook.operators.columns import categorical_columns
from casebook.operators.dictionaries import encode
from casebook.sources.outputs import JobOutputs


@dataclass(frozen=True)
class Scorer:
    """A fitted model and the dictionaries needed to encode its input features."""

    model: Model
    dictionaries: DataFrame

    def save(self, path: str, *targets: str) -> None:
        """Write the model and the dictionaries for its predictors and ``targets`` to ``path``."""
        spark = self.dictionaries.sparkSession
        required_dictionaries = self.dictionaries.filter(
            F.col("column_name").isin(*self.model.fills, *targets)
        )
        JobOutputs(spark, path).write("dictionaries", required_dictionaries)
        self.model.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorer:
        """Load a scorer written by :meth:`save`."""
        return cls(
            Model.load(spark, path), JobOutputs(spark, path).read("dictionaries")
        )

    def score(self, features_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Score each row of a feature table, returning ``passthrough_cols`` unchanged and a ``score``.

        Blank and unseen categories are treated as missing.
        """
        input_df = features_df.select(
            F.struct(*passthrough_cols).alias("_carried"), *self.model.fills
        )
        scored_df = self.model.predict(
            encode(input_df, self.dictionaries, categorical_columns(input_df))
        )
        return scored_df.select("_carried.*", F.col("predicted").alias("score"))
