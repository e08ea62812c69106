"""PCA. Two aggregations build a small covariance matrix, which is decomposed on the driver."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.numbers import finite_or_null
from casebook.functions.text import column

LOADINGS_SCHEMA = (
    "component bigint, predictor string, loading double, variance double, share double"
)


def _z_scores(df: DataFrame, feature_cols: Sequence[str]) -> dict[str, Column]:
    """Return z-scores using the sample stddev; missing values and constant columns give 0."""
    values = {
        name: finite_or_null(column(name).cast("double")) for name in feature_cols
    }
    # Rounding error can give a constant column a tiny stddev, so compare min and max instead.
    moments = (
        F.array(F.avg(x), F.when(F.min(x) < F.max(x), F.stddev(x)))
        for x in values.values()
    )
    return {
        name: F.coalesce(
            finite_or_null((values[name] - mean) / (stddev or None)), F.lit(0.0)
        )
        for name, (mean, stddev) in zip(feature_cols, df.agg(*moments).first())
    }


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model: z-score expressions, unit eigenvectors and their variances, largest first.

    Each vector is signed so that its entry of largest magnitude is positive.
    """

    standardised: dict[str, Column]
    vectors: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, feature_cols: Sequence[str]) -> PrincipalComponents:
        """Fit the principal components on all rows of ``df``."""
        z_scores = _z_scores(df, feature_cols)
        pairs = combinations_with_replacement(map(column, feature_cols), 2)
        covariances = (F.try_divide(F.sum(a * b), F.count("*") - 1) for a, b in pairs)
        upper_triangle = df.withColumns(z_scores).agg(*covariances).first()
        cov_matrix = np.zeros((len(feature_cols), len(feature_cols)))
        cov_matrix[np.triu_indices(len(feature_cols))] = [
            cov or 0.0 for cov in upper_triangle
        ]
        variances, vectors = np.linalg.eigh(cov_matrix, UPLO="U")
        signed_vectors = [
            vector * np.sign(max(vector, key=abs)) for vector in vectors.T[::-1]
        ]
        return cls(z_scores, np.array(signed_vectors), np.maximum(variances[::-1], 0))

    def project(
        self, df: DataFrame, n_components: int, *passthrough_cols: str
    ) -> DataFrame:
        """Return ``passthrough_cols`` unchanged, plus the component scores ``pc1``, ``pc2``, etc."""
        z_scores = (z_score.alias(name) for name, z_score in self.standardised.items())
        rows = df.select(F.struct(*passthrough_cols).alias("_carried"), *z_scores)

        def project_onto(vector: np.ndarray) -> Column:
            return sum(
                column(name) * weight for name, weight in zip(self.standardised, vector)
            )

        top_components = enumerate(self.vectors[:n_components].tolist(), start=1)
        return rows.select(
            "_carried.*",
            *(project_onto(vector).alias(f"pc{n}") for n, vector in top_components),
        )

    def loadings(self) -> list[tuple]:
        """Return ``LOADINGS_SCHEMA`` rows. ``share``, the explained variance ratio, is null if the total is 0."""
        total = self.variances.sum().item()
        components = zip(self.vectors, self.variances.tolist())
        return [
            (component, name, loading, variance, variance / total if total else None)
            for component, (vector, variance) in enumerate(components, start=1)
            for name, loading in zip(self.standardised, vector.tolist())
        ]
