"""Principal component analysis (PCA) of standardised columns, fitted in one pass over the table."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabloom.functions.columns import quoted
from tabloom.functions.vectors import assemble_vector
from tabloom.models.moments import Moments
from tabloom.plans.materialize import create_small_df


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model.

    Holds the scaling statistics, all eigenvalues in descending order, and one row of loadings per
    retained component.
    """

    columns: list[str]
    mean: np.ndarray
    deviation: np.ndarray
    variances: np.ndarray
    loadings: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], components: int) -> Self:
        """Fit PCA on columns of finite values.

        Signs are normalised so that each component's largest-magnitude loading is positive.
        """
        moments = Moments.of_table(df, assemble_vector(columns), len(columns))
        variances, eigenvectors = np.linalg.eigh(moments.correlation())
        loadings = eigenvectors.T[::-1][:components]
        dominant = np.take_along_axis(
            loadings, np.abs(loadings).argmax(axis=1)[:, None], axis=1
        )
        variances = np.maximum(variances[::-1], 0)
        return cls(
            list(columns),
            moments.mean,
            moments.deviation(),
            variances,
            loadings * np.sign(dominant),
        )

    @property
    def score_names(self) -> list[str]:
        """The names of the columns that `with_scores` adds: `pc1`, `pc2` and so on."""
        return [f"pc{i}" for i in range(1, len(self.loadings) + 1)]

    def with_scores(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the `keep` columns plus one score column per component."""
        weights = self.loadings / np.where(self.deviation > 0, self.deviation, np.inf)
        centred_exprs = [
            f"{quoted(name)} - double('{mean}') AS _centred_{i}"
            for i, (name, mean) in enumerate(zip(self.columns, self.mean))
        ]
        score_exprs = [
            " + ".join(f"{w}D * _centred_{i}" for i, w in enumerate(coefs))
            + f" AS {name}"
            for name, coefs in zip(self.score_names, weights)
        ]
        keep_cols = list(map(quoted, keep))
        return df.selectExpr(*keep_cols, *centred_exprs).selectExpr(
            *keep_cols, *score_exprs
        )

    def loading_table(self, spark: SparkSession, top: int) -> DataFrame:
        """Return one row per component and term, with its loading and the explained variance.

        `is_top` flags each component's `top` loadings by magnitude.
        """
        variance_ratios = self.variances / (self.variances.sum() or np.nan)
        variance_stats = zip(
            np.sqrt(self.variances), variance_ratios, variance_ratios.cumsum()
        )
        rows = [
            (
                i,
                term,
                loading,
                bool((np.abs(component) > abs(loading)).sum() < top),
                *stats,
            )
            for i, (component, stats) in enumerate(
                zip(self.loadings, variance_stats), start=1
            )
            for term, loading in zip(self.columns, component)
        ]
        schema = (
            "component int, term string, loading double, is_top boolean, component_sd double, "
            "variance_share double, cumulative_share double"
        )
        return create_small_df(spark, rows, schema)
