"""Min-max and z-score scaling of numeric features, with inverse transforms."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import collection_literal, quoted
from tabloom.functions.numbers import finite
from tabloom.functions.vectors import assemble_vector
from tabloom.plans.materialize import create_small_df

RANGE = "range"
ZSCORE = "zscore"


def validate_scaling_method(method: str) -> None:
    """Raise `ValueError` if the scaling method is unknown."""
    if method not in (RANGE, ZSCORE):
        raise ValueError(f"unknown scaling {method!r}: use {RANGE!r} or {ZSCORE!r}")


@dataclass(frozen=True)
class Scaler:
    """Per-column scaling statistics, each computed over that column's finite values."""

    columns: list[str]
    minimum: np.ndarray
    maximum: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute the statistics for all columns in one pass."""
        value = finite("value")
        stats = np.full((len(columns), 4), np.nan)
        for position, *row in (
            df.select(F.posexplode(assemble_vector(columns)).alias("position", "value"))
            .groupBy("position")
            .agg(F.min(value), F.max(value), F.avg(value), F.stddev_samp(value))
            .collect()
        ):
            stats[position] = row
        return cls(list(columns), *stats.T)

    def origin_and_unit(self, method: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each column's offset and scale. A constant column has scale 0."""
        validate_scaling_method(method)
        ranges = self.maximum - self.minimum
        offset, scale = (
            (self.minimum, ranges) if method == RANGE else (self.mean, self.deviation)
        )
        varies = ranges > 0
        return np.where(varies, offset, np.nan_to_num(self.minimum)), np.where(
            varies, scale, 0.0
        )

    def expressions(self, method: str) -> dict[str, str]:
        """Return the SQL expression that scales each column. A constant column becomes 0."""
        template = "(double({}) - double('{}')) / double('{}')"
        return {
            name: template.format(quoted(name), offset, scale) if scale else "0D"
            for name, offset, scale in zip(self.columns, *self.origin_and_unit(method))
        }

    def vector(self, method: str) -> Column:
        """Return the scaled columns as a single array column."""
        return F.expr(f"array({', '.join(self.expressions(method).values())})")

    def scale(self, value: Column, position: Column, method: str) -> Column:
        """Scale a value of the column at 0-based `position`; null if that column is constant."""
        offset, scale = self._figures_at(position, method)
        return F.try_divide(finite(value) - offset, scale)

    def unscale(self, scaled: Column, position: Column, method: str) -> Column:
        """Invert `scale`. Apply it element-wise with `transform` to invert `vector`."""
        offset, scale = self._figures_at(position, method)
        return offset + scaled * scale

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame with one row per column."""
        rows = zip(self.columns, self.minimum, self.maximum, self.mean, self.deviation)
        schema = "column string, minimum double, maximum double, mean double, deviation double"
        return create_small_df(spark, rows, schema)

    def _figures_at(self, position: Column, method: str) -> list[Column]:
        params = self.origin_and_unit(method)
        return [
            collection_literal(values.tolist(), "array<double>")[position]
            for values in params
        ]
