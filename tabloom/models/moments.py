"""Means and centred cross-products, the sufficient statistics for least squares and PCA."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame

from tabloom.plans.blocks import aggregate_blocks

# A column is collinear if earlier columns leave at most this fraction of its variance unexplained.
DEPENDENCE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """The row count, column means and scatter matrix (centred cross-products)."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of_table(cls, df: DataFrame, vector: Column, width: int) -> Self:
        """Compute moments of an array column of `width` finite values in one shuffle-free pass."""
        vectors_df = df.select(vector.alias("vector"))
        moments = aggregate_blocks(
            vectors_df, lambda block: cls.of_matrix(block["vector"]), cls.merge
        )
        return moments or cls(0, np.full(width, np.nan), np.zeros((width, width)))

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> Self:
        """Compute one block's moments. Shifting by the first row makes constant columns exactly 0."""
        shifted = matrix - matrix[0]
        offset = shifted.mean(axis=0)
        shifted -= offset
        return cls(len(matrix), matrix[0] + offset, shifted.T @ shifted)

    def merge(self, other: Self) -> Self:
        """Merge two sets of moments, avoiding the catastrophic cancellation of raw sums of squares."""
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        mean = self.mean + delta * (other.count / count)
        return Moments(count, mean, self.scatter + other.scatter + between_scatter)

    def select(self, columns: list[int]) -> Self:
        """Return the moments for the given column indices."""
        return Moments(
            self.count, self.mean[columns], self.scatter[np.ix_(columns, columns)]
        )

    def deviation(self) -> np.ndarray:
        """Return the sample standard deviations."""
        return np.sqrt(self.scatter.diagonal() / max(self.count - 1, 1))

    def correlation(self) -> np.ndarray:
        """Return the correlation matrix, with zeros for constant columns."""
        norms = np.sqrt(self.scatter.diagonal())
        norms[norms == 0] = np.inf
        return self.scatter / np.outer(norms, norms)

    def independent_columns(self) -> list[int]:
        """Return indices of columns linearly independent of the intercept and earlier columns."""
        residual, independent = self.correlation(), []
        for column in range(len(residual)):
            if (pivot := residual[column, column]) > DEPENDENCE_TOLERANCE:
                residual -= np.outer(residual[column], residual[column]) / pivot
                independent.append(column)
        return independent[: max(self.count - 1, 0)]
