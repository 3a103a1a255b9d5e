"""Robust locally weighted regression (LOWESS; Cleveland, 1979) on a grid, from binned moments.

A grid point's tricube kernel is a polynomial of degree 9 on each side of it. The x axis is split
at every grid point and at both ends of its window, so within each bin the weighted least squares
sums are polynomials of degree at most 11. Twelve moments per bin are then sufficient statistics.
Each fit takes one pass regardless of the grid size, and all column pairs share the same passes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
from numpy.polynomial.chebyshev import chebpts1, chebvander
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import as_column
from tabloom.functions.numbers import all_finite
from tabloom.functions.vectors import assemble_vector
from tabloom.plans.blocks import Block, CachedBlocks
from tabloom.plans.materialize import create_small_df
from tabloom.plans.selection import select_ranks

CHEBYSHEV_DEGREE = 11
ROWS_PER_TASK = 5000
# Relative tolerance below which dispersion is treated as floating-point error.
ROUNDING_TOLERANCE = 1e-11

# Weights at these nodes, in a bin rescaled to [-1, 1], can reproduce any given moments.
_CHEBYSHEV_NODES = chebpts1(CHEBYSHEV_DEGREE + 1)
_MOMENTS_TO_WEIGHTS = np.linalg.inv(chebvander(_CHEBYSHEV_NODES, CHEBYSHEV_DEGREE))


def lowess_trends(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    points: int = 101,
    span: Fraction | float = Fraction(2, 3),
    refits: int = 3,
) -> DataFrame:
    """For each column pair, fit the `trend` of the second at evenly spaced `x` of the first.

    Each pair uses the `n` rows where both values are finite, and is omitted if x is constant. A
    grid point's window covers the nearest `span` fraction of those rows. Each refit downweights
    rows by their residual from the current curve, reaching zero at six times the exact median
    absolute residual; refitting stops if that median is 0. An underdetermined fit has slope 0.
    """
    name_pairs = list(combinations(columns, 2))
    index_pairs = combinations(range(len(columns)), 2)
    xs = [
        F.when(all_finite(pair), as_column(pair[0]).cast("double"))
        for pair in name_pairs
    ]
    aggs = [F.struct(F.count(x), F.min(x), F.max(x)) for x in xs]
    n_rows, *ranges = df.agg(F.count("*"), *aggs).first()
    panels = [
        _Panel(*pair, n, np.linspace(low, high, points))
        for pair, (n, low, high) in zip(index_pairs, ranges)
        if n and low < high
    ]
    if panels:
        inputs = df.select(
            as_column(key).alias("key"), assemble_vector(columns).alias("values")
        )
        with CachedBlocks(
            inputs, "key", n_rows, ROWS_PER_TASK, _finite_pairs
        ) as blocks:
            panels = _fit_curves(blocks, _with_bins(blocks, panels, span), refits)
    trends = [
        (columns[panel.x], columns[panel.y], point_no, panel.n, *point)
        for panel in panels
        for point_no, point in enumerate(zip(panel.grid, panel.curve), start=1)
    ]
    schema = "variable_x string, variable_y string, point_no int, n bigint, x double, trend double"
    return create_small_df(df.sparkSession, trends, schema)


@dataclass(frozen=True)
class _Panel:
    """Fit state for one column pair: window radii, bin extents, curve and residual cutoff."""

    x: int
    y: int
    n: int
    grid: np.ndarray
    radii: np.ndarray | None = None
    extents: np.ndarray | None = None
    curve: np.ndarray | None = None
    cutoff: float = math.inf

    def rows(self, block: Block) -> np.ndarray:
        return block[f"{self.x}/{self.y}"]

    def distances(self, point: float, block: Block) -> np.ndarray:
        return np.abs(self.rows(block)[0] - point)

    def residuals(self, block: Block) -> np.ndarray:
        x, y = self.rows(block)
        return np.abs(y - np.interp(x, self.grid, self.curve))

    def measure_extents(self, block: Block) -> np.ndarray:
        """Return -min(x) and max(x) per bin, so that both can be merged with a max reduction."""
        x = self.rows(block)[0]
        extents = np.full((2, 3 * len(self.grid) + 1), -np.inf)
        for maxima, values in zip(extents, (-x, x)):
            np.maximum.at(maxima, self._bins(x), values)
        return extents

    def measure_moments(self, block: Block) -> np.ndarray:
        """Return the Chebyshev moments of the row weights and of the weighted y, per bin."""
        (x, y), (midpoint, half_width) = self.rows(block), self._centred()
        bins, weight = self._bins(x), np.ones(len(x))
        if self.curve is not None:
            weight = (1 - np.minimum(self.residuals(block) / self.cutoff, 1) ** 2) ** 2
        scaled_x = (x - midpoint[bins]) / np.where(half_width > 0, half_width, 1)[bins]
        terms = chebvander(scaled_x, CHEBYSHEV_DEGREE).T * weight
        sums = [
            [np.bincount(bins, w, len(half_width)) for w in ws]
            for ws in (terms, terms * y)
        ]
        return np.array(sums, float).swapaxes(1, 2)

    def fitted(self, moments: np.ndarray) -> "_Panel":
        """Return a copy with the curve fitted to weighted Chebyshev nodes in place of the rows."""
        midpoint, half_width = self._centred()
        dx = (
            midpoint[:, None] + half_width[:, None] * _CHEBYSHEV_NODES
        ).ravel() - self.grid[:, None]
        weights, weighted_y = (moments @ _MOMENTS_TO_WEIGHTS).reshape(2, -1)
        in_window = np.abs(dx) < self.radii[:, None]
        scaled = dx * in_window / np.where(self.radii > 0, self.radii, 1)[:, None]
        kernel = (1 - np.abs(scaled) ** 3) ** 3 * in_window
        kernel[kernel @ weights <= 0] = 1
        total = kernel @ weights
        mean_x = kernel * scaled @ weights / total
        mean_y = kernel @ weighted_y / total
        centred = scaled - mean_x[:, None]
        sxx = kernel * centred**2 @ weights
        sxy = (kernel * centred * (weighted_y - mean_y[:, None] * weights)).sum(axis=1)
        slope = sxy / np.where(sxx > ROUNDING_TOLERANCE**2 * total, sxx, np.inf)
        return replace(self, curve=np.nan_to_num(mean_y - slope * mean_x))

    def _bins(self, x: np.ndarray) -> np.ndarray:
        edges = self.grid + self.radii * np.array([[-1], [0], [1]])
        return np.searchsorted(np.sort(edges.ravel()), x)

    def _centred(self) -> tuple[np.ndarray, np.ndarray]:
        neg_half_min, half_max = (
            np.where(np.isfinite(self.extents), self.extents, 0) / 2
        )
        return half_max - neg_half_min, half_max + neg_half_min


def _finite_pairs(block: Block) -> Block:
    values = block["values"].T
    pairs = {f"{x}/{y}": values[[x, y]] for x, y in combinations(range(len(values)), 2)}
    return {
        name: xy[:, np.isfinite(xy).all(axis=0)].copy() for name, xy in pairs.items()
    }


def _with_bins(
    blocks: CachedBlocks, panels: list[_Panel], span: Fraction | float
) -> list[_Panel]:
    radius_queries = [
        (
            partial(panel.distances, point),
            min(max(math.floor(span * panel.n), 1), panel.n),
        )
        for panel in panels
        for point in panel.grid.tolist()
    ]
    radii = select_ranks(blocks, radius_queries).reshape(len(panels), -1)
    windowed = [
        replace(panel, radii=panel_radii) for panel, panel_radii in zip(panels, radii)
    ]
    extents = blocks.total(
        lambda block: [p.measure_extents(block) for p in windowed], np.maximum
    )
    return [replace(panel, extents=bounds) for panel, bounds in zip(windowed, extents)]


def _fit_curves(
    blocks: CachedBlocks, panels: list[_Panel], refits: int
) -> list[_Panel]:
    """Fit each panel's curve, then run up to `refits` robustness iterations on it."""
    moments = blocks.total(
        lambda block: [panel.measure_moments(block) for panel in panels]
    )
    fitted = list(map(_Panel.fitted, panels, moments))
    if not refits:
        return fitted
    rank_queries = [
        (p.residuals, rank) for p in fitted for rank in ((p.n + 1) // 2, p.n // 2 + 1)
    ]
    medians = select_ranks(blocks, rank_queries).reshape(-1, 2).mean(axis=1)
    converged, pending = [], []
    for panel, median in zip(fitted, medians):
        needs_refit = median > ROUNDING_TOLERANCE * np.abs(panel.curve).max()
        (pending if needs_refit else converged).append(
            replace(panel, cutoff=6 * median)
        )
    return converged + (_fit_curves(blocks, pending, refits - 1) if pending else [])
