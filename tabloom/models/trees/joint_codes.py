"""Compute histograms for several predictors from one joint histogram of their bin codes."""

import math
from functools import cache

import numpy as np

from tabloom.plans.blocks import take_unchecked

MAX_COMBINATIONS = 2**10
# With fewer rows per bin combination, marginalizing the joint histogram costs more than it saves.
ROWS_PER_COMBINATION = 4


class JointCodes:
    """A block's bin codes, with adjacent predictors packed together as far as node size allows."""

    def __init__(self, widths: np.ndarray, codes: np.ndarray, rows_per_node: int):
        max_size = min(rows_per_node // ROWS_PER_COMBINATION, MAX_COMBINATIONS)
        self._shapes: list[tuple[int, ...]] = []
        self._codes: list[np.ndarray] = []
        for width, predictor_codes in zip(widths.tolist(), codes):
            if self._shapes and math.prod(self._shapes[-1]) * width <= max_size:
                self._shapes[-1] += (width,)
                self._codes[-1] = self._codes[-1] * np.uint16(width) + predictor_codes
            else:
                self._shapes.append((width,))
                self._codes.append(predictor_codes)

    def sums(
        self, rows: np.ndarray, node_idx: np.ndarray, stats: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        """Sum each statistic over `rows`, grouped by `node_idx` and by each predictor's bin."""
        hists = []
        for shape, codes in zip(self._shapes, self._codes):
            size = math.prod(shape)
            cell_idx = node_idx * size
            cell_idx += take_unchecked(codes, rows)
            sums = np.array(
                [np.bincount(cell_idx, stat, n_nodes * size) for stat in stats], float
            )
            sums = sums.reshape(-1, size)
            hists.append(sums @ _membership_matrix(shape) if len(shape) > 1 else sums)
        return np.hstack(hists).reshape(len(stats), n_nodes, -1)


@cache
def _membership_matrix(shape: tuple[int, ...]) -> np.ndarray:
    """Return the indicator matrix that maps each bin combination to its per-predictor bins."""
    return np.hstack(
        [np.eye(width)[idx.ravel()] for width, idx in zip(shape, np.indices(shape))]
    )
