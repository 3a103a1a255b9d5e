"""Binned predictors and their candidate binary splits.

Each predictor is encoded as a small integer bin code: 0 if it is missing, then one code per
threshold interval or per level. Each bin defines one split: `code <= bin` for a numeric predictor,
`code == bin` for a categorical one. Matching rows go to the left ("yes") child. Missing values and
unseen levels can therefore always be routed, and one fixed-size histogram summarizes a node.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.categories import level_index
from tabloom.functions.columns import as_column


@dataclass(frozen=True)
class BinnedPredictor:
    """A categorical predictor with its `levels`, or a numeric one with ascending `thresholds`.

    `is_seen` marks the levels present in training. Like `thresholds`, it has one row per held-out
    fold, each fitted without that fold; row 0 is fitted on all the data.
    """

    name: str
    is_category: bool
    levels: list[str]
    is_seen: np.ndarray
    thresholds: np.ndarray

    @property
    def codes(self) -> int:
        """The number of bins. The last holds the top interval or all unseen levels."""
        return 2 + (len(self.levels) if self.is_category else self.thresholds.shape[1])


@dataclass(frozen=True)
class CandidateSplits:
    """The candidate splits of all predictors, indexed by predictor and then by bin code."""

    predictors: list[BinnedPredictor]

    @cached_property
    def widths(self) -> np.ndarray:
        """The number of bins, and so of candidate splits, per predictor."""
        return np.array([predictor.codes for predictor in self.predictors])

    @cached_property
    def predictor(self) -> np.ndarray:
        """The predictor index of each split."""
        return np.repeat(np.arange(len(self.widths)), self.widths)

    @cached_property
    def highest(self) -> np.ndarray:
        """The highest bin code that each split sends left."""
        return np.concatenate([np.arange(width) for width in self.widths]).astype(
            self.code_type
        )

    @cached_property
    def lowest(self) -> np.ndarray:
        """The lowest bin code that each split sends left."""
        is_category = np.array([predictor.is_category for predictor in self.predictors])
        return self.highest * is_category[self.predictor]

    @cached_property
    def askable(self) -> np.ndarray:
        """Mask of the splits expressible as a condition: all but each predictor's last."""
        return self.highest < self.widths[self.predictor] - 1

    @property
    def code_type(self) -> np.dtype:
        """The smallest dtype that holds every bin code."""
        return np.min_scalar_type(self.widths.max())

    def values(self) -> Column:
        """Return the predictors as an array of doubles for `encode`.

        A categorical value becomes its 1-based level index, or 0 if the level is unknown.
        """
        columns = [
            level_index(p.name, p.levels) if p.is_category else as_column(p.name)
            for p in self.predictors
        ]
        return F.array(*[column.cast("double") for column in columns])

    def encode(self, values: np.ndarray, left_out_fold: int = 0) -> np.ndarray:
        """Encode a block of `values` as bin codes, with one row per predictor."""
        codes = np.zeros(values.shape[::-1], self.code_type)
        for row, column, predictor in zip(codes, values.T, self.predictors):
            if predictor.is_category:
                level_idx = np.nan_to_num(column).astype(np.intp)
                is_seen = np.append(False, predictor.is_seen[left_out_fold])
                code = np.where(is_seen[level_idx], level_idx, predictor.codes - 1)
            else:
                code = 1 + np.searchsorted(predictor.thresholds[left_out_fold], column)
            row[:] = np.where(np.isfinite(column), code, 0)
        return codes

    def wording(self, split_id: int, is_left: bool, left_out_fold: int = 0) -> str:
        """Format the condition for the left or right branch of a split."""
        predictor = self.predictors[self.predictor[split_id]]
        code = int(self.highest[split_id])
        if code == 0:
            return f"{predictor.name} is {'missing' if is_left else 'known'}"
        if predictor.is_category:
            return f"{predictor.name}{'=' if is_left else '!='}{predictor.levels[code - 1]}"
        threshold = float(predictor.thresholds[left_out_fold, code - 1])
        return predictor.name + (
            f"<={threshold} or missing" if is_left else f">{threshold}"
        )
