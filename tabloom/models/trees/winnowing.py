"""Winnowing: feature selection that drops predictors which do not improve a multiway tree.

A trial tree is fitted on half of the rows. One pass over the holdout half counts its errors with
all predictors, and with each predictor it uses masked as missing. A second tree, refitted without
the unhelpful predictors, must confirm the selection (Kuhn and Johnson, 2013, section 14.6).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabloom.models.trees.multiway import DEFAULT_PRUNING_Z, GrowthLimits, MultiwayTree
from tabloom.models.trees.value_scan import ExactSplitFinder
from tabloom.plans.blocks import Block
from tabloom.plans.materialize import create_small_df


@dataclass(frozen=True)
class WinnowingResult:
    """Holdout error counts: for the trial tree, with each feature masked, and after refitting."""

    names: list[str]
    errors: int
    errors_if_hidden: list[int]
    retrial_errors: int

    @classmethod
    def of(
        cls,
        finder: ExactSplitFinder,
        limits: GrowthLimits,
        z: float = DEFAULT_PRUNING_Z,
    ) -> Self:
        """Evaluate the features, training on fold 1 and holding out the remaining rows."""

        def fit_tree(ignored: Sequence[int]) -> MultiwayTree:
            return MultiwayTree.grow_on(finder, limits, _is_first_half, ignored).pruned(
                z
            )

        names = finder.features.names
        if not finder.rows:
            return cls(names, 0, [0] * len(names), 0)
        tree = fit_tree([])
        used_features = sorted({node.feature for node in tree.nodes if node.children})
        errors, *used_feature_errors = finder.blocks.total(
            partial(_count_errors, tree, used_features)
        ).tolist()
        masked_errors = np.full(len(names), errors)
        masked_errors[used_features] = used_feature_errors
        refit_errors = errors
        if drop_candidates := np.flatnonzero(masked_errors <= errors).tolist():
            (refit_errors,) = finder.blocks.total(
                partial(_count_errors, fit_tree(drop_candidates), [])
            ).tolist()
        return cls(names, errors, masked_errors.tolist(), refit_errors)

    @property
    def dropped(self) -> list[int]:
        """Indices of features whose masking adds no errors; empty if the refit is clearly worse.

        The refit is clearly worse if the error count rises by more than its square root, which
        approximates its standard deviation.
        """
        if self.retrial_errors > self.errors + self.errors**0.5:
            return []
        return [
            i for i, errors in enumerate(self.errors_if_hidden) if errors <= self.errors
        ]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, with the three error counts and whether it is kept."""
        dropped = set(self.dropped)
        rows = [
            (name, self.errors, masked_errors, self.retrial_errors, i not in dropped)
            for i, (name, masked_errors) in enumerate(
                zip(self.names, self.errors_if_hidden)
            )
        ]
        schema = (
            "feature string, trial_errors bigint, errors_if_hidden bigint, retrial_errors bigint, "
            "kept boolean"
        )
        return create_small_df(spark, rows, schema)


def _is_first_half(block: Block) -> np.ndarray:
    return block["fold"] == 1


def _count_errors(
    tree: MultiwayTree, hidden: Sequence[int], block: Block
) -> np.ndarray:
    """Count a block's holdout errors with no masking, then with each `hidden` feature masked."""
    is_holdout = ~_is_first_half(block)
    values = block["values"][:, is_holdout]
    labels = block["positive"][is_holdout]

    def count_misclassified() -> int:
        return ((tree.chances(values) > 0.5) != labels).sum()

    counts = [count_misclassified()]
    for feature in hidden:
        original_values, values[feature] = values[feature].copy(), np.nan
        counts.append(count_misclassified())
        values[feature] = original_values
    return np.array(counts)
