"""Cross-validate a classification tree's pruning parameters, growing only one tree per fold."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple, Self

import numpy as np

from tabloom.models.trees.forest import LEAF, Forest
from tabloom.models.trees.growing import GrowthParams, grow
from tabloom.models.trees.training import TrainingSet
from tabloom.plans.blocks import Block, add


class PruningParams(NamedTuple):
    """The cost-complexity penalty per leaf, maximum depth and minimum rows to split a node."""

    cost_complexity: float
    tree_depth: int
    min_n: int


@dataclass(frozen=True)
class PruningSearch:
    """Unpruned Gini trees for the full data and each fold, with held-out class counts per node.

    A smaller tree shares all its splits with a larger one, so each candidate is a pruned version
    of these trees and can be evaluated from the counts alone.
    """

    forest: Forest
    held_out: np.ndarray

    @classmethod
    def fit(cls, training: TrainingSet, sizes: Sequence[PruningParams]) -> Self:
        """Grow trees large enough to cover every candidate in `sizes`."""
        params = GrowthParams(
            max(s.tree_depth for s in sizes), min_split=min(s.min_n for s in sizes)
        )
        forest = grow(training, params, range(training.folds + 1))
        counts = np.zeros((2, len(forest.tree)), np.int64)
        if training.rows:
            structure = replace(forest, weight=np.zeros(0), total=np.zeros(0))
            count_fn = partial(_count_held_out_by_leaf, structure)
            n_trees = training.folds + 1
            counts_by_tree = training.blocks.exchange(
                count_fn, add, lambda _, x: x, n_trees
            )
            for tree, tree_counts in counts_by_tree.items():
                counts[:, forest.tree == tree] = tree_counts
        for depth in range(forest.depth.max(), -1, -1):
            nodes = np.flatnonzero((forest.depth == depth) & (forest.question != LEAF))
            left_child = forest.yes_child[nodes]
            counts[:, nodes] = counts[:, left_child] + counts[:, left_child + 1]
        return cls(forest, counts)

    def trees(self, params: PruningParams) -> Forest:
        """Return the trees pruned with `params`. The first is fitted on all rows."""
        can_split = (self.forest.depth < params.tree_depth) & (
            self.forest.weight >= params.min_n
        )
        return self.forest.pruned(
            self.forest.misclassified(), params.cost_complexity, can_split
        )

    def refit(self, params: PruningParams) -> Forest:
        """Return the tree fitted on all training rows, pruned with `params`."""
        return self.trees(params).first_tree()

    def fold_accuracies(self, params: PruningParams) -> np.ndarray:
        """Return the held-out accuracy of each fold, or NaN for an empty fold."""
        trees = self.trees(params)
        n_trees = len(self.forest.left_out_folds)
        leaves = np.flatnonzero(trees.reached() & (trees.question == LEAF))
        correct = self.held_out[(trees.mean[leaves] > 0.5).astype(int), leaves]
        totals = self.held_out[:, :n_trees].sum(axis=0)
        return (
            np.bincount(trees.tree[leaves], correct, n_trees)
            / np.where(totals, totals, np.nan)
        )[1:]


def _count_held_out_by_leaf(
    forest: Forest, block: Block
) -> Iterator[tuple[int, np.ndarray]]:
    """Count the block's held-out rows by class and leaf for each fold's tree."""
    for fold in np.unique(block["fold"]):
        rows = np.flatnonzero(block["fold"] == fold)
        nodes = np.flatnonzero(forest.tree == fold)
        leaves = nodes.searchsorted(forest.descend(fold, block["codes"][fold], rows))
        counts = np.zeros((2, len(nodes)), np.int32)
        np.add.at(counts, (block["target"][rows].astype(int), leaves), 1)
        yield int(fold), counts
