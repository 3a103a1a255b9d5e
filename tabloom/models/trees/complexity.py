"""Cross-validated cost-complexity pruning of a surrogate tree (Breiman et al., 1984).

Each split incurs a penalty, alpha, measured in misclassified rows. As alpha decreases, the optimal
subtree grows from the root alone to the full tree through a sequence of nested subtrees. Each
fold's tree is pruned at the same alphas and evaluated on its held-out rows.

All trees are fitted in shared passes, and one more pass counts the held-out rows in every node.
The errors of any subtree follow from those counts, so more subtrees or folds need no extra passes.
"""

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.models.trees.surrogates import SurrogateTree
from tabloom.models.trees.value_scan import ExactSplitFinder
from tabloom.plans.blocks import Block
from tabloom.plans.materialize import create_small_df


class PruningStep(NamedTuple):
    """A subtree's split and error counts; `price` is the smallest alpha at which it is optimal."""

    price: Fraction
    splits: int
    errors: int
    held_out_errors: int


@dataclass(frozen=True)
class PruningPath:
    """A tree fitted on all rows, and its pruning steps (`sizes`) from smallest to largest."""

    tree: SurrogateTree
    sizes: list[PruningStep]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        predictors: Sequence[str],
        is_positive: Column,
        folds: int,
        **limits: float,
    ) -> Self:
        """Fit and cross-validate the pruning path on rows with a 1-based `fold` column.

        `limits` are passed to `SurrogateTree`. Each subtree is optimal over a range of alphas. Its
        error is estimated by pruning each fold's tree at the geometric mean of that range, scaled
        by the fraction of rows that the tree was trained on.
        """
        with ExactSplitFinder(
            df, key, predictors, is_positive, F.col("fold")
        ) as finder:
            full_tree, *fold_trees = SurrogateTree.fit_folds(finder, folds, **limits)
            if not finder.rows:
                return cls(full_tree, [PruningStep(Fraction(0), 0, 0, 0)])

            def count_held_out(block: Block) -> list[np.ndarray]:
                return [
                    tree.count(block, block["fold"] == n)
                    for n, tree in enumerate(fold_trees, 1)
                ]

            held_out_counts = finder.blocks.total(count_held_out)
        node_alphas = compute_pruning_alphas(full_tree)
        alphas = sorted({Fraction(0), *node_alphas.values()}, reverse=True)
        cv_alphas = np.array(
            [math.inf, *(math.sqrt(high * low) for high, low in pairwise(alphas))]
        )
        cv_errors = sum(
            _count_pruned_errors(
                tree, counts, cv_alphas * tree.counts[0, 0] / finder.rows
            )
            for tree, counts in zip(fold_trees, held_out_counts)
            if tree.counts[0, 0]
        ) + np.zeros(len(alphas), int)
        split_counts = [
            sum(node_alpha > alpha for node_alpha in node_alphas.values())
            for alpha in alphas
        ]
        errors = _count_pruned_errors(full_tree, full_tree.counts, alphas)
        return cls(
            full_tree,
            list(
                map(
                    PruningStep,
                    alphas,
                    split_counts,
                    errors.tolist(),
                    cv_errors.tolist(),
                )
            ),
        )

    def std_error(self, step: PruningStep) -> float:
        """Return the binomial standard error of a step's held-out error count."""
        errors = step.held_out_errors
        num_rows = max(self.tree.counts[0, 0], 1)
        return math.sqrt(errors * (1 - errors / num_rows))

    def chosen(self, std_errors: float = 1.0) -> PruningStep:
        """Select the smallest subtree with held-out errors within `std_errors` of the minimum."""
        best = min(self.sizes, key=lambda step: step.held_out_errors)
        max_errors = best.held_out_errors + max(std_errors, 0) * self.std_error(best)
        return next(step for step in self.sizes if step.held_out_errors <= max_errors)

    def pruned(self, step: PruningStep) -> SurrogateTree:
        """Return the tree pruned to the given step."""
        node_alphas = compute_pruning_alphas(self.tree)
        return self.tree.keeping(
            {node for node, alpha in node_alphas.items() if alpha > step.price}
        )

    def table(self, spark: SparkSession, std_errors: float = 1.0) -> DataFrame:
        """Return one row per step, including alpha and errors relative to the root's errors."""
        root_errors = self.sizes[0].errors or math.nan
        selected_steps = (self.chosen(0), self.chosen(std_errors))

        def to_row(step: PruningStep) -> tuple:
            metrics = (
                step.price,
                step.errors,
                step.held_out_errors,
                self.std_error(step),
            )
            relative_metrics = [float(metric) / root_errors for metric in metrics]
            return (
                *step[1:],
                *relative_metrics,
                *[step == selected for selected in selected_steps],
            )

        schema = (
            "n_splits int, errors bigint, cv_errors bigint, cost_complexity double, "
            "relative_error double, relative_cv_error double, cv_std_error double, "
            "is_best boolean, is_chosen boolean"
        )
        return create_small_df(spark, map(to_row, self.sizes), schema)


def compute_pruning_alphas(tree: SurrogateTree) -> dict[int, Fraction]:
    """Return the smallest alpha at which each internal node is collapsed to a leaf or removed.

    A low-gain split may lead to high-gain splits, in which case they are pruned together. Working
    bottom-up, each split is therefore merged with the descendant groups whose error reduction per
    split is at least as large.
    """
    row_counts, positives = tree.counts.T
    errors = dict(
        zip(tree.nodes, np.minimum(positives, row_counts - positives).tolist())
    )
    heaps: dict[int, list[tuple[Fraction, list[int]]]] = {}
    for node in reversed([split.node for split in tree.forks]):
        descendants = heaps.pop(2 * node, []) + heaps.pop(2 * node + 1, [])
        heapq.heapify(descendants)
        gain, group = Fraction(
            errors[node] - errors[2 * node] - errors[2 * node + 1]
        ), [node]
        while descendants and -descendants[0][0] >= gain / len(group):
            neg_alpha, members = heapq.heappop(descendants)
            gain -= neg_alpha * len(members)
            group += members
        heaps[node] = [(-gain / len(group), group), *descendants]
    return {node: -neg_alpha for neg_alpha, group in heaps.get(1, []) for node in group}


def _count_pruned_errors(
    tree: SurrogateTree, counts: np.ndarray, alphas: Sequence
) -> np.ndarray:
    """Count the misclassified rows in `counts` when the tree is pruned at each alpha.

    A node predicts the majority class of its training rows, and the negative class in a tie.
    """
    predicts_positive = 2 * tree.counts[:, 1] > tree.counts[:, 0]
    misclassified = np.where(
        predicts_positive, counts[:, 0] - counts[:, 1], counts[:, 1]
    ).tolist()
    errors = dict(zip(tree.nodes, misclassified))
    split_gains = [
        (node_alpha, errors[node] - errors[2 * node] - errors[2 * node + 1])
        for node, node_alpha in compute_pruning_alphas(tree).items()
    ]
    total_gains = [
        sum(gain for node_alpha, gain in split_gains if node_alpha > alpha)
        for alpha in alphas
    ]
    return errors[1] - np.array(total_gains, int)
