"""Fitted decision trees, stored in a single node table shared by all trees."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabloom.functions.randomness import bootstrap_counts
from tabloom.models.trees.gains import squared_error_fall
from tabloom.models.trees.training import RowEncoder
from tabloom.plans.blocks import Block, with_computed_columns
from tabloom.plans.materialize import create_small_df

LEAF = -1
NODE_ARRAYS = ("tree", "depth", "question", "yes_child", "weight", "total")


@dataclass(frozen=True)
class Forest:
    """Decision trees stored as parallel node arrays, with each tree's held-out fold (0 for none).

    Node t is the root of tree t. `question` is the index of a node's split, or `LEAF`. A node's
    children are `yes_child` and `yes_child + 1`. `weight` counts a node's training rows and
    `total` sums their targets.
    """

    coding: RowEncoder
    left_out_folds: np.ndarray
    bootstrapped: bool
    tree: np.ndarray
    depth: np.ndarray
    question: np.ndarray
    yes_child: np.ndarray
    weight: np.ndarray
    total: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        """Each node's mean target: for a classifier, its fraction of positives."""
        return self.total / np.where(self.weight > 0, self.weight, 1)

    @cached_property
    def _steps(self) -> tuple[np.ndarray, ...]:
        """Traversal arrays: each node's split condition and yes child, and each tree's depth.

        A leaf's condition is always true and its yes child is the leaf itself.
        """
        splits = self.coding.questions
        is_leaf = self.question == LEAF
        span = (splits.highest - splits.lowest)[self.question]
        depths = np.zeros(len(self.left_out_folds), int)
        np.maximum.at(depths, self.tree[~is_leaf], self.depth[~is_leaf] + 1)
        return (
            splits.predictor[self.question],
            splits.lowest[self.question],
            np.where(is_leaf, np.iinfo(span.dtype).max, span),
            np.where(is_leaf, np.arange(len(is_leaf)), self.yes_child),
            depths,
        )

    def descend(self, tree: int, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Traverse one tree and return the leaf for each of the given rows of an encoded block."""
        predictor, lower_bound, span, yes_child, depths = self._steps
        node = np.full(len(rows), tree)
        flat_codes = codes.ravel()
        for _ in range(depths[tree]):
            code = flat_codes.take(predictor.take(node) * codes.shape[1] + rows)
            node = yes_child.take(node) + (
                code - lower_bound.take(node) > span.take(node)
            )
        return node

    def times_sampled(self, tree: int, block: Block) -> np.ndarray:
        """Return how many times each row of a block appears in the tree's training sample."""
        held_out_fold = self.left_out_folds[tree]
        is_train = (block["fold"] != held_out_fold) | (held_out_fold == 0)
        return (
            is_train * bootstrap_counts(block["draw"], tree)
            if self.bootstrapped
            else is_train
        )

    def with_leaf(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the `keep` columns plus each row's `leaf_id` and `leaf_mean` in the first tree."""

        def predict_leaf(block: Block) -> list[np.ndarray]:
            codes = self.coding.questions.encode(block["values"])
            leaf = self.descend(0, codes, np.arange(codes.shape[1]))
            return [leaf, self.mean[leaf]]

        inputs = {"values": self.coding.questions.values()}
        return with_computed_columns(
            df, inputs, predict_leaf, "leaf_id bigint, leaf_mean double", keep
        )

    def with_votes(
        self, df: DataFrame, keep: Sequence[str], unseen: bool = False
    ) -> DataFrame:
        """Return the `keep` columns plus the `voters` and `votes_yes` counts and `mean` prediction.

        By default, the trees with no held-out fold vote. With `unseen`, predictions are
        out-of-fold, from the trees that held out the row's fold. In a forest without folds they
        are out-of-bag, from the trees whose bootstrap sample excludes the row.
        """
        means = self.mean

        def tally_votes(block: Block) -> list[np.ndarray]:
            voters, votes_yes, total = np.zeros((3, len(block["values"])))
            for rows, leaves in (
                self._unseen_leaves(block) if unseen else self._leaves(block)
            ):
                predictions = means.take(leaves)
                voters[rows] += 1
                votes_yes[rows] += predictions > 0.5
                total[rows] += predictions
            return [voters, votes_yes, total / np.where(voters > 0, voters, np.nan)]

        schema = "voters int, votes_yes int, mean double"
        return with_computed_columns(
            df, self.coding.inputs(df), tally_votes, schema, keep
        )

    def _leaves(
        self, block: Block, rows: np.ndarray | slice = slice(None), fold: int = 0
    ) -> Iterator[tuple[np.ndarray | slice, np.ndarray]]:
        """Yield the rows and their leaves for each tree that held out `fold`."""
        codes = self.coding.questions.encode(block["values"][rows], fold)
        for tree in np.flatnonzero(self.left_out_folds == fold):
            yield rows, self.descend(tree, codes, np.arange(codes.shape[1]))

    def _unseen_leaves(self, block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each tree's out-of-fold or out-of-bag rows and their leaves."""
        if self.left_out_folds.any():
            for fold in np.setdiff1d(block["fold"], 0):
                yield from self._leaves(
                    block, np.flatnonzero(block["fold"] == fold), fold
                )
            return
        codes = self.coding.questions.encode(block["values"])
        for tree in range(len(self.left_out_folds)):
            rows = np.flatnonzero(self.times_sampled(tree, block) == 0)
            yield rows, self.descend(tree, codes, rows)

    def squared_errors(self) -> np.ndarray:
        """Return each node's sum of squared errors, assuming a 0/1 target."""
        return self.total * (1 - self.mean)

    def misclassified(self) -> np.ndarray:
        """Return each node's count of training rows outside its majority class."""
        return np.minimum(self.total, self.weight - self.total)

    def pruned(
        self,
        errors: np.ndarray,
        cost_complexity: float,
        may_split: np.ndarray | bool = True,
    ) -> Self:
        """Prune to the smallest subtrees that minimise leaf `errors` plus a penalty per leaf.

        The penalty is `cost_complexity` times the root's error (Breiman et al., 1984). Nodes where
        `may_split` is false become leaves, so any shallower tree can be derived from one deep tree.
        """
        penalty = cost_complexity * errors[self.tree]
        cost = errors + penalty
        is_split = (self.question != LEAF) & may_split
        for depth in range(self.depth.max(), -1, -1):
            nodes = np.flatnonzero(is_split & (self.depth == depth))
            subtree_cost = cost[self.yes_child[nodes]] + cost[self.yes_child[nodes] + 1]
            is_split[nodes] = subtree_cost < cost[nodes] * (1 - 1e-13)
            cost[nodes] = np.minimum(cost[nodes], subtree_cost)
        return replace(self, question=np.where(is_split, self.question, LEAF))

    def first_tree(self) -> Self:
        """Return a forest containing only the first tree, with pruned nodes dropped."""
        keep_mask = self.reached() & (self.tree == 0)
        node_arrays = {name: getattr(self, name)[keep_mask] for name in NODE_ARRAYS}
        node_arrays["yes_child"] = (keep_mask.cumsum() - 1)[node_arrays["yes_child"]]
        return replace(self, left_out_folds=self.left_out_folds[:1], **node_arrays)

    def reached(self) -> np.ndarray:
        """Return a mask of the nodes that are still reachable from their root after pruning."""
        reachable = self.depth == 0
        for depth in range(self.depth.max()):
            children = self.yes_child[
                reachable & (self.depth == depth) & (self.question != LEAF)
            ]
            reachable[children] = reachable[children + 1] = True
        return reachable

    def error_falls(self) -> np.ndarray:
        """Return the total reduction in squared error per tree and predictor.

        For a 0/1 target, this is half the reduction in Gini impurity.
        """
        nodes = np.flatnonzero(self.reached() & (self.question != LEAF))
        node_stats = np.stack([self.weight, self.total])
        yes_children = self.yes_child[nodes]
        gains = squared_error_fall(
            node_stats[:, yes_children], node_stats[:, yes_children + 1]
        )
        splits = self.coding.questions
        importances = np.zeros((len(self.left_out_folds), len(splits.predictors)))
        np.add.at(
            importances,
            (self.tree[nodes], splits.predictor[self.question[nodes]]),
            gains,
        )
        return importances

    def paths(self, node: int = 0) -> list[tuple[int, list[tuple[int, bool]]]]:
        """Return each node of the subtree at `node` with its path of (split, outcome) pairs.

        Nodes are listed in pre-order, with the yes branch first.
        """
        node_paths = [(node, [])]
        if (split := int(self.question[node])) != LEAF:
            for child, outcome in enumerate(
                (True, False), start=int(self.yes_child[node])
            ):
                node_paths += [
                    (end, [(split, outcome), *path]) for end, path in self.paths(child)
                ]
        return node_paths

    def node_table(
        self, spark: SparkSession, prediction: str = "prediction"
    ) -> DataFrame:
        """Return one row per node of the first tree, with the split condition that leads to it."""
        format_condition = self.coding.questions.wording
        means = self.mean
        rows = []
        ancestors = [None]
        for node, path in self.paths():
            ancestors[len(path) + 1 :] = [node]
            condition = format_condition(*path[-1]) if path else "root"
            is_leaf = self.question[node] == LEAF
            size = round(self.weight[node])
            rows.append(
                (
                    node,
                    ancestors[-2],
                    len(path),
                    condition,
                    size,
                    means[node],
                    bool(is_leaf),
                )
            )
        schema = (
            "node_id bigint, parent_id bigint, depth int, condition string, size bigint, "
            f"{prediction} double, is_leaf boolean"
        )
        return create_small_df(spark, rows, schema)
