"""Subtree raising: prune a split while keeping the splits below it (Quinlan, 1993).

A greedy tree may choose a split that later splits make redundant. Such a node is replaced by its
largest branch by weight if that branch, given all the node's rows, has no more estimated errors.

Unlike replacing a subtree with a leaf, this can't be evaluated from the stored node weights. One
pass routes each internal node's rows through its largest branch and collects only the class
weights per node.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

import numpy as np

from tabloom.models.trees.multiway import (
    MIN_ERROR_REDUCTION,
    DEFAULT_PRUNING_Z,
    Arrival,
    MultiwayTree,
    Node,
    equal_weights,
)
from tabloom.models.trees.value_scan import ExactSplitFinder
from tabloom.plans.blocks import Block

# Maps an internal node's ID to the node IDs of its largest branch, with the branch root first.
_Branches = dict[int, list[int]]


def prune_and_raise(
    tree: MultiwayTree,
    finder: ExactSplitFinder,
    weigh: Callable[[Block], np.ndarray] = equal_weights,
    z: float = DEFAULT_PRUNING_Z,
) -> MultiwayTree:
    """Prune a tree grown on these rows and weights, then raise subtrees until none qualifies.

    A raised split keeps its original branch fractions for missing values, and treats levels not
    seen at its original position as missing. Every pass but the last removes nodes.
    """
    tree = tree.pruned(z)
    while branches := _find_largest_branches(tree):
        branch_sums = finder.blocks.total(
            partial(_compute_raised_weights, tree, branches, weigh)
        )
        candidates = {
            idx: _reweight_nodes(tree, branches[idx], sums)
            for idx, sums in zip(branches, branch_sums)
        }
        raised_tree = _apply_best_raises(tree, candidates)
        if len(raised_tree.nodes) == len(tree.nodes):
            break
        tree = raised_tree
    return tree


def _find_largest_branches(tree: MultiwayTree) -> _Branches:
    """Find each node's largest branch, unless it is a leaf: raising a leaf is ordinary pruning."""
    branches = {}
    for idx, node in enumerate(tree.nodes):
        largest_child = max(
            node.children, key=lambda child: tree.nodes[child].weight, default=idx
        )
        if tree.nodes[largest_child].children:
            branch = branches[idx] = [largest_child]
            for descendant in branch:
                branch += tree.nodes[descendant].children
    return branches


def _compute_raised_weights(
    tree: MultiwayTree,
    branches: _Branches,
    weigh: Callable[[Block], np.ndarray],
    block: Block,
) -> list[np.ndarray]:
    """Return each branch's per-node class weights if it received all of its parent's rows."""
    values = block["values"]
    sums = {idx: np.zeros((len(ids), 2)) for idx, ids in branches.items()}
    for parent in tree.walk(values, Arrival.at_root(weigh(block))):
        if branch := branches.get(parent.at):
            positions = {idx: position for position, idx in enumerate(branch)}
            for node_rows in tree.walk(values, parent._replace(at=branch[0])):
                sums[parent.at][positions[node_rows.at]] = node_rows.by_class(
                    block
                ).sum(axis=1)
    return list(sums.values())


def _reweight_nodes(
    tree: MultiwayTree, branch: list[int], sums: np.ndarray
) -> dict[int, Node]:
    return {
        idx: replace(tree.nodes[idx], negative=negative, positive=positive)
        for idx, (negative, positive) in zip(branch, sums.tolist())
    }


def _apply_best_raises(
    tree: MultiwayTree, candidates: dict[int, dict[int, Node]]
) -> MultiwayTree:
    """Raise branches bottom-up where they do as well as the best subtree found so far.

    Raising a branch overwrites any raises already applied below that node.
    """
    nodes = list(tree.nodes)
    errors = [node.errors(tree.z) for node in tree.nodes]
    for idx, node in reversed(list(enumerate(tree.nodes))):
        if node.children:
            errors[idx] = sum(errors[child] for child in node.children)
        if candidate := candidates.get(idx):
            raised_errors = sum(
                n.errors(tree.z) for n in candidate.values() if not n.children
            )
            if raised_errors <= errors[idx] + MIN_ERROR_REDUCTION:
                for descendant, reweighted_node in candidate.items():
                    nodes[descendant] = reweighted_node
                nodes[idx], errors[idx] = next(iter(candidate.values())), raised_errors
    return replace(tree, nodes=nodes).pruned(tree.z)
