"""Test the cost-complexity pruning path against exhaustive subtree search and per-fold fits."""

import math
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabloom.jobs.passengers import passenger_tree_complexity
from tabloom.jobs.passengers.features import filter_labelled
from tabloom.jobs.passengers.survival import TREE_PREDICTORS
from tabloom.models.trees.complexity import PruningPath, compute_pruning_alphas
from tabloom.models.trees.surrogates import InternalNode, SurrogateTree
from tabloom.plans.blocks import CachedBlocks
from tabloom.sources.runs import Run
from tabloom.sources.tables import read_table
from tests.support import frame


def random_tree(rng, depth=4):
    counts = {}
    for node in reversed(range(1, 2 ** (depth + 1))):
        if node >= 2**depth:
            negatives, positives = rng.integers(0, 6, 2)
            counts[node] = np.array([negatives + positives, positives])
        else:
            counts[node] = counts[2 * node] + counts[2 * node + 1]
    internal_nodes = [InternalNode(node, [], []) for node in range(1, 2**depth)]
    return SurrogateTree(
        None, internal_nodes, np.array([counts[node] for node in sorted(counts)])
    )


def enumerate_subtrees(tree, node=1):
    """Return the error count and internal nodes of every pruned subtree rooted at a node."""
    n_rows, positives = tree.counts[tree.nodes.index(node)].tolist()
    subtrees = [(min(positives, n_rows - positives), frozenset())]
    if 2 * node in tree.nodes:
        child_pairs = product(
            enumerate_subtrees(tree, 2 * node), enumerate_subtrees(tree, 2 * node + 1)
        )
        subtrees += [
            (left[0] + right[0], left[1] | right[1] | {node})
            for left, right in child_pairs
        ]
    return subtrees


def min_cost_subtree(subtrees, alpha):
    return min(
        subtrees,
        key=lambda subtree: (subtree[0] + alpha * len(subtree[1]), len(subtree[1])),
    )


def test_pruning_alphas_select_min_cost_subtree():
    rng = np.random.default_rng(1)
    for _ in range(20):
        tree = random_tree(rng)
        subtrees, alphas = enumerate_subtrees(tree), compute_pruning_alphas(tree)
        for alpha in {*alphas.values(), *(Fraction(n, 3) for n in range(9))}:
            retained_nodes = {
                node for node, node_alpha in alphas.items() if node_alpha > alpha
            }
            assert retained_nodes == min_cost_subtree(subtrees, alpha)[1]


def test_shared_pass_cv_errors_match_per_fold_fits(spark, odd, monkeypatch):
    labelled_df = filter_labelled(read_table(spark, odd.folder, "passengers"))
    labelled_df = labelled_df.withColumn(
        "fold", (F.pmod(F.xxhash64("passenger_id"), F.lit(3)) + 1).cast("int")
    )
    fit_args = "passenger_id", TREE_PREDICTORS, F.col("survived") == 1
    tree_params = {"max_depth": 4, "min_leaf": 5}
    exchange_calls = []
    exchange = CachedBlocks.exchange
    monkeypatch.setattr(
        CachedBlocks,
        "exchange",
        lambda *args: exchange_calls.append(1) or exchange(*args),
    )
    path = PruningPath.fit(labelled_df, *fit_args, 3, **tree_params)
    assert len(exchange_calls) == 2 * tree_params["max_depth"] and len(path.sizes) > 2

    n_rows = labelled_df.count()
    alphas = [step.price for step in path.sizes]
    cv_alphas = [
        n_rows,
        *(math.sqrt(high * low) for high, low in zip(alphas, alphas[1:])),
    ]
    expected = np.zeros(len(alphas), int)
    for fold in (1, 2, 3):
        tree = SurrogateTree.fit(
            labelled_df.filter(F.col("fold") != fold), *fit_args, **tree_params
        )
        subtrees = enumerate_subtrees(tree)
        holdout_df = labelled_df.filter(F.col("fold") == fold)
        for i, alpha in enumerate(cv_alphas):
            pruned = tree.keeping(
                min_cost_subtree(subtrees, alpha * tree.counts[0, 0] / n_rows)[1]
            )
            scored_df = pruned.with_leaf(holdout_df, ["survived"])
            expected[i] += scored_df.filter(
                "(positive_share > 0.5) != (survived = 1)"
            ).count()
    assert [step.held_out_errors for step in path.sizes] == list(expected)
    subtrees = enumerate_subtrees(path.tree)
    for step in path.sizes:
        errors, internal_nodes = min_cost_subtree(subtrees, step.price)
        assert (step.errors, step.splits) == (errors, len(internal_nodes))


@pytest.mark.parametrize("rows", [1, 50])
def test_single_class_gives_root_only_tree(spark, rows):
    df = spark.range(rows).selectExpr(
        "id", "double(id) AS x", "int(id % 2 + 1) AS fold"
    )
    (step,) = PruningPath.fit(df, "id", ["x"], F.lit(True), 2).table(spark).collect()
    assert (step.n_splits, step.errors, step.relative_error, step.is_chosen) == (
        0,
        0,
        None,
        True,
    )


def test_selects_smallest_tree_within_one_standard_error(spark, sample, output):
    path = frame(
        passenger_tree_complexity(spark, sample.folder, output_dir=output), "n_splits"
    )
    assert (
        path.errors.is_monotonic_decreasing
        and path.cost_complexity.is_monotonic_decreasing
    )
    best = path.loc[path.cv_errors.idxmin()]
    within_one_se = path[
        path.relative_cv_error <= best.relative_cv_error + best.cv_std_error
    ]
    assert list(path.index[path.is_chosen]) == [within_one_se.index[0]] and best.is_best
    assert 0 < within_one_se.index[0] < path.index[-1] and best.relative_cv_error < 0.75

    run = Run.latest(spark, "passenger_tree_complexity", output)
    assert len(run.load_model("tree", SurrogateTree).forks) == within_one_se.index[0]
    misclassified_df = run.read("leaves").filter(
        "survived IN (0, 1) AND int(survival_rate > 0.5) != survived"
    )
    assert misclassified_df.count() == within_one_se.errors.iloc[0]
