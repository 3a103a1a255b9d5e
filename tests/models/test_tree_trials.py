"""Subtree raising, winnowing and boosting of multiway trees, checked against row-by-row references."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabloom.jobs.credit import credit_boosted_multiway_trees, credit_winnowed_tree
from tabloom.jobs.credit.loans import DEFAULT_CLASSES, PREDICTORS, read_labelled_loans
from tabloom.models.trees.multiway import (
    MIN_ERROR_REDUCTION,
    GrowthLimits,
    MultiwayTree,
    Node,
)
from tabloom.models.trees.raising import prune_and_raise
from tabloom.models.trees.trials import (
    BoostingParams,
    TreeEnsemble,
    fit_boosting_trials,
)
from tabloom.models.trees.value_scan import ExactSplitFinder
from tabloom.models.trees.winnowing import WinnowingResult
from tabloom.plans.blocks import to_block
from tabloom.sources.runs import Run
from tests.support import frame


def encode_loans(loans_df, features):
    """Return the encoded feature values and the default label of each loan."""
    inputs = [column.alias(name) for name, column in features.inputs().items()]
    block = to_block(
        loans_df.select(*inputs, DEFAULT_CLASSES.truth().alias("positive")).toArrow()
    )
    return features.values(block).T.tolist(), block["positive"]


def visited_nodes(tree, row, node_id=0, weight=1.0):
    """Yield the index of each node that a row reaches, with the row's weight at that node."""
    yield node_id, weight
    node = tree.nodes[node_id]
    if node.children:
        value = row[node.feature]
        matches = [value in group for group in node.groups]
        matches = matches or [value <= node.threshold, value > node.threshold]
        for child, fraction in zip(
            node.children, matches if any(matches) else node.shares
        ):
            if fraction:
                yield from visited_nodes(tree, row, child, weight * fraction)


def chance(tree, row):
    visited = [
        (tree.nodes[node_id], weight) for node_id, weight in visited_nodes(tree, row)
    ]
    return sum(
        weight * node.positive / node.weight
        for node, weight in visited
        if not node.children
    )


def recompute_node_weights(tree, rows, labels, weights, root_id=0):
    class_weights = defaultdict(lambda: [0.0, 0.0])
    for row, is_positive, weight in zip(rows, labels, weights):
        for node_id, weight_at_node in (
            visited_nodes(tree, row, root_id, weight) if weight else ()
        ):
            class_weights[node_id][int(is_positive)] += weight_at_node
    return class_weights


def assert_node_weights_match(tree, rows, labels, weights):
    expected = recompute_node_weights(tree, rows, labels, weights)
    for node_id, node in enumerate(tree.nodes):
        assert [node.negative, node.positive] == pytest.approx(
            expected[node_id], abs=1e-7
        )


def expected_errors(tree, node_id=0):
    node = tree.nodes[node_id]
    return sum(expected_errors(tree, child) for child in node.children) or node.errors(
        tree.z
    )


def test_raising_replaces_uninformative_root_split_with_subtree(spark):
    df = spark.range(100).selectExpr("id", "double(id) AS noise", "double(id % 2) AS x")
    nodes = [
        Node(50, 50, 0, 69, [], [0.7, 0.3], [1, 2]),
        Node(35, 35, 1, 0, [], [0.5, 0.5], [3, 4]),
        Node(15, 15, 1, 0, [], [0.5, 0.5], [5, 6]),
        *[
            Node(*class_weights)
            for class_weights in ((35, 0), (0, 35), (15, 0), (0, 15))
        ],
    ]
    with ExactSplitFinder(df, "id", ["noise", "x"], F.col("x") > 0) as finder:
        tree = MultiwayTree(finder.features, nodes)
        raised_tree = prune_and_raise(tree, finder)
    assert len(tree.pruned().nodes) == 7
    actual = [
        (node.feature, node.negative, node.positive) for node in raised_tree.nodes
    ]
    assert actual == [(1, 50, 50), (-1, 50, 0), (-1, 0, 50)]


def test_raising_converges_with_correct_node_weights(spark, sample):
    loans_df = read_labelled_loans(spark, sample.folder)
    with ExactSplitFinder(
        loans_df, "loan_id", PREDICTORS, DEFAULT_CLASSES.truth()
    ) as finder:
        unpruned = MultiwayTree.grow_on(
            finder, GrowthLimits(min_share=0.001, max_depth=9)
        )
        tree = prune_and_raise(unpruned, finder)
    assert tree.n_leaves < unpruned.pruned().n_leaves
    assert expected_errors(tree) < expected_errors(unpruned.pruned())
    rows, labels = encode_loans(loans_df, tree.features)
    assert_node_weights_match(tree, rows, labels, np.ones(len(rows)))
    paths = [dict(visited_nodes(tree, row)) for row in rows]
    for node_id, node in enumerate(tree.nodes):
        if node.children:
            largest_child = max(
                node.children, key=lambda child: tree.nodes[child].weight
            )
            sums = recompute_node_weights(
                tree,
                rows,
                labels,
                [path.get(node_id, 0) for path in paths],
                largest_child,
            )
            leaves = [
                Node(*class_weights)
                for leaf, class_weights in sums.items()
                if not tree.nodes[leaf].children
            ]
            errors_if_raised = sum(leaf.errors(tree.z) for leaf in leaves)
            assert (
                errors_if_raised > expected_errors(tree, node_id) + MIN_ERROR_REDUCTION
            )


def test_winnowing_error_counts_match_tree_trained_on_first_half(spark, tiny):
    fold = (F.pmod(F.xxhash64("loan_id"), F.lit(2)) + 1).cast("int")
    loans_df = read_labelled_loans(spark, tiny.folder)
    fit_args = ("loan_id", PREDICTORS, DEFAULT_CLASSES.truth())
    with ExactSplitFinder(loans_df, *fit_args, fold) as finder:
        result = WinnowingResult.of(finder, GrowthLimits(max_depth=4))
    tree = MultiwayTree.grow(
        loans_df.filter(fold == 1), *fit_args, max_depth=4
    ).pruned()
    rows, labels = encode_loans(loans_df.filter(fold == 2), tree.features)

    def count_errors(masked_feature):
        masked_rows = [
            [math.nan if i == masked_feature else x for i, x in enumerate(row)]
            for row in rows
        ]
        return sum(
            (chance(tree, row) > 0.5) != label
            for row, label in zip(masked_rows, labels)
        )

    assert result.errors == count_errors(None)
    assert result.errors_if_hidden == [count_errors(i) for i in range(len(PREDICTORS))]


def test_winnowing_drops_noise_and_keeps_informative_features(spark):
    feature_exprs = [f"double(pmod(xxhash64(id, {n}), 100)) AS x{n}" for n in range(6)]
    df = spark.range(4000).selectExpr("id", *feature_exprs)
    is_positive = F.expr("(x0 < 70 AND x1 < 60) != (x5 < 5)")
    result = fit_boosting_trials(
        df,
        "id",
        [f"x{n}" for n in range(5)],
        is_positive,
        BoostingParams(1, winnow=True),
    )
    assert result.winnowing.dropped == [2, 3, 4]
    assert list(result.usage > 0) == [True, True, False, False, False]


def test_winnowing_keeps_all_features_when_refit_error_exceeds_tolerance():
    assert WinnowingResult(["a", "b"], 100, [150, 100], retrial_errors=110).dropped == [
        1
    ]
    assert (
        WinnowingResult(["a", "b"], 100, [150, 100], retrial_errors=111).dropped == []
    )


def test_boosting_trials_match_reference_weight_updates(spark, odd):
    loans_df = read_labelled_loans(spark, odd.folder)
    params = BoostingParams(4, limits=GrowthLimits(max_depth=3))
    result = fit_boosting_trials(
        loans_df, "loan_id", PREDICTORS, DEFAULT_CLASSES.truth(), params
    )
    rows, labels = encode_loans(
        loans_df.orderBy("loan_id"), result.vote.trees[0].features
    )
    weights = np.ones(len(rows))
    probabilities = []
    used_features = [set() for _ in rows]
    for tree, outcome in zip(result.vote.trees, result.outcomes, strict=True):
        assert_node_weights_match(tree, rows, labels, weights)
        probabilities.append(np.array([chance(tree, row) for row in rows]))
        misclassified = (probabilities[-1] > 0.5) != labels
        error_weight = weights[misclassified].sum()
        correct_weight = weights[~misclassified].sum()
        ensemble_errors = ((np.mean(probabilities, axis=0) > 0.5) != labels).sum()
        assert outcome == pytest.approx(
            (misclassified.sum(), error_weight, correct_weight, ensemble_errors)
        )
        weight_shift = ((error_weight + correct_weight) / 2 - error_weight) / 2
        weights[misclassified] += weight_shift / misclassified.sum()
        weights[~misclassified] *= (correct_weight - weight_shift) / correct_weight
        for row, used in zip(rows, used_features):
            used.update(
                tree.nodes[node_id].feature for node_id, _ in visited_nodes(tree, row)
            )
    assert len(probabilities) == 4 and weights.sum() == pytest.approx(len(rows))
    scored_pdf = frame(
        result.vote.with_probability(loans_df, "chance", ["loan_id"]), "loan_id"
    )
    assert scored_pdf.chance.to_numpy() == pytest.approx(np.mean(probabilities, axis=0))
    is_used = np.array(
        [[i in used for i in range(len(PREDICTORS))] for used in used_features]
    )
    assert result.usage == pytest.approx((is_used & ~np.isnan(rows)).mean(axis=0))


@pytest.mark.parametrize("label", ["id >= 20", "id % 2 = 0"])
def test_boosting_stops_early_after_perfect_or_uninformative_tree(spark, label):
    df = spark.range(40).selectExpr("id", "double(id >= 20) AS x")
    assert len(fit_boosting_trials(df, "id", ["x"], F.expr(label)).vote.trees) == 1


def test_boosted_ensemble_has_higher_test_auc_than_single_tree(spark, sample, output):
    features = frame(
        credit_winnowed_tree(spark, sample.folder, output_dir=output), "feature"
    )
    assert set(features.index) == set(PREDICTORS) and features.kept["checking_balance"]
    assert not features.kept.all() and (features.usage[~features.kept] == 0).all()
    scored_df = credit_boosted_multiway_trees(spark, sample.folder, output_dir=output)
    assert scored_df.count() == read_labelled_loans(spark, sample.folder).count()

    single_tree_run = Run.latest(spark, "credit_winnowed_tree", output)
    boosted_run = Run.latest(spark, "credit_boosted_multiway_trees", output)
    assert (
        boosted_run.read("test_auc").first().auc
        > single_tree_run.read("test_auc").first().auc
        >= 0.72
    )
    trials = frame(boosted_run.read("trials"), "trial")
    saved_model = boosted_run.load_model("model", TreeEnsemble)
    assert list(trials.leaves) == [tree.n_leaves for tree in saved_model.trees]
    assert trials.vote_errors[10] < trials.vote_errors[1]
