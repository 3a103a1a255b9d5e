"""Test surrogate and multiway trees against row-level references and hand-computed cases."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabloom.jobs.credit import credit_multiway_pruned_tree
from tabloom.jobs.passengers import passenger_surrogate_tree
from tabloom.jobs.passengers.survival import TREE_PREDICTORS
from tabloom.models.trees import value_scan
from tabloom.models.trees.multiway import MultiwayTree, Node
from tabloom.models.trees.surrogates import SurrogateTree
from tabloom.plans.materialize import create_small_df
from tabloom.sources.runs import Run
from tests.support import frame

# The textbook weather dataset: outlook, temperature, humidity, wind and the play label.
WEATHER_ROWS = [
    ("sunny", 85, 85, "calm", False),
    ("sunny", 80, 90, "windy", False),
    ("overcast", 83, 78, "calm", True),
    ("rain", 70, 96, "calm", True),
    ("rain", 68, 80, "calm", True),
    ("rain", 65, 70, "windy", False),
    ("overcast", 64, 65, "windy", True),
    ("sunny", 72, 95, "calm", False),
    ("sunny", 69, 70, "calm", True),
    ("rain", 75, 80, "calm", True),
    ("sunny", 75, 70, "windy", True),
    ("overcast", 72, 90, "windy", True),
    ("overcast", 81, 75, "calm", True),
    ("rain", 71, 80, "windy", False),
]
WEATHER_FEATURES = ["outlook", "temperature", "humidity", "wind"]


def create_weather_df(spark, rows):
    schema = "id int, outlook string, temperature int, humidity int, wind string, play boolean"
    return create_small_df(
        spark, [(row_id, *row) for row_id, row in enumerate(rows)], schema
    )


def fit_weather_tree(spark, rows):
    return MultiwayTree.grow(
        create_weather_df(spark, rows),
        "id",
        WEATHER_FEATURES,
        F.col("play"),
        group_levels=False,
    )


def enumerate_splits(values):
    """Return one boolean mask per candidate binary split of the non-null values."""
    distinct = sorted(set(values))
    if not distinct or not isinstance(distinct[0], str):
        return values.to_numpy() < np.array(distinct, float)[:, None]
    subsets = [
        subset
        for size in range(len(distinct))
        for subset in combinations(distinct, size)
    ]
    return np.array([values.isin(subset) for subset in subsets])


def gini_gains(split_masks, survived, min_leaf):
    def impurity(n_rows, positives):
        return 2 * positives * (n_rows - positives) / np.maximum(n_rows, 1)

    sizes = split_masks.sum(axis=1)
    positives = split_masks @ survived
    totals = (len(survived), survived.sum())
    gains = impurity(*totals) - impurity(sizes, positives)
    gains -= impurity(totals[0] - sizes, totals[1] - positives)
    return gains * (np.minimum(sizes, totals[0] - sizes) >= min_leaf)


def route_rows(split, rows):
    values = rows[split.feature].dropna()
    matches = (
        values < split.threshold if split.levels is None else values.isin(split.levels)
    )
    return pd.Series(
        np.where(matches, split.to_node, int(split.to_node) ^ 1), values.index
    )


def check_surrogate_node(splits, node, rows, min_leaf):
    """Validate a subtree against an exhaustive split search and return each row's leaf ID."""
    primary, *surrogates = splits.loc[node].itertuples()
    assert (primary.n, primary.n_survived) == (len(rows), rows.survived.sum())
    if pd.isna(primary.feature):
        return pd.Series(node, rows.index)
    child_ids, gains, agreements = route_rows(primary, rows), [], {}
    goes_left = child_ids == 2 * node
    for feature in TREE_PREDICTORS:
        non_null = rows.dropna(subset=feature)
        gains += list(
            gini_gains(
                enumerate_splits(non_null[feature]),
                non_null.survived.to_numpy(),
                min_leaf,
            )
        )
        both = non_null[feature][non_null.index.isin(child_ids.index)]
        match_counts = (enumerate_splits(both) == goes_left[both.index].to_numpy()).sum(
            axis=1
        )
        agreements[feature] = max([0, *match_counts, *(len(both) - match_counts)])
    primary_gain = gini_gains(
        goes_left.to_numpy()[None], rows.survived[child_ids.index].to_numpy(), min_leaf
    )
    assert primary_gain[0] == pytest.approx(max(gains))

    del agreements[primary.feature]
    majority_count = max(goes_left.sum(), (~goes_left).sum())
    top_agreements = sorted(
        (count for count in agreements.values() if count > majority_count), reverse=True
    )
    assert [split.agreement for split in surrogates] == top_agreements[:5]
    for split in surrogates:
        surrogate_child_ids = route_rows(split, rows)
        assert (
            split.agreement == surrogate_child_ids.eq(route_rows(primary, rows)).sum()
        )
        assert split.agreement == agreements[split.feature]
        child_ids = child_ids.combine_first(surrogate_child_ids)
    child_ids = child_ids.reindex(rows.index).fillna(
        2 * node + (goes_left.sum() < majority_count)
    )
    both = 2 * node, 2 * node + 1
    leaf_ids = [
        check_surrogate_node(splits, n, rows[child_ids == n], min_leaf) for n in both
    ]
    return pd.concat(leaf_ids)


@pytest.mark.parametrize(("tables", "per_slice"), [("sample", 2**15), ("odd", 25)])
def test_splits_and_surrogates_match_exhaustive_search(
    spark, request, monkeypatch, output, tables, per_slice
):
    monkeypatch.setattr(value_scan, "VALUES_PER_SLICE", per_slice)
    tables = request.getfixturevalue(tables)
    result = passenger_surrogate_tree(spark, tables.folder, output_dir=output)
    splits = frame(result, "node", "split_rank")
    passengers = (
        tables.frame("passengers")
        .set_index("passenger_id")
        .replace([np.inf, -np.inf], np.nan)
    )
    expected = check_surrogate_node(
        splits, 1, passengers[passengers.survived.isin([0, 1])], 20
    )

    run = Run.latest(spark, "passenger_surrogate_tree", output)
    leaves = frame(run.read("leaves"), "passenger_id")
    assert (
        len(leaves) == len(passengers)
        and (leaves.leaf[expected.index] == expected).all()
    )
    rates = passengers.survived[expected.index].groupby(expected).mean()
    assert np.allclose(leaves.survival_rate, rates[leaves.leaf])
    assert run.load_model("tree", SurrogateTree).nodes == sorted(
        set(splits.reset_index().node)
    )
    if len(passengers) > 3000:
        age_split_nodes = (
            splits.query("split_rank == 0 and feature == 'age'").reset_index().node
        )
        assert any(len(splits.loc[node]) > 1 for node in age_split_nodes)


def test_weather_tree_matches_textbook_result(spark):
    nodes = frame(
        fit_weather_tree(spark, WEATHER_ROWS).pruned().node_table(spark), "node_id"
    )
    branches = [
        (
            row.feature,
            row.levels[0] if row.levels is not None else row.upper_bound == 70,
        )
        + (row.weight, row.weight_positive)
        for row in nodes.iloc[1:].itertuples()
    ]
    assert branches == [
        ("outlook", "sunny", 5, 2),
        ("outlook", "rain", 5, 3),
        ("outlook", "overcast", 4, 4),
        ("humidity", True, 2, 2),
        ("humidity", False, 3, 0),
        ("wind", "windy", 2, 0),
        ("wind", "calm", 3, 3),
    ]


def test_missing_value_weight_is_distributed_across_branches(spark):
    tree = fit_weather_tree(
        spark,
        [(None, *row[1:]) if row[1:3] == (72, 90) else row for row in WEATHER_ROWS],
    )
    weights = [tree.nodes[child].weight for child in tree.nodes[0].children]
    assert weights == pytest.approx([5 + 5 / 13, 5 + 5 / 13, 3 + 3 / 13])
    test_df = create_weather_df(
        spark, [("sunny", 70, None, "calm", None), ("fog", 70, 60, "calm", None)]
    )
    probabilities = frame(tree.with_probability(test_df, "chance", ["id"]), "id").chance
    assert list(probabilities) == pytest.approx([(2 + 5 / 13) / (5 + 5 / 13), 1])


def test_pruning_uses_pessimistic_error_estimates():
    def count_nodes_after_pruning(*children):
        totals = np.sum(children, axis=0)
        root = Node(*totals, 0, math.nan, [[0], [1], [2]], [1 / 3] * 3, [1, 2, 3])
        return len(
            MultiwayTree(None, [root, *(Node(*child) for child in children)])
            .pruned()
            .nodes
        )

    # Hand-computed estimates: 2.825 for 2 errors in 6 rows, 1.430 for 1 in 2, 6.255 for 5 in 14.
    estimates = [
        Node(*class_counts).errors(0.6745) for class_counts in ((2, 4), (1, 1), (5, 9))
    ]
    assert estimates == pytest.approx([2.825, 1.430, 6.255], abs=1e-3)
    assert count_nodes_after_pruning((2, 4), (1, 1), (2, 4)) == 1
    assert count_nodes_after_pruning((0, 6), (5, 0), (0, 3)) == 4


def test_high_cardinality_levels_are_grouped_by_positive_rate(spark):
    rate_expr = "array(0.1, 0.5, 0.9)[int(id % 90 % 3)]"
    df = spark.range(9000).selectExpr(
        "id", "string(id % 90) AS shop", f"id / 9000 < {rate_expr} AS y"
    )
    tree = MultiwayTree.grow(df, "id", ["shop"], F.col("y"), max_depth=1)
    groups = [tree.features.level_names(0, group) for group in tree.nodes[0].groups]
    assert [{int(level) % 3 for level in group} for group in groups] == [{0}, {1}, {2}]


def check_multiway_node(nodes, node, loans, weights):
    """Validate a subtree's weights against the loans and return its total estimated leaf errors."""
    node_row = nodes.loc[node]
    children = nodes[nodes.parent_id == node]
    n = weights.sum()
    weight_yes = weights @ (loans.defaulted == "yes")
    z = 0.6745
    error_rate = min(weight_yes, n - weight_yes) / n
    bound = (
        error_rate
        + z * z / (2 * n)
        + z * math.sqrt(abs(error_rate * (1 - error_rate)) / n + (z / n) ** 2 / 4)
    )
    actual = node_row.weight, node_row.weight_yes, node_row.estimated_errors
    assert actual == pytest.approx(
        (n, weight_yes, n * bound / (1 + z * z / n)), abs=1e-7
    )
    if children.empty:
        return node_row.estimated_errors
    values = loans[children.feature.iloc[0]]
    branch_masks = [
        (
            values.isin(c.levels)
            if c.levels is not None
            else (values > c.lower_bound) | (values <= c.upper_bound)
        )
        for c in children.itertuples()
    ]
    assert (sum(branch_masks)[(weights > 0) & values.notna()] == 1).all()
    fractions = [
        mask + values.isna() * (weights @ mask) / (weights @ values.notna())
        for mask in branch_masks
    ]
    subtree_errors = sum(
        check_multiway_node(nodes, c, loans, weights * p)
        for c, p in zip(children.index, fractions)
    )
    assert subtree_errors <= node_row.estimated_errors
    return subtree_errors


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_loan_tree_matches_row_level_reference(spark, request, output, tables):
    tables = request.getfixturevalue(tables)
    nodes = frame(
        credit_multiway_pruned_tree(spark, tables.folder, output_dir=output), "node_id"
    )
    loans = tables.frame("loans").query("defaulted in ['yes', 'no']")
    check_multiway_node(nodes, 0, loans, pd.Series(1.0, loans.index))
    run = Run.latest(spark, "credit_multiway_pruned_tree", output)
    assert len(run.load_model("tree", MultiwayTree).nodes) == len(nodes)
    if len(loans) > 4000:
        leaves = nodes[~nodes.index.isin(nodes.parent_id)]
        majority_weights = np.maximum(
            leaves.weight_yes, leaves.weight - leaves.weight_yes
        )
        assert (
            majority_weights.sum() / len(loans) >= 0.79
            and nodes.parent_id.value_counts().max() > 2
        )
        assert run.read("test_auc").first().auc >= 0.75
