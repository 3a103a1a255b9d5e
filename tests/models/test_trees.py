"""Distributed tree learners, checked against local references that grow one tree at a time."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabloom.models.trees import binning, gains, growing
from tabloom.models.trees.pruning_search import PruningSearch, PruningParams
from tabloom.models.trees.rules import RuleList
from tabloom.models.trees.training import TrainingSet
from tabloom.plans.blocks import CachedBlocks
from tests.support import frame

ROWS, FOLDS = 2400, 3


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(7)
    x, z = rng.integers(0, 10, (2, ROWS)).astype(float)
    kind = rng.choice(np.array(["a", "b", "c", None]), ROWS)
    log_odds = 0.4 * (x - 4) + 1.5 * (kind == "b") * (z > 3) - 0.1 * z
    y = rng.random(ROWS) < 1 / (1 + np.exp(-log_odds))
    columns = {
        "x": np.where(x == 9, np.nan, x),
        "z": z,
        "kind": kind,
        "y": y.astype(float),
    }
    return pd.DataFrame(
        {"id": range(ROWS), "fold": np.arange(ROWS) % FOLDS + 1, **columns}
    )


@pytest.fixture(scope="module")
def rows(spark, table):
    return spark.createDataFrame(table)


@pytest.fixture
def training(rows):
    with TrainingSet(
        rows, "id", ["x", "z", "kind"], F.col("y"), folds=FOLDS
    ) as training_set:
        yield training_set


def reference_leaves(
    table, gradients, weights, depth, ridge=0.0, least=1e-9, node_mask=None
):
    """Grow a greedy tree by exhaustive split search and return its leaves as row masks."""
    node_mask = np.ones(ROWS, bool) if node_mask is None else node_mask
    conditions = [~(table[name] > value) for name in "xz" for value in range(-1, 10)]
    conditions += [table.kind.fillna("") == level for level in ["", *"abc"]]
    splits = [
        (node_mask & cond.to_numpy(), node_mask & ~cond.to_numpy())
        for cond in conditions
    ]
    splits = [
        split for split in splits if min(weights @ child for child in split) >= least
    ]

    def score(masks):
        return sum((gradients @ mask) ** 2 / (weights @ mask + ridge) for mask in masks)

    if not (
        depth
        and splits
        and score(best_split := max(splits, key=score)) > score([node_mask]) + 1e-9
    ):
        return [node_mask]
    return [
        leaf
        for child in best_split
        for leaf in reference_leaves(
            table, gradients, weights, depth - 1, ridge, least, child
        )
    ]


def reference_leaf_means(table, train_mask, depth):
    leaves = reference_leaves(
        table, table.y.to_numpy() * train_mask, train_mask * 1.0, depth
    )
    return sum(leaf * table.y[leaf & train_mask].mean() for leaf in leaves)


def margins(model, rows, n_trees):
    return np.concatenate(
        list(frame(model.with_margins(rows, [n_trees], ["id"]), "id").margins)
    )


@pytest.mark.parametrize("max_cells", [growing.MAX_CELLS, 100])
def test_fold_trees_match_individually_grown_trees(
    table, rows, training, monkeypatch, max_cells
):
    monkeypatch.setattr(growing, "MAX_CELLS", max_cells)
    forest = growing.grow(training, growing.GrowthParams(max_depth=3), range(FOLDS + 1))
    in_sample = frame(forest.with_leaf(rows, ["id"]), "id").leaf_mean
    out_of_fold = frame(forest.with_votes(rows, ["id"], unseen=True), "id")["mean"]
    assert np.allclose(in_sample, reference_leaf_means(table, np.ones(ROWS, bool), 3))
    for fold in range(1, FOLDS + 1):
        held_out = (table.fold == fold).to_numpy()
        assert np.allclose(
            out_of_fold[held_out], reference_leaf_means(table, ~held_out, 3)[held_out]
        )


def test_truncated_deep_tree_matches_shallow_tree_accuracy(table, training):
    search = PruningSearch.fit(training, [PruningParams(0, 6, 2)])
    for depth in (1, 3):
        fold_masks = [(table.fold == fold).to_numpy() for fold in range(1, FOLDS + 1)]
        expected = [
            ((reference_leaf_means(table, ~mask, depth) > 0.5) == table.y)[mask].mean()
            for mask in fold_masks
        ]
        assert search.fold_accuracies(PruningParams(0, depth, 2)) == pytest.approx(
            expected
        )
    assert len(search.refit(PruningParams(1.0, 6, 2)).tree) == 1


def test_unseen_levels_reach_a_leaf(spark, training):
    tree = growing.grow(
        training, growing.GrowthParams(max_depth=4, gain=gains.information_gain)
    )
    unseen_df = spark.createDataFrame(
        [(None, 1e30, "never seen")], "x double, z double, kind string"
    )
    assert 0 <= tree.with_leaf(unseen_df, []).first().leaf_mean <= 1


def test_out_of_bag_accuracy_is_near_chance_on_random_labels(spark):
    noise_df = spark.range(600).select(
        "id", *[F.xxhash64("id", F.lit(n)).alias(n) for n in "abcy"]
    )
    with TrainingSet(noise_df, "id", ["a", "b", "c"], F.col("y") > 0) as training:
        forest = growing.grow(
            training, growing.GrowthParams(max_depth=14), [0] * 30, bootstrap=True
        )
    in_sample, out_of_bag = (
        frame(forest.with_votes(noise_df, ["y"], unseen=flag)) for flag in (False, True)
    )
    assert ((in_sample["mean"] > 0.5) == (in_sample.y > 0)).mean() > 0.9
    assert ((out_of_bag["mean"] > 0.5) == (out_of_bag.y > 0)).mean() < 0.58


def reference_boosting(table, train_mask, n_trees, depth):
    margin = np.zeros(ROWS)
    for _ in range(n_trees):
        prob = 1 / (1 + np.exp(-margin))
        gradients, hessians = np.array([table.y - prob, prob * (1 - prob)]) * train_mask
        for leaf in reference_leaves(
            table, gradients, hessians, depth, ridge=1, least=1
        ):
            margin += 0.3 * leaf * (gradients @ leaf) / (hessians @ leaf + 1)
    return margin


@pytest.fixture
def passes(monkeypatch):
    """Record the method name and task count of every pass over cached blocks."""
    calls = []

    def spy_on(method_name):
        original = getattr(CachedBlocks, method_name)

        def wrapper(blocks, *args):
            calls.append((method_name, blocks.tasks))
            return original(blocks, *args)

        monkeypatch.setattr(CachedBlocks, method_name, wrapper)

    spy_on("total")
    spy_on("exchange")
    return calls


def test_rule_list_separates_rare_positive_level_from_rare_negative_levels(spark):
    bucket = F.col("id") % 10_000
    odor = F.when(bucket < 6, F.concat(F.lit("rare"), bucket)).otherwise(
        (bucket % 2).cast("string")
    )
    df = spark.range(200_000).withColumn("odor", odor)
    is_poisonous = F.col("odor").isin("1", "rare2")
    predictions_df = RuleList.fit(df, "id", ["odor"], is_poisonous).with_verdict(df)
    assert predictions_df.where(F.col("is_positive") != is_poisonous).isEmpty()


def test_high_cardinality_feature_is_fitted_exactly(spark):
    df = spark.range(3000).withColumn("level", (F.col("id") % 100).cast("string"))
    df = df.withColumn("y", (F.col("id") % 100 % 4 == 0).cast("double"))
    with TrainingSet(df, "id", ["level"], F.col("y")) as training:
        tree = growing.grow(training, growing.GrowthParams(max_depth=100))
    assert tree.with_leaf(df, ["y"]).where("y != leaf_mean").isEmpty()


@pytest.mark.parametrize("collected", [binning.MAX_COLLECTED_VALUES, 10])
def test_levels_and_thresholds_use_all_rows_outside_held_out_fold(
    spark, monkeypatch, collected
):
    monkeypatch.setattr(binning, "MAX_COLLECTED_VALUES", collected)
    df = spark.range(1, 1001).selectExpr(
        "if(id <= 400, 1, 2) AS fold",
        "if(id <= 800, id, NULL) AS many",
        "if(id = 7, 5, 1) AS few",
        "least(id, 100) AS crowded",
        "if(id = 7, 'rare', if(id > 9, 'usual', NULL)) AS kind",
    )
    splits, row_count = binning.find_candidate_splits(
        df, df.columns[1:], folds=2, max_bins=4
    )
    high_cardinality, low_cardinality, skewed, categorical = splits.predictors
    assert row_count == 1000
    assert high_cardinality.thresholds.tolist() == [
        [200, 400, 600],
        [500, 600, 700],
        [100, 200, 300],
    ]
    assert low_cardinality.thresholds.tolist() == [[3], [np.inf], [3]]
    assert 99 < skewed.thresholds[0, 0] < 100
    assert categorical.levels == ["rare", "usual"] and categorical.is_seen[
        :, 0
    ].tolist() == [True, False, True]
