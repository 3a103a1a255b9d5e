"""Test that classification trees count each row once for multiple features and both histogram sums."""

import numpy as np
from pyspark.sql import functions as F

from tabloom.models.trees import growing
from tabloom.models.trees.forest import LEAF
from tabloom.models.trees.training import TrainingSet


def test_class_histograms_match_weighted_histograms_with_less_bincount_work(
    spark, monkeypatch
):
    columns = [(F.xxhash64("id", F.lit(name)) % 2).alias(name) for name in "abcdefy"]
    df = spark.range(4000).select("id", *columns)
    with TrainingSet(df, "id", list("abcdef"), F.expr("y > 0")) as training:
        forest = growing.grow(
            training, growing.GrowthParams(1), [0] * 3, bootstrap=True
        )
        block = training.blocks.total(dict, lambda first, _: first)
    block = {name: np.tile(values, 20) for name, values in block.items()}
    leaf_nodes = np.flatnonzero(forest.question == LEAF)
    bincount = np.bincount
    input_sizes = []
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args: input_sizes.append(len(args[0])) or bincount(*args),
    )
    level_args = (
        forest,
        leaf_nodes,
        np.tile(np.arange(6), (len(leaf_nodes), 1)),
        growing.own_codes,
    )
    by_class = growing._build_histograms(*level_args, block)
    by_class_cost = sum(input_sizes)
    weighted = growing._build_histograms(
        *level_args, block | {"weight": np.ones(len(block["target"]))}
    )
    assert (
        np.array_equal(by_class, weighted)
        and 4 * by_class_cost <= sum(input_sizes) - by_class_cost
    )
