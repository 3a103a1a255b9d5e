"""Test that a pruning search collects little more than the fitted trees to the driver."""

from pyspark.sql import functions as F

from tabloom.models.trees.pruning_search import PruningSearch, PruningParams
from tabloom.models.trees.training import TrainingSet
from tests.traffic import traffic_of


def test_deep_fold_trees_do_not_collect_per_node_histograms(spark):
    columns = [(F.xxhash64("id", F.lit(name)) % 100).alias(name) for name in "abcdy"]
    df = spark.range(20_000).select("id", (F.col("id") % 5 + 1).alias("fold"), *columns)
    options = {"folds": 5, "trees_per_pass": 6, "max_bins": 200}
    with TrainingSet(
        df, "id", list("abcd"), F.expr("a + b + c + d > y"), **options
    ) as training:
        with traffic_of(spark) as traffic:
            search = PruningSearch.fit(training, [PruningParams(0, 12, 2)])
    assert search.held_out[:, :6].sum(axis=0).tolist() == [0] + [4000] * 5
    assert traffic.returned < 1000 * len(search.forest.tree)
