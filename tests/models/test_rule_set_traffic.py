"""Test driver traffic for rule sets on noisy labels, where trees grow wide before pruning."""

from pyspark.sql import functions as F

from tabloom.models.trees import growing
from tabloom.models.trees.rule_sets import BoostedRules
from tests.traffic import traffic_of


def test_executor_side_split_search_gives_same_rules_with_less_traffic(
    spark, monkeypatch
):
    columns = [F.pmod(F.xxhash64("id", F.lit(name)), 2).alias(name) for name in "abc"]
    df = spark.range(16_000).select("id", *columns, (F.col("id") % 4000).alias("d"))
    feature_cols = [F.col(name).cast("string") for name in "abcd"]
    df = df.select(
        *feature_cols, F.expr("(a + b + c > 1) != (xxhash64(id) % 7 = 0)").alias("y")
    )
    models, result_sizes = [], []
    monkeypatch.setattr("tabloom.models.trees.rule_sets.MAX_TESTS", 4)
    for limit in (2**40, 0):
        monkeypatch.setattr(growing, "MAX_GATHERED_CELLS", limit)
        with traffic_of(spark) as traffic:
            models.append(BoostedRules.fit(df, list("abcd"), F.col("y"), trials=1))
        result_sizes.append(traffic.returned)
    assert models[0] == models[1] and models[0].trials[0].rules
    assert result_sizes[1] < result_sizes[0] - 100_000
