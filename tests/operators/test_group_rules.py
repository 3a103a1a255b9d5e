"""Association rules are counted per group, in partitions of bounded size."""

from pyspark.sql import functions as F

from tabloom.operators import itemsets
from tabloom.plans.materialize import stage
from tests.support import to_sorted_tuples
from tests.traffic import traffic_of


def baskets(spark, n_baskets, n_stores):
    items_expr = "array_distinct(transform(sequence(1, 10), i -> string(pmod(xxhash64(id, i), 60))))"
    columns = "id", f"id % {n_stores} AS store", f"{items_expr} AS items"
    return stage(spark.range(n_baskets).selectExpr(*columns))


def test_infrequent_pairs_are_not_shuffled(spark):
    baskets_df = baskets(spark, 20_000, 50)
    with traffic_of(spark) as traffic:
        assert itemsets.pair_rules_by_group(
            baskets_df, "id", "store", 0.05, 0.25
        ).collect()
    assert traffic.shuffled_rows < 4 * 20_000


def test_counts_of_group_split_across_partitions_match_self_join(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "BASKETS_PER_PART", 64)
    monkeypatch.setattr(itemsets, "ITEMS_PER_TASK", 800)
    baskets_df = baskets(spark, 1000, 2)
    rules_df = itemsets.pair_rules_by_group(baskets_df, "id", "store", 0.03, 0)
    lhs, rhs = (
        baskets_df.select("id", "store", F.explode("items").alias(n))
        for n in ("lhs", "rhs")
    )
    pairs = (
        lhs.join(rhs, ["id", "store"])
        .filter("lhs != rhs")
        .groupBy("store", "lhs", "rhs")
    )
    expected = to_sorted_tuples(pairs.count().filter("count >= 15"))
    assert (
        expected
        and to_sorted_tuples(rules_df.select("store", "lhs", "rhs", "n_baskets"))
        == expected
    )
