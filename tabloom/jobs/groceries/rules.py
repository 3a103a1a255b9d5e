"""Mine association rules from grocery baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.text import split_distinct
from tabloom.jobs.groceries.baskets import read_baskets
from tabloom.operators.itemsets import (
    association_rules,
    pair_lifts,
    pair_rules_by_group,
)
from tabloom.operators.summaries import describe_columns
from tabloom.plans.materialize import checkpoint
from tabloom.sources.runs import Run

MIN_SUPPORT = 0.006
MIN_CONFIDENCE = 0.25


def grocery_association_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_length: int = 2,
    watched_item: str = "berries",
    text_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Mine association rules ranked by lift, and flag those that contain `watched_item`.

    If `text_path` is set, baskets are read from text files, one comma-separated basket per line.
    """
    if text_path:
        baskets = checkpoint(
            spark.read.text(text_path).select(split_distinct("value").alias("items"))
        )
    else:
        baskets = read_baskets(spark, data_dir)
    items = F.array_append("lhs", F.col("rhs"))
    mined_rules = association_rules(
        baskets, min_support, min_confidence, min_length
    ).withColumns(
        {
            f"has_{watched_item}": F.array_contains(items, watched_item),
            "length": F.size(items),
            "lhs": F.array_join("lhs", ","),
        }
    )
    with Run(spark, "grocery_association_rules", output_dir) as run:
        rules = run.write("rules", mined_rules)
        run.report(
            rules_per_length=rules.groupBy("length").agg(F.count("*").alias("n_rules"))
        )
        run.report(
            rule_quality=describe_columns(rules, ["support", "confidence", "lift"])
        )
    return rules.drop("length")


def grocery_store_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine item-to-item rules per store, and add each pair's chain-wide lift.

    A large difference between `lift` and `chain_lift` suggests a store-specific buying pattern.
    """
    baskets = read_baskets(spark, data_dir, "basket_id", "store_id")
    rules = checkpoint(
        pair_rules_by_group(
            baskets, "basket_id", "store_id", min_support, min_confidence
        )
    )
    chain_lifts = pair_lifts(baskets, rules).withColumnRenamed("lift", "chain_lift")
    return rules.join(chain_lifts, ["lhs", "rhs"]).select(*rules.columns, "chain_lift")
