"""Parse grocery receipts into baskets and compute basket and item statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.randomness import DEFAULT_SEED
from tabloom.functions.text import split_distinct
from tabloom.operators.itemsets import basket_sizes, item_counts
from tabloom.operators.rows import with_top_rank
from tabloom.operators.sampling import sample_rows
from tabloom.plans.materialize import checkpoint, join_skewed, broadcast_if_small, stage
from tabloom.plans.ordering import number_rows
from tabloom.sources.runs import Run
from tabloom.sources.tables import read_table
from tabloom.streaming.replay import stream_table
from tabloom.streaming.resends import deduplicate_stream
from tabloom.streaming.sinks import upsert_by_day


def read_baskets(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated receipts as the requested columns plus an `items` array.

    The result is materialized, so deduplication and parsing run once however often it is read.
    """
    receipts = read_table(spark, data_dir, "grocery_baskets")
    deduplicated = receipts.select(
        *dict.fromkeys(["basket_id", "item_list", *columns])
    ).distinct()
    return stage(
        deduplicated.select(*columns, split_distinct("item_list").alias("items"))
    )


def grocery_basket_items(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the sparse basket-item table, with items numbered in code-point order."""
    baskets = read_baskets(spark, data_dir, "basket_id")
    items, _ = number_rows(item_counts(baskets), ["item"], "item_no")
    items = items.withColumn("item_no", F.col("item_no").cast("int"))
    size = F.size("items").alias("basket_size")
    item = F.explode("items").alias("item")
    basket_items = join_skewed(
        baskets.select("basket_id", size, item), items, "item", rows="n_baskets"
    )
    basket_items = basket_items.select("basket_id", "item", "item_no", "basket_size")
    with Run(spark, "grocery_basket_items", output_dir) as run:
        run.report(items=items)
        return run.write("basket_items", basket_items)


def grocery_basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basket size distribution and the density of the basket-item matrix.

    Empty baskets are included. `density` is the mean basket size divided by the number of distinct
    items.
    """
    return basket_sizes(read_baskets(spark, data_dir))


def grocery_basket_sample(
    spark: SparkSession, data_dir: str, *, size: int = 100, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample random baskets with their sorted items, to inspect or to plot the sparse matrix."""
    receipts = read_table(spark, data_dir, "grocery_baskets").select(
        "basket_id", "item_list"
    )
    sampled_ids = sample_rows(
        stage(receipts.select("basket_id").distinct()), "basket_id", size, seed
    )
    items = F.sort_array(split_distinct("item_list")).alias("items")
    sampled_receipts = receipts.join(
        broadcast_if_small(sampled_ids), "basket_id"
    ).distinct()
    return sampled_receipts.select("sample_no", "basket_id", items)


def grocery_item_frequency(
    spark: SparkSession, data_dir: str, *, min_support: float = 0.1, top: int = 20
) -> DataFrame:
    """Compute each item's support, flag frequent items and rank the `top` most frequent.

    Support is the fraction of all baskets, including empty ones, that contain the item.
    """
    baskets = read_baskets(spark, data_dir)
    support = F.col("n_baskets") / baskets.count()
    return with_top_rank(
        checkpoint(item_counts(baskets)), "item", "n_baskets", top
    ).select(
        "item",
        "n_baskets",
        support.alias("support"),
        (support >= min_support).alias("is_frequent"),
        "top_rank",
    )


def grocery_daily_support_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Upsert each item's daily support from a stream of receipts.

    Receipts are deduplicated and counted by event date however late they arrive, so there is no
    watermark and every id stays in the state store. Pass a stopped run's `run_id` to resume it.
    """
    # Real items are never empty, so "" is added to each basket as a sentinel to count daily totals.
    is_day_total = F.col("item") == ""

    def with_support(counts: DataFrame) -> DataFrame:
        daily_totals = counts.filter(is_day_total).select(
            "sold_on", F.col("n_baskets").alias("day_baskets")
        )
        # The totals have only one row per day, so they are small enough to broadcast.
        items = counts.filter(~is_day_total).join(F.broadcast(daily_totals), "sold_on")
        return items.withColumn("support", F.col("n_baskets") / F.col("day_baskets"))

    with Run(spark, "grocery_daily_support_stream", output_dir, run_id) as run:
        receipts = (
            stream_table(run, data_dir, "grocery_baskets", batches)
            .filter(F.col("sold_at").isNotNull())
            .select(
                "basket_id", F.col("sold_at").cast("date").alias("sold_on"), "item_list"
            )
        )
        items = F.array_append(split_distinct("item_list"), "")
        baskets = deduplicate_stream(receipts, ["basket_id"]).withColumn("items", items)
        counts = item_counts(baskets, ["sold_on"])
        return upsert_by_day(
            run, "daily_support", counts, "sold_on", ["item"], with_support
        )
