"""Market basket analysis: item counts, frequent itemsets and association rules.

Each basket is a row with an `items` array of distinct names. Empty baskets count towards totals.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from decimal import Decimal
from fractions import Fraction
from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.numbers import fraction_sort_key
from tabloom.functions.randomness import DEFAULT_SEED, random_index
from tabloom.plans.blocks import aggregate_batches, to_batch
from tabloom.plans.materialize import checkpoint, broadcast_if_small, create_small_df
from tabloom.plans.ordering import number_rows, with_rank, with_running_totals
from tabloom.plans.shipping import ship_package

# Maximum number of candidate itemsets counted per pass, and therefore held on the driver.
MAX_CANDIDATES = 500_000
# Target number of baskets per salt bucket of a group, and of items per task.
BASKETS_PER_PART = 2**14
ITEMS_PER_TASK = 2**20
_PAIR_COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(["lhs_no", "rhs_no", "n_group", "n"], pa.int64())
)


def item_counts(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the baskets that contain each `item`, as `n_baskets`."""
    items = baskets.select(*by, F.explode("items").alias("item"))
    return items.groupBy(*by, "item").agg(F.count("*").alias("n_baskets"))


def basket_sizes(baskets: DataFrame) -> DataFrame:
    """Return `n_baskets` and `cumulative_share` per `basket_size`, plus overall statistics."""
    size = F.size("items").alias("basket_size")
    sizes = baskets.groupBy(size).agg(F.count("*").alias("n_baskets"))
    measures = {
        "baskets": "n_baskets",
        "entries": F.col("n_baskets") * F.col("basket_size"),
    }
    total_items = F.lit(item_counts(baskets).count()).cast("bigint")
    mean_size = F.col("total_entries") / F.col("total_baskets")
    return with_running_totals(sizes, ["basket_size"], measures).select(
        "basket_size",
        "n_baskets",
        (F.col("running_baskets") / F.col("total_baskets")).alias("cumulative_share"),
        "total_baskets",
        total_items.alias("total_items"),
        mean_size.alias("mean_size"),
        F.try_divide(mean_size, total_items).alias("density"),
    )


def frequent_itemsets(
    baskets: DataFrame,
    min_baskets: int,
    max_length: int,
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """Find all itemsets of up to `max_length` sorted `items` in at least `min_baskets` baskets.

    Uses Apriori with count distribution (Agrawal and Shafer, 1996), adding one item per pass.
    Each task counts the candidates in its own baskets and emits only the counts, so popular items
    cause no skew. Falls back to FP-growth if there are more than `max_candidates` candidates.
    """
    frequent = item_counts(baskets).filter(F.col("n_baskets") >= min_baskets)
    singletons = sorted(frequent.take(math.isqrt(2 * max_candidates) + 2))
    names = pa.array([row.item for row in singletons], pa.string())
    level = {(item_id,): row.n_baskets for item_id, row in enumerate(singletons)}
    supports = dict(level)
    for length in range(2, max(max_length, 2) + 1):
        candidates = list(islice(_generate_candidates(level), max_candidates + 1))
        if len(candidates) > max_candidates:
            return _run_fp_growth(baskets, min_baskets, max_length)
        if not candidates or length > max_length:
            break
        count = partial(
            _count_itemset_support, names=names, itemsets=np.array(candidates, np.int32)
        )
        counts = aggregate_batches(baskets.select("items"), count)
        level = {
            items: n
            for items, n in zip(candidates, counts.tolist())
            if n >= min_baskets
        }
        supports |= level
    rows = [
        ([singletons[item_id].item for item_id in items], n)
        for items, n in supports.items()
    ]
    return create_small_df(
        baskets.sparkSession, rows, "items array<string>, n_baskets bigint"
    )


def _generate_candidates(
    frequent: dict[tuple[int, ...], int],
) -> Iterator[tuple[int, ...]]:
    """Yield the itemsets that are one item longer and whose subsets are all frequent."""
    suffixes_by_prefix = defaultdict(list)
    for *prefix, suffix in sorted(frequent):
        suffixes_by_prefix[tuple(prefix)].append(suffix)
    for prefix, suffixes in suffixes_by_prefix.items():
        for pair in combinations(suffixes, 2):
            if all(
                subset in frequent
                for subset in combinations(prefix + pair, len(prefix) + 1)
            ):
                yield prefix + pair


def _count_itemset_support(
    batch: pa.RecordBatch, names: pa.Array, itemsets: np.ndarray
) -> np.ndarray:
    """Count the batch's baskets that contain each itemset by intersecting per-item bitmaps."""
    item_idx = (
        pc.index_in(batch["items"].flatten(), names).fill_null(len(names)).to_numpy()
    )
    incidence = np.zeros((len(names) + 1, math.ceil(len(batch) / 64) * 64), bool)
    incidence[item_idx, pc.list_parent_indices(batch["items"]).to_numpy()] = True
    bitmaps = np.packbits(incidence, axis=1).view(np.uint64)
    counts = [
        np.bitwise_count(np.bitwise_and.reduce(bitmaps[chunk.T])).sum(
            axis=1, dtype=np.int64
        )
        for chunk in np.array_split(itemsets, math.ceil(len(itemsets) / 1024))
    ]
    return np.concatenate(counts)


def _run_fp_growth(baskets: DataFrame, min_baskets: int, max_length: int) -> DataFrame:
    min_support = (min_baskets - 0.5) / baskets.count()
    patterns = (
        FPGrowth(itemsCol="items", minSupport=min_support).fit(baskets).freqItemsets
    )
    itemsets = patterns.filter(F.size("items") <= max_length)
    return checkpoint(
        itemsets.select(F.sort_array("items"), "freq").toDF("items", "n_baskets")
    )


def association_rules(
    baskets: DataFrame,
    min_support: float,
    min_confidence: float,
    min_length: int = 2,
    max_length: int = 10,
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """Mine rules from a sorted array `lhs` to one item `rhs`, with support, confidence and lift.

    Rule length includes both sides, so a length of 1 allows an empty `lhs`. `lift_rank` compares
    lifts as exact fractions.
    """
    total = baskets.count()
    min_baskets = max(1, math.ceil(Fraction(str(min_support)) * total))
    itemsets = frequent_itemsets(baskets, min_baskets, max_length, max_candidates)
    empty_set = create_small_df(
        baskets.sparkSession, [([], total)], "items array<string>, n bigint"
    )
    singletons = itemsets.filter(F.size("items") == 1).select(
        F.col("items")[0], "n_baskets"
    )
    n = F.col("n_baskets")
    n_lhs = F.col("n_lhs")
    n_rhs = F.col("n_rhs")
    rules = checkpoint(
        itemsets.filter(F.size("items") >= min_length)
        .withColumn("rhs", F.explode("items"))
        .withColumn("lhs", F.array_except("items", F.array("rhs")))
        .join(itemsets.union(empty_set).toDF("lhs", "n_lhs"), "lhs")
        .filter(_meets_min_ratio(n, n_lhs, min_confidence))
        .join(singletons.toDF("rhs", "n_rhs"), "rhs")
    )
    exact_lift = fraction_sort_key(
        n, n_lhs.cast("decimal(13,0)") * n_rhs.cast("decimal(13,0)")
    )
    return with_rank(rules, exact_lift, "lift_rank").select(
        "lhs", "rhs", n, *_rule_metrics(F.lit(total)), F.col("lift_rank").cast("int")
    )


def pair_rules_by_group(
    baskets: DataFrame, key: str, group: str, min_support: float, min_confidence: float
) -> DataFrame:
    """Mine item-to-item rules within each non-null group, such as a store.

    Baskets are first pruned to their group's frequent items, of which there are at most the mean
    basket size divided by `min_support`. Large groups are salted by basket key, the number of
    tasks scales with the input, and each task emits only counts per item pair.
    """
    ship_package(baskets.sparkSession)
    grouped = baskets.filter(F.col(group).isNotNull())
    aggs = F.count("*").alias("n_group"), F.sum(F.size("items")).alias("n_items")
    sizes = broadcast_if_small(grouped.groupBy(group).agg(*aggs))
    cores = baskets.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        cores, math.ceil((sizes.agg(F.sum("n_items")).first()[0] or 0) / ITEMS_PER_TASK)
    )
    is_frequent = _meets_min_ratio(F.col("n_baskets"), F.col("n_group"), min_support)
    frequent = item_counts(grouped, [group]).join(sizes, group).filter(is_frequent)
    frequent, _ = number_rows(checkpoint(frequent), [group, "item"], "item_no")

    n_salts = F.ceil(F.col("n_group") / BASKETS_PER_PART)
    salt = random_index(key, n_salts, DEFAULT_SEED, "part").alias("part")
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("part")
    salted_baskets, replicated_items = (
        df.repartition(n_tasks, group, "part").groupBy(group, "part")
        for df in (
            grouped.join(sizes, group).select(
                group, salt, F.col(key).alias("key"), "items"
            ),
            frequent.select(group, all_salts, "item", "item_no", "n_group"),
        )
    )
    counts = salted_baskets.cogroup(replicated_items).applyInArrow(
        lambda bucket, items: _count_pairs(bucket, items, min_support),
        ", ".join(f"{name} bigint" for name in _PAIR_COUNTS_SCHEMA.names),
    )

    def build_item_lookup(side: str, *extra_cols: str) -> DataFrame:
        lookup = frequent.select("item_no", "item", "n_baskets", *extra_cols)
        return lookup.toDF(f"{side}_no", side, f"n_{side}", *extra_cols)

    return (
        counts.repartition(n_tasks, "lhs_no", "rhs_no")
        .groupBy("lhs_no", "rhs_no", "n_group")
        .agg(F.sum("n").alias("n_baskets"))
        .filter(is_frequent)
        .selectExpr(
            "n_baskets", "stack(2, lhs_no, rhs_no, rhs_no, lhs_no) AS (lhs_no, rhs_no)"
        )
        .join(build_item_lookup("lhs", group, "n_group"), "lhs_no")
        .filter(_meets_min_ratio(F.col("n_baskets"), F.col("n_lhs"), min_confidence))
        .join(build_item_lookup("rhs"), "rhs_no")
        .select(group, "lhs", "rhs", "n_baskets", *_rule_metrics(F.col("n_group")))
    )


def _count_pairs(baskets: pa.Table, frequent: pa.Table, min_support: float) -> pa.Table:
    """Count co-occurrences of frequent items in one salt bucket of a group, as a matrix product.

    A pair is pruned if it could not reach `min_support` even by occurring in every basket of the
    group's other buckets.
    """
    if not len(baskets) or not len(frequent):
        return _PAIR_COUNTS_SCHEMA.empty_table()
    frequent = frequent.sort_by("item_no")
    items = baskets["items"].combine_chunks()
    item_ids = frequent["item_no"].to_numpy()
    n_group = frequent["n_group"][0].as_py()
    item_idx = (
        pc.index_in(items.flatten(), frequent["item"])
        .fill_null(len(item_ids))
        .to_numpy()
    )
    basket_idx = (
        baskets["key"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
    )
    incidence = np.zeros((len(item_ids) + 1, len(baskets)), np.float32)
    incidence[item_idx, basket_idx[pc.list_parent_indices(items).to_numpy()]] = 1
    min_count = max(math.floor(min_support * n_group) - (n_group - len(baskets)), 1)
    incidence, batches = incidence[:-1], []
    for offset in range(0, len(item_ids), 1024):
        pair_counts = np.triu(
            incidence[offset : offset + 1024] @ incidence.T, offset + 1
        )
        left, right = np.nonzero(pair_counts >= min_count)
        pairs = item_ids[offset + left], item_ids[right], np.full(len(left), n_group)
        batches.append(
            to_batch([*pairs, pair_counts[left, right]], _PAIR_COUNTS_SCHEMA)
        )
    return pa.Table.from_batches(batches)


def pair_lifts(baskets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the `lift` over all baskets for each given (`lhs`, `rhs`) pair that co-occurs.

    Each pair is joined on its less frequent item, so only that item's baskets are checked.
    """
    counts = item_counts(baskets)
    candidate_pairs = (
        pairs.select("lhs", "rhs")
        .distinct()
        .join(counts.toDF("lhs", "n_lhs"), "lhs")
        .join(counts.toDF("rhs", "n_rhs"), "rhs")
        .withColumn("rarer", F.expr("if(n_lhs < n_rhs, lhs, rhs)"))
        .withColumn("commoner", F.expr("if(n_lhs < n_rhs, rhs, lhs)"))
    )
    *_, lift = _rule_metrics(F.lit(baskets.count()))
    return (
        baskets.select("items", F.explode("items").alias("rarer"))
        .join(broadcast_if_small(candidate_pairs), "rarer")
        .filter(F.array_contains("items", F.col("commoner")))
        .groupBy("lhs", "rhs", "n_lhs", "n_rhs")
        .agg(F.count("*").alias("n_baskets"))
        .select("lhs", "rhs", lift)
    )


def _meets_min_ratio(part: Column, total: Column, share: float) -> Column:
    """Check that `part / total >= share`, using decimal arithmetic to avoid rounding error."""
    return part >= total * F.lit(Decimal(str(share)))


def _rule_metrics(total: Column) -> list[Column]:
    confidence = F.col("n_baskets") / F.col("n_lhs")
    return [
        (F.col("n_baskets") / total).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_rhs") / total)).alias("lift"),
    ]
