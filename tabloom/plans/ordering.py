"""Row numbers, running totals and order statistics without a single-partition sort.

A window over a whole table, or over a heavily skewed group, runs in a single task. Here the rows
are range-partitioned instead; each partition is processed independently and offset by the totals
of the preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import (
    ColumnOrName,
    as_column,
    collection_literal,
    null_safe_join_key,
)
from tabloom.plans.materialize import join_group_stats, checkpoint

# Each pass of `values_at_ranks` splits the search range into at most 2^12 + 1 buckets.
BUCKET_BITS = 12


def number_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    name: str = "row_no",
    store: Callable[[DataFrame], DataFrame] = checkpoint,
) -> tuple[DataFrame, int]:
    """Return `df` with 1-based row numbers, and its row count. `order` must have no ties."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Range boundaries are sampled, so materialize with `store` to fix them before counting.
    id_cols = {"_slice": F.spark_partition_id(), name: F.monotonically_increasing_id()}
    partitioned_df = store(sorted_df.withColumns(id_cols))
    stats = sorted(
        partitioned_df.groupBy("_slice").agg(F.min(name), F.count("*")).collect()
    )
    offsets = [0] * (stats[-1][0] + 1 if stats else 1)
    row_count = 0
    for partition_id, min_id, size in stats:
        offsets[partition_id] = row_count + 1 - min_id
        row_count += size
    offset = collection_literal(offsets, "array<bigint>")[F.col("_slice")]
    return (
        partitioned_df.withColumn(name, F.col(name) + offset).drop("_slice"),
        row_count,
    )


def with_running_totals(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    amounts: Mapping[str, ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `running_<name>` (inclusive cumulative sum) and `total_<name>` within each group."""
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order).withColumns(
            {"_group": null_safe_join_key(by), "_slice": F.spark_partition_id()}
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_window = Window.partitionBy("_group", "_slice").orderBy(*order)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            "_group",
            "_slice",
            *[
                F.sum(name).over(preceding_window).alias(f"running_{name}")
                for name in amounts
            ],
            *[
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in amounts
            ],
        )
    )
    running_cols = {
        f"running_{name}": F.coalesce(f"running_{name}", F.lit(0))
        + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned_df.join(offsets_df, ["_group", "_slice"])
        .withColumns(running_cols)
        .drop("_group", "_slice")
    )


def with_rank(
    df: DataFrame, value: Column, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the descending rank of `value` per group, as in SQL `RANK`; null for a null value."""
    keyed_df = df.withColumn("_value", value)
    counts_df = (
        keyed_df.filter(F.col("_value").isNotNull()).groupBy(*by, "_value").count()
    )
    ranks_df = with_running_totals(
        counts_df, [F.desc("_value")], {"rows": "count"}, by
    ).select(*by, "_value", (F.col("running_rows") - F.col("count") + 1).alias(name))
    return join_group_stats(keyed_df, ranks_df, [*by, "_value"]).drop("_value")


@dataclass(frozen=True)
class _Search:
    """Search state: the target is the `rank`-th smallest value in the range [`low`, `high`]."""

    rank: int
    low: int = -(2**63)
    high: int = 2**63 - 1

    def narrowed(self, buckets: Sequence[Row]) -> "_Search":
        rank = self.rank
        for bucket in buckets:
            if rank <= bucket.n:
                low = bucket.high if rank == bucket.n else bucket.low
                return _Search(rank, low, bucket.low if rank == 1 else bucket.high)
            rank -= bucket.n
        raise ValueError("a cut point lies beyond the last row")


def values_at_ranks(
    df: DataFrame, value: ColumnOrName, ranks_fn: Callable[[int], Sequence[int]]
) -> list[int | None]:
    """Return the values of a non-null integer column at the given ranks; None for rank 0.

    `ranks_fn` maps the row count to the target ranks. Each pass builds a histogram of a few
    thousand buckets and narrows the search to the bucket containing the rank, so the data is never
    sorted and only one column is read. Millions of rows take two passes, and a trillion take four.
    """
    values_df = df.select(as_column(value).cast("bigint").alias("value"))
    initial_buckets = _count_buckets(values_df, [_Search(0)])[_Search(0)]
    ranks = ranks_fn(sum(bucket.n for bucket in initial_buckets))
    searches = {
        rank: _Search(rank).narrowed(initial_buckets) for rank in ranks if rank > 0
    }
    while pending := {rank: s for rank, s in searches.items() if s.low < s.high}:
        buckets = _count_buckets(values_df, list(pending.values()))
        searches |= {
            rank: search.narrowed(buckets[search]) for rank, search in pending.items()
        }
    return [searches[rank].low if rank > 0 else None for rank in ranks]


def _count_buckets(
    values_df: DataFrame, searches: Sequence[_Search]
) -> dict[_Search, list[Row]]:
    value = F.col("value")
    bucket_cols = [
        F.when(
            value.between(search.low, search.high),
            F.shiftright(
                value, max((search.high - search.low).bit_length() - BUCKET_BITS, 0)
            ),
        )
        for search in searches
    ]
    bucket_stats = sorted(
        values_df.select(
            value, F.posexplode(F.array(*bucket_cols)).alias("search_no", "bucket")
        )
        .filter(F.col("bucket").isNotNull())
        .groupBy("search_no", "bucket")
        .agg(
            F.count("*").alias("n"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .collect()
    )
    return {
        search: [row for row in bucket_stats if row.search_no == search_no]
        for search_no, search in enumerate(searches)
    }
