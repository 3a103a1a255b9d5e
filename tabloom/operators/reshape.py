"""Pivot and unpivot DataFrames, and fill in missing combinations of values."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import as_column, null_safe_join_key
from tabloom.plans.concurrency import run_concurrently
from tabloom.plans.materialize import checkpoint
from tabloom.plans.ordering import number_rows


def to_long(
    df: DataFrame,
    values: Mapping[str, Column],
    id_cols: Sequence[str] = (),
    names_to: str = "variable",
    values_to: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and named expression, keeping nulls."""
    structs = [
        F.struct(F.lit(name).alias(names_to), values[name].alias(values_to))
        for name in values
    ]
    return df.select(*id_cols, F.inline(F.array(*structs)))


def to_wide(
    df: DataFrame,
    keys: Sequence[str],
    names_from: str,
    values_from: str,
    levels: Sequence,
    prefix: str = "",
    fill: float | None = None,
) -> DataFrame:
    """Pivot to one column of summed values per given level, using `fill` for missing cells."""
    aggs = [
        F.coalesce(
            F.sum(
                F.when(as_column(names_from).eqNullSafe(level), as_column(values_from))
            ),
            F.lit(fill),
        ).alias(f"{prefix}{level}")
        for level in levels
    ]
    return df.groupBy(*keys).agg(*aggs)


def count_all_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows as `n` for every combination of column values, including nulls; 0 if unobserved.

    The Cartesian product is generated from a range of cell IDs, each decoded into one level per
    column, so it is built in parallel with equi-joins regardless of cardinality.
    """
    spark = df.sparkSession
    counts = checkpoint(df.groupBy(*columns).agg(F.count("*").alias("n")))
    dimensions = run_concurrently(
        spark,
        [
            partial(number_rows, counts.select(name).distinct(), [name])
            for name in columns
        ],
    )
    cells = spark.range(math.prod(size for _, size in dimensions)).toDF("_cell")
    stride = 1
    for levels, size in dimensions:
        level_no = F.call_function("div", F.col("_cell"), F.lit(stride)) % size + 1
        cells = cells.withColumn("row_no", level_no).join(levels, "row_no")
        stride *= size
    observed = counts.select(null_safe_join_key(columns).alias("_key"), "n")
    return (
        cells.withColumn("_key", null_safe_join_key(columns))
        .join(observed, "_key", "left")
        .select(*columns, F.coalesce("n", F.lit(0)).alias("n"))
    )
