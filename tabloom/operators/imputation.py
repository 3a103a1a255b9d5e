"""Impute missing values in numeric columns from the observed values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.numbers import finite, indicator
from tabloom.operators.quantiles import exact_quantiles
from tabloom.plans.materialize import join_group_stats


def flag_missing(df: DataFrame, column: str) -> DataFrame:
    """Add the missing value indicator `<column>_mvi`: 1 where the value is null or non-finite."""
    return df.withColumn(f"{column}_mvi", indicator(finite(column).isNull()))


def fill_with_mean(
    df: DataFrame, column: str, by: Sequence[str] = (), into: str | None = None
) -> DataFrame:
    """Impute null and non-finite values with the group mean, in place or in the column `into`."""
    means = df.groupBy(*by).agg(F.avg(finite(column)).alias("_filler"))
    return _fill_missing(df, column, means, by, into or column)


def fill_with_median(
    df: DataFrame, column: str, by: Sequence[str] = (), into: str | None = None
) -> DataFrame:
    """Like `fill_with_mean`, but use the exact median. Groups with no finite values stay null."""
    return _fill_missing(
        df,
        column,
        exact_quantiles(df, column, {"_filler": 0.5}, by),
        by,
        into or column,
    )


def _fill_missing(
    df: DataFrame, column: str, fill_values: DataFrame, by: Sequence[str], into: str
) -> DataFrame:
    joined = (
        join_group_stats(df, fill_values, by)
        if by
        else df.withColumn("_filler", F.lit(fill_values.first()[0]))
    )
    return joined.withColumn(into, F.coalesce(finite(column), "_filler")).drop(
        "_filler"
    )
