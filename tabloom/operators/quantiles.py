"""Exact and approximate quantiles."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnOrName, collection_literal
from tabloom.functions.numbers import finite
from tabloom.plans.ordering import with_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_distribution(
    df: DataFrame, value: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Build a cumulative frequency table per group, as input to `quantile` and other summaries.

    Each row has a distinct `value`, its `count`, and `running_n`, the cumulative count of finite
    values. `total_n` and `total_sum` are group totals. Non-finite values share one null row.

    Spark's exact `percentile` collects all of a group's values in one task. This instead
    aggregates duplicates before the shuffle and sorts the distinct values in range partitions.
    """
    counts = df.groupBy(*by, finite(value).alias("value")).count()
    n_valid = F.when(F.col("value").isNotNull(), F.col("count")).otherwise(0)
    return with_running_totals(
        counts, ["value"], {"n": n_valid, "sum": n_valid * F.col("value")}, by
    )


def quantile(probability: float) -> Column:
    """Aggregate a `value_distribution` to the interpolated value at position (n - 1) * p."""
    # Scale positions by the denominator so they stay integers and avoid rounding error.
    numer, denom = (
        Fraction(str(probability)).limit_denominator(10**6).as_integer_ratio()
    )
    position = (F.col("total_n") - 1) * numer
    first_position = (F.col("running_n") - F.col("count")) * denom
    lower = F.max(F.when(first_position <= position, F.col("value")))
    upper = F.max(F.when(first_position < position + denom, F.col("value")))
    return lower + (F.max("total_n") - 1) * numer % denom / denom * (upper - lower)


def exact_quantiles(
    df: DataFrame,
    value: ColumnOrName,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and one column per named probability, using finite values only."""
    columns = [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
    return value_distribution(df, value, by).groupBy(*by).agg(*columns)


def approximate_quantiles(
    df: DataFrame,
    value: ColumnOrName,
    percents: Sequence[int],
    rank_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return an `estimate` per group and `level_percent`, accurate to `rank_error` * n ranks.

    Runs in one pass using mergeable sketches configured for half the allowed error.
    """
    probabilities = [percent / 100 for percent in percents]
    estimates = F.percentile_approx(finite(value), probabilities, round(2 / rank_error))
    return (
        df.groupBy(*by)
        .agg(F.count(finite(value)).alias("n"), estimates.alias("estimates"))
        .select(*by, "n", F.posexplode("estimates").alias("position", "estimate"))
        .withColumn(
            "level_percent",
            collection_literal(list(percents), "array<int>")[F.col("position")],
        )
        .select(*by, "level_percent", "n", "estimate")
    )
