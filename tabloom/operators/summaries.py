"""Summary statistics, column profiling and correlations."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from tabloom.functions.columns import ColumnOrName, as_column
from tabloom.functions.numbers import finite, pearson
from tabloom.operators.quantiles import QUARTILES, quantile, value_distribution
from tabloom.operators.reshape import to_long
from tabloom.plans.materialize import create_small_df


def describe(
    df: DataFrame,
    value_col: ColumnOrName,
    by: Sequence[str] = (),
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute counts, min, max, mean, sample variance and exact quantiles of finite values per group."""
    n = F.coalesce(F.max("total_n"), F.lit(0))
    mean = F.try_divide("total_sum", "total_n")
    sum_of_squares = F.sum(F.col("count") * (F.col("value") - mean) ** 2)
    # Force zero variance for constant values, whose mean may have floating-point rounding error.
    variance = F.when(
        n > 1, F.when(F.count("value") > 1, sum_of_squares / (n - 1)).otherwise(0.0)
    )
    return (
        value_distribution(df, value_col, by)
        .groupBy(*by)
        .agg(
            n.alias("n"),
            (F.coalesce(F.sum("count"), F.lit(0)) - n).alias("n_missing"),
            F.min("value").alias("minimum"),
            *[
                quantile(probability).alias(name)
                for name, probability in probabilities.items()
            ],
            F.max("value").alias("maximum"),
            F.max(mean).alias("mean"),
            variance.alias("variance"),
            F.sqrt(variance).alias("sd"),
        )
    )


def describe_columns(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Run `describe` on each column, returning one row per `variable` even if `df` is empty."""
    long_df = to_long(df, {name: finite(name) for name in columns})
    variables_df = create_small_df(df.sparkSession, zip(columns), "variable string")
    stats_df = describe(long_df, "value", ["variable"], probabilities)
    return variables_df.join(stats_df, "variable", "left").fillna(0, ["n", "n_missing"])


def profile_structure(df: DataFrame) -> DataFrame:
    """Profile each column: its kind, missing and distinct counts, and the mode for text columns."""
    column_metadata = [
        (
            field.name,
            column_no,
            "text" if isinstance(field.dataType, StringType) else "number",
        )
        for column_no, field in enumerate(df.schema, start=1)
    ]
    is_not_null = F.col("value").isNotNull()
    stats_df = (
        to_long(
            df,
            {field.name: _cast_to_string(field) for field in df.schema},
            names_to="column_name",
        )
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(~is_not_null, F.col("count"))).alias("n_missing"),
            F.count("value").alias("n_distinct"),
            F.min(
                F.when(is_not_null, F.struct(-F.col("count"), "value", "count"))
            ).alias("top"),
        )
    )
    top = F.when(F.col("kind") == "text", F.col("top"))
    return (
        create_small_df(
            df.sparkSession,
            column_metadata,
            "column_name string, column_no int, kind string",
        )
        .join(stats_df, "column_name", "left")
        .fillna(0, ["n_rows", "n_missing", "n_distinct"])
        .withColumns({"top_value": top["value"], "top_count": top["count"]})
        .drop("top")
    )


def _cast_to_string(field: StructField) -> Column:
    value = as_column(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        # Adding zero normalizes -0.0 to 0.0; otherwise the two would cast to different strings.
        value = F.when(~F.isnan(value), value + 0.0)
    return value.cast("string")


def correlations_with(
    df: DataFrame, target: str, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Correlate each `variable` with the target per group, over their `n` finite pairs."""
    finite_cols = {name: finite(name) for name in columns}
    pairs_df = to_long(
        df.filter(finite(target).isNotNull()), finite_cols, [*by, target]
    )
    return pairs_df.groupBy(*by, "variable").agg(
        F.count("value").alias("n"), pearson("value", target).alias("correlation")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered pair over the `n` rows where both are finite.

    Correlations on the diagonal are null. All pairs are computed in a single pass.
    """
    agg_exprs, cells = [], []
    for pair_idx, (x, y) in enumerate(combinations_with_replacement(columns, 2)):
        n = F.count_if(finite(x).isNotNull() & finite(y).isNotNull())
        correlation = F.lit(None).cast("double") if x == y else pearson(x, y)
        agg_exprs += [
            n.alias(f"n_{pair_idx}"),
            correlation.alias(f"correlation_{pair_idx}"),
        ]
        cells += [
            F.struct(
                F.lit(first).alias("variable_x"),
                F.lit(second).alias("variable_y"),
                F.col(f"n_{pair_idx}").alias("n"),
                F.col(f"correlation_{pair_idx}").alias("correlation"),
            )
            for first, second in dict.fromkeys([(x, y), (y, x)])
        ]
    return df.agg(*agg_exprs).select(F.inline(F.array(*cells)))
