"""Frequency tables, cross-tabulations and the chi-square test of independence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import as_column
from tabloom.functions.distributions import chi_square_p_value
from tabloom.operators.reshape import to_long
from tabloom.plans.materialize import join_group_stats, checkpoint, create_small_df
from tabloom.plans.ordering import with_rank


def with_group_total(
    counts: DataFrame, value_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each group's sum of `value_col`, avoiding a window that puts each group in one task."""
    if not by:
        total = counts.agg(F.sum(value_col)).scalar()
        return counts.withColumn(output_col, total)
    return join_group_stats(
        counts, counts.groupBy(*by).agg(F.sum(value_col).alias(output_col)), by
    )


def count_with_proportions(
    df: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the row count `n` per value combination and its `share` of the `within` group."""
    counts = df.groupBy(*within, *columns).agg(F.count("*").alias("n"))
    with_totals = with_group_total(counts, "n", "share", within)
    return with_totals.withColumn("share", F.col("n") / F.col("share"))


def frequency_tables(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, percentages and frequency rank for each `variable` and `level`.

    `percent_all` is relative to all rows and `percent_valid` to non-null rows.
    """
    levels = {name: as_column(name).cast("string") for name in columns}
    counts = checkpoint(
        to_long(df, levels, values_to="level")
        .groupBy("variable", "level")
        .agg(F.count("*").alias("n"))
        .withColumn("n_valid", F.when(F.col("level").isNotNull(), F.col("n")))
    )
    ranked = with_rank(counts, F.col("n_valid"), "level_rank", ["variable"])
    totals = counts.groupBy("variable").agg(
        F.sum("n").alias("all"), F.sum("n_valid").alias("valid")
    )
    return join_group_stats(ranked, totals, ["variable"]).select(
        "variable",
        "level",
        "n",
        (100 * F.col("n") / F.col("all")).alias("percent_all"),
        (100 * F.col("n_valid") / F.col("valid")).alias("percent_valid"),
        F.col("level_rank").cast("int"),
    )


def crosstab(
    df: DataFrame, row: str, column: str, column_levels: Sequence
) -> DataFrame:
    """Cross-tabulate `row` against the given levels of `column`, including empty cells.

    Null marks a marginal total in the output, so input rows with a null `row` or a level outside
    `column_levels` are dropped. Each cell has its row, column and total proportions; non-marginal
    cells also have the `expected` count under independence and their `chi_square` contribution.
    """
    column_to_level = {f"n_{i}": level for i, level in enumerate(column_levels)}
    wide_counts = checkpoint(
        df.filter(as_column(row).isNotNull() & as_column(column).isin(*column_levels))
        .groupBy(row)
        .agg(
            *[
                F.count_if(as_column(column) == level).alias(name)
                for name, level in column_to_level.items()
            ],
            F.count("*").alias("row_total"),
        )
    )
    column_to_level["row_total"] = None
    totals_df = wide_counts.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in column_to_level]
    )
    totals = totals_df.first()
    unpivoted = [
        F.struct(
            F.lit(level).alias(column),
            F.col(name).alias("n"),
            F.lit(float(totals[name])).alias("column_total"),
        )
        for name, level in column_to_level.items()
    ]
    n = F.col("n")
    grand_total = F.lit(totals.row_total)
    expected = F.when(
        as_column(row).isNotNull() & as_column(column).isNotNull(),
        F.try_divide(F.col("row_total") * F.col("column_total"), grand_total),
    )
    return (
        wide_counts.unionByName(totals_df, allowMissingColumns=True)
        .select(row, "row_total", F.inline(F.array(*unpivoted)))
        .select(
            row,
            column,
            n,
            F.try_divide(n, "row_total").alias("row_share"),
            F.try_divide(n, "column_total").alias("column_share"),
            F.try_divide(n, grand_total).alias("total_share"),
            expected.alias("expected"),
            F.try_divide((n - expected) ** 2, expected).alias("chi_square"),
        )
    )


def chi_square_test(df: DataFrame, row: str, column: str) -> DataFrame:
    """Run Pearson's test of independence on the observed non-null values, returning one row.

    Yates's continuity correction is applied to 2x2 tables. Empty cells are never materialised:
    their combined contribution is the total count minus the expected counts of the non-empty cells.
    """
    counts = checkpoint(df.select(row, column).dropna().groupBy(row, column).count())
    cells = counts
    for name, by in {"row_total": [row], "column_total": [column], "total": []}.items():
        cells = with_group_total(cells, "count", name, by)
    margin_product = F.col("row_total").cast("decimal(18,0)") * F.col(
        "column_total"
    ).cast("decimal(18,0)")
    expected = margin_product.cast("double") / F.col("total")
    abs_residual = F.abs(F.col("count") - expected)
    summary = cells.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n"),
        F.count_distinct(row).alias("rows"),
        F.count_distinct(column).alias("columns"),
        F.sum(abs_residual**2 / expected).alias("occupied"),
        F.sum(margin_product).alias("occupied_margins"),
        F.max(abs_residual).alias("gap"),
    ).first()
    result = (summary.n, None, 0, None)
    if min(summary.rows, summary.columns) >= 2:
        dof = (summary.rows - 1) * (summary.columns - 1)
        statistic = (
            summary.occupied
            + (summary.n**2 - int(summary.occupied_margins)) / summary.n
        )
        if dof == 1:
            # All four cells of a 2x2 table have the same absolute residual.
            statistic *= (1 - 0.5 / max(summary.gap, 0.5)) ** 2
        result = (summary.n, statistic, dof, chi_square_p_value(statistic, dof))
    schema = "n bigint, statistic double, degrees int, p_value double"
    return create_small_df(df.sparkSession, [result], schema)
