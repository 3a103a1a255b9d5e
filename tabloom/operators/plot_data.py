"""Aggregate DataFrames of any size into the summary data needed for plotting."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnOrName
from tabloom.functions.numbers import finite
from tabloom.operators.quantiles import QUARTILES, quantile, value_distribution
from tabloom.operators.summaries import describe
from tabloom.plans.materialize import join_group_stats, checkpoint

# Bin width as a fraction of the bandwidth. Binning changes a density by less than 0.4%.
DENSITY_RESOLUTION = 1 / 256
# Beyond this many bandwidths the Gaussian kernel underflows to 0 in double precision.
KERNEL_CUTOFF = 39


def histogram(
    df: DataFrame, value: ColumnOrName, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return counts and shares per group in `bins` equal-width bins spanning all finite values."""
    values = df.select(*by, finite(value).alias("value")).dropna(subset="value")
    low, high = (
        bound or 0.0 for bound in values.agg(F.min("value"), F.max("value")).first()
    )
    width = (high - low) / bins
    bin_no = (
        F.least(F.floor((F.col("value") - low) / width) + 1, F.lit(bins))
        if width
        else F.lit(1)
    )
    bin_start = low + (F.col("bin") - 1) * width
    n = F.coalesce(F.try_element_at("counts", "bin"), F.lit(0))
    return (
        values.groupBy(*by, bin_no.cast("int").alias("bin"))
        .count()
        .groupBy(*by)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "counts"
            ),
            F.sum("count").alias("size"),
        )
        .filter(F.col("size") > 0)
        .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .select(
            *by,
            "bin",
            bin_start.alias("bin_start"),
            (bin_start + width).alias("bin_end"),
            n.alias("n"),
            (n / F.col("size")).alias("share"),
        )
    )


def boxplot(df: DataFrame, value: ColumnOrName, by: Sequence[str] = ()) -> DataFrame:
    """Return quartiles, Tukey whiskers (within 1.5 IQR) and outlier counts per group."""
    distribution = value_distribution(df.filter(finite(value).isNotNull()), value, by)
    quartiles = distribution.groupBy(*by).agg(
        *[quantile(p).alias(q) for q, p in QUARTILES.items()]
    )
    margin = 1.5 * (F.col("q3") - F.col("q1"))
    is_low = F.col("value") < F.col("q1") - margin
    is_high = F.col("value") > F.col("q3") + margin
    inlier = F.when(~is_low & ~is_high, F.col("value"))
    return (
        join_group_stats(distribution, quartiles, by)
        .groupBy(*by)
        .agg(
            F.sum("count").alias("n"),
            F.min(inlier).alias("whisker_low"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.max(inlier).alias("whisker_high"),
            F.sum(F.when(is_low, F.col("count")).otherwise(0)).alias("n_low"),
            F.sum(F.when(is_high, F.col("count")).otherwise(0)).alias("n_high"),
        )
    )


def density(
    df: DataFrame, value: str, by: Sequence[str] = (), points: int = 512
) -> DataFrame:
    """Estimate each group's Gaussian kernel density on a shared grid, using Silverman's bandwidth.

    Groups with fewer than two distinct values are omitted. Values are finely binned first, and
    each bin is evaluated only at the grid points within the kernel cutoff.
    """
    values = df.select(*by, finite(value).alias("value")).dropna(subset="value")
    stats = checkpoint(describe(values, "value", by))
    low, high = (
        bound or 0.0 for bound in stats.agg(F.min("minimum"), F.max("maximum")).first()
    )
    step = (high - low) / (points - 1) or 1.0
    spread = F.least("sd", F.nullif(F.col("q3") - F.col("q1"), F.lit(0.0)) / 1.34)
    bandwidths = stats.filter(F.col("minimum") < F.col("maximum")).select(
        *by, "n", (0.9 * spread * F.col("n") ** -0.2).alias("bandwidth")
    )
    bandwidth = F.col("bandwidth")
    bin_no = F.rint((F.col("value") - low) / (bandwidth * DENSITY_RESOLUTION))
    binned = (
        join_group_stats(values, bandwidths, by, "inner")
        .groupBy(*by, "bandwidth", bin_no)
        .agg(F.avg("value").alias("centre"), (F.count("*") / F.max("n")).alias("mass"))
    )
    grid_pos = (F.col("centre") - low) / step + 1
    radius = KERNEL_CUTOFF * bandwidth / step
    points_in_range = F.sequence(
        F.floor(F.greatest(grid_pos - radius, F.lit(1.0))).cast("int"),
        F.ceil(F.least(grid_pos + radius, F.lit(float(points)))).cast("int"),
    )
    point = F.when(
        F.col("point_no") < points, low + (F.col("point_no") - 1) * step
    ).otherwise(high)
    kernel = F.exp(-0.5 * ((point - F.col("centre")) / bandwidth) ** 2) / math.sqrt(
        2 * math.pi
    )
    contributions = binned.withColumn("point_no", F.explode(points_in_range)).select(
        *by, "bandwidth", "point_no", (F.col("mass") * kernel / bandwidth).alias("part")
    )
    full_grid = F.explode(F.sequence(F.lit(1), F.lit(points)))
    return (
        contributions.union(bandwidths.select(*by, "bandwidth", full_grid, F.lit(0.0)))
        .groupBy(*by, "point_no", "bandwidth")
        .agg(F.sum("part").alias("density"))
        .select(*by, "point_no", point.alias(value), "bandwidth", "density")
    )


def scatter_matrix_counts(df: DataFrame, cell_widths: Mapping[str, float]) -> DataFrame:
    """Count the rows per non-empty cell for each column pair of a binned scatter-plot matrix."""
    starts = {
        name: _floor_as_double(finite(name) / width) * width
        for name, width in cell_widths.items()
    }
    cells = [
        F.struct(
            F.lit(x).alias("variable_x"),
            F.lit(y).alias("variable_y"),
            F.col(x).alias("x_start"),
            F.col(y).alias("y_start"),
        )
        for x, y in combinations(cell_widths, 2)
    ]
    return (
        df.select(*[start.alias(name) for name, start in starts.items()])
        .select(F.inline(F.array(*cells)))
        .dropna()
        .groupBy("variable_x", "variable_y", "x_start", "y_start")
        .agg(F.count("*").alias("n"))
    )


def _floor_as_double(value: Column) -> Column:
    """Round down to a double, since Spark's `floor` saturates at the maximum bigint."""
    return F.when(F.abs(value) < 2.0**53, F.floor(value)).otherwise(value)
