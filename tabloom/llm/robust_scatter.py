"""Minimum covariance determinant (MCD) estimates per group, computed with DataFrame operations.

A concentration step, or C-step (Rousseeuw and Van Driessen, 1999), replaces an estimate with the
mean and covariance of the rows closest to it, which lowers the determinant. Two deterministic
initial estimates are refined in parallel (Olive, 2004): the sample covariance and the
coordinate-wise median. A floor on each variance regularizes the estimate when most rows share a
value in some dimension, as in Boudt et al. (2020).

Each C-step is one aggregation. Moments are summed per narrow distance bin, and the closest bins are
selected until they contain enough rows. Rows in the last bin get a fractional weight, like ties.
No group has to be sorted or collected, and the estimates stay in Spark.
"""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.distributions import chi_square_p_value
from tabloom.plans.materialize import CheckpointChain, join_skewed

# Bins per unit of log(1 + squared distance); distances within a bin differ by about 1%.
DISTANCE_BINS_PER_UNIT = 64
# Values are rounded to multiples of this step so that their sums don't depend on partitioning.
QUANTIZATION_STEP = 2.0**-12
# Fraction of normally distributed rows excluded from the final, reweighted estimate.
REWEIGHTING_TAIL = 0.025


def chi_square_critical_value(tail_probability: float, dof: int) -> float:
    """Return the squared Mahalanobis distance exceeded with `tail_probability` under normality."""
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if chi_square_p_value(mid, dof) > tail_probability
            else (low, mid)
        )
    return high


def fit_robust_scatter(
    rows: DataFrame,
    std_floors: Sequence[float],
    support_fraction: float = 0.75,
    tolerance: float = 0.01,
    max_steps: int = 20,
    reweight: bool = True,
) -> DataFrame:
    """Estimate `n`, `centre`, `precision` and `log_det` for each `group`.

    `rows` should be a materialized DataFrame with `group` and `vector` columns. The raw estimate
    uses `support_fraction` of a group's rows, so the rest may be arbitrary outliers. `std_floors`
    gives the minimum standard deviation of each dimension. Iteration stops when no log determinant
    decreases by more than `tolerance`.

    With `reweight`, the result is refitted on all inliers of the raw estimate. Either way, the
    covariance is scaled to be consistent for normal data, and `precision` is its flattened inverse.
    """
    if not 0.5 <= support_fraction < 1 or min(std_floors) <= 0:
        raise ValueError(
            "the support must be from 0.5 to below 1, and the floors positive"
        )
    quantized = [
        F.rint(F.col("vector")[i] / QUANTIZATION_STEP) * QUANTIZATION_STEP
        for i in range(len(std_floors))
    ]
    rows = rows.select("group", F.array(*quantized).alias("vector"))
    fitter = _RobustScatterFitter(rows, std_floors)
    checkpoints = CheckpointChain()
    estimates_df = checkpoints.advance(fitter.starts)
    for _ in range(max_steps):
        estimates_df = checkpoints.advance(
            fitter.concentrated, estimates_df, support_fraction
        )
        if estimates_df.filter(F.col("fall") > tolerance).isEmpty():
            break
    best_estimate = F.min(
        F.struct("log_det", "start", "n", "centre", "precision")
    ).alias("best")
    raw_df = estimates_df.groupBy("group").agg(best_estimate).select("group", "best.*")
    final_df = checkpoints.advance(
        lambda: fitter.reweighted(raw_df) if reweight else raw_df
    )
    return final_df.select("group", "n", "centre", "precision", "log_det")


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Compute the squared Mahalanobis distance of `vector`, given `centre` and `precision`."""
    deviations = [f"(vector[{i}] - centre[{i}])" for i in range(n_dims)]
    terms = [
        f"{1 + (i < j)} * precision[{i * n_dims + j}] * {deviations[i]} * {deviations[j]}"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    ]
    return F.expr(f"greatest({' + '.join(terms)}, 0)")


def invert_matrix(matrix: Column, n_dims: int) -> Column:
    """Invert a flattened positive definite matrix by Gauss-Jordan elimination.

    Returns a struct of the inverse (`precision`) and the input's log determinant (`log_det`).
    """

    def eliminate(state: Column, k: Column) -> Column:
        entries = state.precision
        pivot = entries[k * n_dims + k]

        def update_entry(entry: Column, index: Column) -> Column:
            i = (index / n_dims).cast("int")
            j = index % n_dims
            return (
                F.when((i == k) & (j == k), 1 / pivot)
                .when(i == k, entry / pivot)
                .when(j == k, -entry / pivot)
                .otherwise(
                    entry - entries[i * n_dims + k] * entries[k * n_dims + j] / pivot
                )
            )

        log_det = state.log_det + F.log(pivot)
        return F.struct(
            F.transform(entries, update_entry).alias("precision"),
            log_det.alias("log_det"),
        )

    initial_state = F.struct(matrix.alias("precision"), F.lit(0.0).alias("log_det"))
    nullable_state = initial_state.cast(
        "struct<precision: array<double>, log_det: double>"
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(n_dims - 1)), nullable_state, eliminate
    )


class _RobustScatterFitter:
    """Implements the steps of an MCD fit. Estimates have one row per `group` and `start`."""

    def __init__(self, rows: DataFrame, std_floors: Sequence[float]):
        self._rows = rows
        self._floors = list(map(float, std_floors))
        self._size = len(std_floors)
        dim_pairs = combinations_with_replacement(range(self._size), 2)
        self._moments = {
            "weight": "1D",
            **{f"sum_{i}": f"vector[{i}]" for i in range(self._size)},
            **{f"product_{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in dim_pairs},
        }

    def starts(self) -> DataFrame:
        """Build the two initial estimates for each group.

        Start 0 is the sample mean and covariance. Start 1 is the coordinate-wise median with a
        diagonal covariance built from the standard deviation floors.
        """
        moments_df = self._rows.groupBy("group").agg(
            F.count("*").alias("n"), *self._sums()
        )
        mean_start_df = self._estimate(moments_df, 1.0).withColumn("start", F.lit(0))
        diagonal_precision = self._matrix(
            lambda i, j: f"{(i == j) / self._floors[i] ** 2}D"
        )
        median_start_df = self._medians().withColumns(
            {"precision": diagonal_precision, "start": F.lit(1)}
        )
        starts_df = mean_start_df.drop("log_det").unionByName(median_start_df)
        return starts_df.withColumn("log_det", F.lit(float("inf")))

    def concentrated(
        self, estimates_df: DataFrame, support_fraction: float
    ) -> DataFrame:
        """Run one C-step on the closest rows; `fall` is the decrease in the log determinant."""
        distance_bin = F.floor(
            F.log1p(squared_mahalanobis_distance(self._size)) * DISTANCE_BINS_PER_UNIT
        ).alias("shell")
        group_cols = ["group", "start", "n", "before"]
        bins_df = (
            self._with_estimates(estimates_df.withColumnRenamed("log_det", "before"))
            .groupBy(*group_cols, distance_bin)
            .agg(*self._sums())
        )
        distance_window = Window.partitionBy("group", "start").orderBy("shell")
        rows_needed = F.ceil(F.col("n") * support_fraction) - (
            F.sum("weight").over(distance_window) - F.col("weight")
        )
        weighted_df = bins_df.withColumn(
            "share", F.least(rows_needed / F.col("weight"), F.lit(1.0))
        )
        weighted_sums = [
            F.expr(f"sum(share * {name}) AS {name}") for name in self._moments
        ]
        updated_df = self._estimate(
            weighted_df.filter("share > 0").groupBy(*group_cols).agg(*weighted_sums),
            support_fraction,
        )
        return updated_df.withColumn("fall", F.expr("before - log_det")).drop("before")

    def reweighted(self, estimates_df: DataFrame) -> DataFrame:
        cutoff = chi_square_critical_value(REWEIGHTING_TAIL, self._size)
        inliers_df = self._with_estimates(estimates_df).filter(
            squared_mahalanobis_distance(self._size) <= cutoff
        )
        moments_df = inliers_df.groupBy("group", "n").agg(*self._sums())
        return self._estimate(moments_df, 1 - REWEIGHTING_TAIL)

    def _with_estimates(self, estimates_df: DataFrame) -> DataFrame:
        return join_skewed(self._rows, estimates_df, "group", rows="n")

    def _sums(self) -> list[Column]:
        return [
            F.expr(f"sum({term}) AS {name}") for name, term in self._moments.items()
        ]

    def _estimate(self, moments_df: DataFrame, support_fraction: float) -> DataFrame:
        """Convert summed moments into an estimate.

        Applies a consistency factor, because using only the central `support_fraction` of normal
        data underestimates the covariance.
        """
        cutoff = chi_square_critical_value(1 - support_fraction, self._size)
        consistency_factor = support_fraction / (
            1 - chi_square_p_value(cutoff, self._size + 2)
        )

        def covariance_sql(i: int, j: int) -> str:
            sample_cov = f"(product_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / weight) / weight"
            return f"{consistency_factor}D * {sample_cov} + {(i == j) * self._floors[i] ** 2}D"

        centre = F.expr(
            f"array({', '.join(f'sum_{i} / weight' for i in range(self._size))})"
        )
        inverse = F.inline(
            F.array(invert_matrix(self._matrix(covariance_sql), self._size))
        )
        return moments_df.select("*", centre.alias("centre"), inverse).drop(
            *self._moments
        )

    def _matrix(self, entry_sql: Callable[[int, int], str]) -> Column:
        entries = [
            entry_sql(i, j) for i in range(self._size) for j in range(self._size)
        ]
        return F.expr(f"array({', '.join(entries)})")

    def _medians(self) -> DataFrame:
        """Compute each group's row count (`n`) and approximate coordinate-wise median (`centre`).

        Medians come from a histogram whose bin width is one eighth of each dimension's floor.
        """
        bin_widths = F.lit([floor / 8 for floor in self._floors])
        quantized = F.zip_with(
            "vector", bin_widths, lambda value, width: F.rint(value / width) * width
        )
        exploded_df = self._rows.select(
            "group", F.posexplode(quantized).alias("axis", "value")
        )
        axis_window = Window.partitionBy("group", "axis")
        histogram_df = exploded_df.groupBy("group", "axis", "value").count()
        row_count = F.sum("count")
        count_cols = {
            "n": row_count.over(axis_window),
            "upto": row_count.over(axis_window.orderBy("value")),
        }
        medians_df = histogram_df.withColumns(count_cols).filter(
            "2 * upto >= n AND 2 * (upto - count) < n"
        )
        sorted_by_axis = F.sort_array(F.collect_list(F.struct("axis", "value")))
        return medians_df.groupBy("group", "n").agg(
            sorted_by_axis["value"].alias("centre")
        )
