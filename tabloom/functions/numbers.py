"""Numeric column expressions that treat null, NaN and infinity as missing values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnOrName, as_column, quoted


def finite(value: ColumnOrName) -> Column:
    """Cast the value to double, returning null if it is null, NaN or infinite."""
    number = as_column(value).cast("double")
    return F.when(F.abs(number) < math.inf, number)


def all_finite(names: Sequence[str]) -> Column:
    """Return whether all the named numeric columns are finite."""
    predicates = [f"abs(double({quoted(name)})) < double('inf')" for name in names]
    return F.expr(f"coalesce({' AND '.join(predicates)}, false)")


def indicator(condition: Column, missing: int | None = None) -> Column:
    """Return 1 if the condition is true, 0 if it is false and `missing` if it is null."""
    flag = condition.cast("int")
    return flag if missing is None else F.coalesce(flag, F.lit(missing))


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def null_if_out_of_range(value: ColumnOrName, low: float, high: float) -> Column:
    """Return the value if it is between `low` and `high` inclusive, otherwise null."""
    return F.when(as_column(value).between(low, high), as_column(value))


def row_sum(names: Sequence[str]) -> Column:
    """Sum the named columns row-wise, treating null as 0."""
    return F.expr(" + ".join(f"coalesce({quoted(name)}, 0L)" for name in names))


def cut(value: ColumnOrName, bin_edges: Sequence[float]) -> Column:
    """Return the value's 1-based bin index, given ascending edges. Bins are [lower, upper).

    Out-of-range values yield null, and duplicate edges produce an empty bin.
    """
    number = finite(value)
    if len(bin_edges) < 2:
        return F.lit(None).cast("int")
    bin_expr = F.when(number < bin_edges[0], None)
    for bin_index, upper_edge in enumerate(bin_edges[1:], start=1):
        bin_expr = bin_expr.when(number < upper_edge, bin_index)
    return bin_expr


def ntile_bucket(row_number: ColumnOrName, n_rows: int, n_buckets: int) -> Column:
    """Return the NTILE bucket for a 1-based row number. Larger buckets come first.

    Row numbers greater than `n_rows` yield null.
    """
    size, n_large = divmod(n_rows, n_buckets)
    index = as_column(row_number) - 1
    large_bucket = F.call_function("div", index, F.lit(size + 1))
    small_bucket = F.call_function("div", index - n_large, F.lit(max(size, 1)))
    bucket = F.when(index < n_large * (size + 1), large_bucket).when(
        index < n_rows, small_bucket
    )
    return (bucket + 1).cast("int")


def strict_mean(value: ColumnOrName) -> Column:
    """Aggregate function: return the mean, or null if any value is null."""
    return F.when(F.count(as_column(value)) == F.count("*"), F.avg(as_column(value)))


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: return the Pearson correlation over rows where both values are finite.

    The result is null if either column is constant.
    """
    both_finite = finite(x).isNotNull() & finite(y).isNotNull()
    x = F.when(both_finite, finite(x))
    y = F.when(both_finite, finite(y))
    correlation = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    is_defined = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)) & correlation.isNotNull()
    return F.when(is_defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)))


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key that compares integer fractions exactly, avoiding floating-point error.

    The key is the quotient to 60 decimal places, computed by long division. This distinguishes any
    two unequal fractions whose denominators are below 10^26.
    """
    remainder = numerator.cast("decimal(38,0)")
    divisor = denominator.cast("decimal(26,0)")
    digit_groups = []
    for _ in range(6):
        digit_groups.append(F.call_function("div", remainder, divisor))
        remainder = (remainder % divisor) * F.lit(10**12).cast("decimal(13,0)")
    return F.array(*digit_groups)
