"""Column expressions for feature vectors stored as arrays of doubles."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnOrName, as_column, quoted


def assemble_vector(names: Sequence[str], fill_value: float | None = None) -> Column:
    """Assemble numeric columns into an array of doubles, replacing nulls with `fill_value`."""
    exprs = [f"double({quoted(name)})" for name in names]
    if fill_value is not None:
        exprs = [f"coalesce({expr}, double('{fill_value}'))" for expr in exprs]
    return F.expr(f"array({', '.join(exprs)})")


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product, accumulated in double precision and in index order."""
    products = F.zip_with(
        as_column(left), as_column(right), lambda x, y: x.cast("double") * y
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def length(vector: ColumnOrName) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(dot(vector, vector))


def interpolate(
    start: ColumnOrName, end: ColumnOrName, fraction: ColumnOrName
) -> Column:
    """Linearly interpolate from `start` to `end` by `fraction`."""
    weight = as_column(fraction)
    return F.zip_with(
        as_column(start), as_column(end), lambda x, y: x + weight * (y - x)
    )
