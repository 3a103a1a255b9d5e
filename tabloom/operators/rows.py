"""Select, rank and join rows by position. DataFrames are unordered, so the ordering is explicit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnOrName, as_column
from tabloom.plans.materialize import broadcast_if_small
from tabloom.plans.ordering import number_rows


def slice_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    positions: Sequence[int],
    drop: bool = False,
) -> DataFrame:
    """Add `row_no` and keep the rows at the 1-based `positions`, or all other rows if `drop`."""
    numbered, _ = number_rows(df, order)
    row_no = F.col("row_no")
    if isinstance(positions, range) and positions.step == 1:
        in_positions = row_no.between(positions.start, positions.stop - 1)
    else:
        in_positions = row_no.isin(*positions)
    return numbered.filter(~in_positions if drop else in_positions)


def top_n_with_ties(df: DataFrame, value: ColumnOrName, places: int) -> DataFrame:
    """Return the top `places` rows by `value`, plus any rows tied with the last of them."""
    value = as_column(value)
    top_values = df.select(value.alias("value")).orderBy(F.desc("value")).limit(places)
    return df.filter(value >= top_values.agg(F.min("value")).scalar())


def with_top_rank(
    df: DataFrame, key: str, value: str, places: int, output_col: str = "top_rank"
) -> DataFrame:
    """Add a rank for the top `places` rows by `value`, breaking ties by ascending `key`."""
    order = [F.desc(value), key]
    top_rows = df.select(key, value).dropna().orderBy(*order).limit(places)
    ranks = number_rows(top_rows, order)[0].select(
        key, F.col("row_no").cast("int").alias(output_col)
    )
    return df.join(broadcast_if_small(ranks), key, "left")


def join_by_position(
    left: DataFrame,
    left_order: Sequence[ColumnOrName],
    right: DataFrame,
    right_order: Sequence[ColumnOrName],
) -> DataFrame:
    """Join two DataFrames on row number. Both must have the same row count."""
    left_numbered, left_count = number_rows(left, left_order)
    right_numbered, right_count = number_rows(right, right_order)
    if left_count != right_count:
        raise ValueError(f"can't pair {left_count} rows with {right_count}")
    return left_numbered.join(right_numbered, "row_no")


def filter_by_mask(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    mask: DataFrame,
    mask_order: Sequence[ColumnOrName],
) -> DataFrame:
    """Keep the rows at positions where `is_kept` is true in a `mask` with the same row count."""
    return (
        join_by_position(df, order, mask, mask_order)
        .filter("is_kept")
        .select(*df.columns)
    )
