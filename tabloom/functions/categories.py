"""Expressions for categorical columns: level validation, ordering, recoding and encoding."""

import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnOrName, as_column, collection_literal

LEVELS_PER_BUCKET = 16


def is_in_levels(value: ColumnOrName, levels: Sequence) -> Column:
    """Return whether the value is in `levels`. Null input yields false rather than null."""
    return F.coalesce(as_column(value).isin(*levels), F.lit(False))


def null_if_unknown_level(value: ColumnOrName, levels: Sequence) -> Column:
    """Return the value if it is in `levels`, otherwise null."""
    return F.when(as_column(value).isin(*levels), as_column(value))


def ordinal_rank(value: ColumnOrName, levels: Sequence[str]) -> Column:
    """Return the value's 1-based index in the ordered `levels`, or null if it is not found."""
    return F.nullif(level_index(value, levels).cast("int"), F.lit(0))


def level_index(value: ColumnOrName, levels: Sequence[str]) -> Column:
    """Return the value's 1-based index in `levels`, 0 if it is not found, or null for null input.

    Array and map lookups in Spark are linear scans, so the levels are split into hash buckets. Each
    row is then compared with only a few levels, regardless of cardinality.
    """
    column = as_column(value)
    n_buckets = len(levels) // LEVELS_PER_BUCKET
    if n_buckets < 2:
        return F.array_position(
            collection_literal(list(levels), "array<string>"), column
        )
    buckets = [[] for _ in range(n_buckets)]
    indices = [[0] for _ in range(n_buckets)]
    for index, level in enumerate(levels, start=1):
        bucket_id = zlib.crc32(level.encode()) % n_buckets
        buckets[bucket_id].append(level)
        indices[bucket_id].append(index)
    bucket_col = (F.crc32(column) % n_buckets).cast("int")
    pos = F.array_position(
        collection_literal(buckets, "array<array<string>>")[bucket_col], column
    )
    return collection_literal(indices, "array<array<bigint>>")[bucket_col][
        pos.cast("int")
    ]


def is_above_level(value: ColumnOrName, level: str, levels: Sequence[str]) -> Column:
    """Return whether the value ranks above `level`, given `levels` in ascending order."""
    return ordinal_rank(value, levels) > levels.index(level) + 1


def recode(
    value: ColumnOrName,
    labels: Mapping[str, str],
    other: Column | str | None = None,
    missing: str | None = None,
) -> Column:
    """Map levels to labels. Unmapped levels become `other` and nulls become `missing`."""
    value = as_column(value)
    label = F.try_element_at(
        collection_literal(dict(labels), "map<string,string>"), value
    )
    return F.when(value.isNull(), F.lit(missing)).otherwise(
        F.coalesce(label, F.lit(other))
    )


def collapse_levels(
    value: ColumnOrName,
    groups: Mapping[str, Sequence[str]],
    other: Column | str | None = None,
    missing: str | None = None,
) -> Column:
    """Merge levels into named groups. See `recode` for `other` and `missing`."""
    labels = {level: group for group, levels in groups.items() for level in levels}
    return recode(value, labels, other, missing)


def fill_blank(value: ColumnOrName, fill_value: str | None) -> Column:
    """Replace nulls and empty strings with `fill_value`."""
    return F.when(as_column(value) != "", as_column(value)).otherwise(F.lit(fill_value))


def one_hot_encode(value: ColumnOrName, names: Mapping[str, str]) -> list[Column]:
    """Return one 0/1 column per level. `names` maps each level to its output column name."""
    return [
        (as_column(value) == level).cast("int").alias(name)
        for level, name in names.items()
    ]
