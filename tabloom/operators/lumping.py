"""Merge the rare levels of a categorical column into a single level."""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import as_column
from tabloom.plans.materialize import broadcast_if_small


@dataclass(frozen=True)
class LumpingRule:
    """Frequency thresholds for lumping. A level is kept only if it meets all of them."""

    top: int | None = None
    min_share: float = 0.0
    min_rows: int = 0

    def least_count(self, counts: DataFrame) -> int:
        """Return the minimum row count to keep a level. Ties at rank `top` are all kept."""
        min_count = self.min_rows
        if self.min_share:
            non_null_count = counts.agg(F.sum("_rows")).first()[0] or 0
            min_count = max(
                min_count, ceil(Fraction(str(self.min_share)) * non_null_count)
            )
        if self.top:
            top_levels = counts.orderBy(F.desc("_rows")).limit(self.top)
            min_count = max(min_count, top_levels.agg(F.min("_rows")).first()[0] or 0)
        return min_count


def lump_levels(
    df: DataFrame, column: str, rules: Mapping[str, LumpingRule], other: str = "Other"
) -> DataFrame:
    """Add one column per rule, replacing the levels that fail the rule with `other`."""
    level = as_column(column)
    counts = broadcast_if_small(
        df.filter(level.isNotNull()).groupBy(column).agg(F.count("*").alias("_rows"))
    )
    lumped = {
        name: F.when(F.col("_rows") < rule.least_count(counts), other).otherwise(level)
        for name, rule in rules.items()
    }
    return df.join(counts, column, "left").withColumns(lumped).drop("_rows")
