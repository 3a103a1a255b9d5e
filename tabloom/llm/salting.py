"""Salted join for heavily skewed data, where one join key may cover a third of all rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 2**16
MAX_SALTED_KEYS = 2**16


def join_salted(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting hot keys to spread their rows across tasks.

    `skewed_df` is scanned first to count its keys, so it should be materialized. Only the most
    frequent keys are broadcast, and their rows in `lookup_df` are replicated once per salt.
    """
    n_salts = F.ceil(F.count("*") / ROWS_PER_SALT).alias("salts")
    salt_counts_df = (
        skewed_df.groupBy(*join_keys)
        .agg(n_salts)
        .filter("salts > 1")
        .orderBy(F.desc("salts"))
    )
    if not len(hot_keys := salt_counts_df.limit(MAX_SALTED_KEYS).toArrow()):
        return skewed_df.join(lookup_df, list(join_keys), how)
    hot_keys_df = F.broadcast(skewed_df.sparkSession.createDataFrame(hot_keys))
    left_df, right_df = (
        df.join(hot_keys_df, list(join_keys), "left").fillna(1, "salts")
        for df in (skewed_df, lookup_df)
    )
    left_df = left_df.withColumn(
        "salt", F.pmod(F.xxhash64(*skewed_df.columns), "salts")
    )
    right_df = right_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    return left_df.join(right_df, [*join_keys, "salt"], how).drop("salts", "salt")
