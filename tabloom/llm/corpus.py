"""Shared input preparation for operators that compare documents with each other."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import quoted
from tabloom.plans.materialize import spread, stage
from tabloom.plans.shipping import ship_package

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(df: DataFrame, id_column: str, value_column: str) -> DataFrame:
    """Drop rows with a null ID and keep the row with the greatest `value_column` for each ID.

    Checks for duplicate IDs first, to avoid shuffling the full rows when IDs are already unique.
    """
    key = F.col(quoted(id_column))
    valid_df = df.filter(key.isNotNull())
    if valid_df.groupBy(key.alias("id")).count().filter("count > 1").isEmpty():
        return valid_df
    rank_column = unique_column_name(df, "rank")
    window = Window.partitionBy(key).orderBy(F.col(quoted(value_column)).desc())
    ranked = valid_df.withColumn(rank_column, F.row_number().over(window))
    return ranked.filter(F.col(rank_column) == 1).drop(rank_column)


@dataclass(frozen=True)
class Corpus:
    """Documents with a unique `doc_id` and non-null `text`, prepared for Python workers."""

    rows: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, id_column: str, text_column: str) -> "Corpus":
        ship_package(docs.sparkSession)
        rows = docs.select(
            F.col(quoted(id_column)).cast("bigint").alias("doc_id"),
            F.coalesce(quoted(text_column), F.lit("")).alias("text"),
        )
        return cls(spread(deduplicate_by_id(rows, "doc_id", "text"), "doc_id"))

    def size_in_bytes(self) -> int:
        return self.rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def stage_and_release(df: DataFrame) -> DataFrame:
    """Stage a DataFrame to shared storage and have Spark delete its upstream shuffle files.

    The files would otherwise occupy executor disk space until the next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
