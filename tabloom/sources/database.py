"""Parallel JDBC reads from an external database."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

SOURCE_CONF_PREFIX = "spark.tabloom.source"


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection options, such as credentials.

    The database's JDBC driver must be on Spark's classpath.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def at(
        cls, vendor: str, host: str, port: int, database: str, user: str, password: str
    ) -> Self:
        """Build from a host and credentials; `vendor` is e.g. `postgresql` or `mysql`."""
        suffix = (
            f";databaseName={database}" if vendor == "sqlserver" else f"/{database}"
        )
        return cls(
            f"jdbc:{vendor}://{host}:{port}{suffix}",
            {"user": user, "password": password},
        )

    @classmethod
    def named(cls, spark: SparkSession, source: str) -> Self:
        """Look up a source in the Spark config, which keeps credentials out of job code.

        Reads `spark.tabloom.source.<source>.url` and any JDBC options under the same prefix.
        """
        prefix = f"{SOURCE_CONF_PREFIX}.{source}."
        options = {
            key.removeprefix(prefix): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        if "url" not in options:
            raise ValueError(f"unknown source {source!r}: set {prefix}url")
        return cls(options.pop("url"), options)

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Run a query in the database. A single task reads the result, so keep it small."""
        return self._reader(spark).option("query", sql).load()

    def table(
        self, spark: SparkSession, name: str, key: str, num_partitions: int = 16
    ) -> DataFrame:
        """Read a table lazily, range-partitioned on an integer key, one connection per partition.

        Filters and column pruning are pushed down to the database. `name` and `key` are inserted
        into the SQL verbatim, so quote them as the database's dialect requires.
        """
        bounds_query = f"SELECT min({key}) AS lo, max({key}) AS hi FROM {name}"
        low, high = self.query(spark, bounds_query).first()
        reader = self._reader(spark).option("dbtable", name)
        if low is None:
            return reader.load()
        partition_options = {
            "partitionColumn": key,
            "lowerBound": low,
            "upperBound": high,
        }
        return reader.options(**partition_options, numPartitions=num_partitions).load()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {"fetchsize": 10_000, **self.options, "url": self.url}
        return spark.read.format("jdbc").options(**options)
