"""Sparse encoding of numeric and categorical predictors, fitted once and applied to any table."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import as_column
from tabloom.plans.materialize import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    create_small_df,
    stage,
)
from tabloom.plans.ordering import number_rows


@dataclass(frozen=True)
class SparseEncoder:
    """Maps each numeric `predictor`, and each `level` of a string one, to a feature `index`.

    Only missing or unseen values have no entry. Every level is one-hot encoded and zeros are stored
    explicitly, so a model can distinguish missing from zero and from the first level. The mapping
    stays in the `columns` DataFrame, so cardinality is unbounded and a saved copy of it is enough
    to restore the encoder.
    """

    columns: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, predictors: Sequence[str]) -> Self:
        """Assign feature indices in predictor order, with levels sorted by code point."""
        types = dict(df.dtypes)
        metadata = create_small_df(
            df.sparkSession,
            [
                (position, name, types[name] == "string")
                for position, name in enumerate(predictors)
            ],
            "position int, predictor string, is_text boolean",
        )
        strings = [
            as_column(name) if types[name] == "string" else F.lit(None)
            for name in predictors
        ]
        levels = df.select(F.posexplode(F.array(*strings).cast("array<string>")))
        numeric = metadata.filter("NOT is_text").select(
            "position", F.lit(None).alias("level")
        )
        numbered, _ = number_rows(
            numeric.union(levels.dropna().distinct()), ["position", "level"]
        )
        index = (F.col("row_no") - 1).cast("int").alias("index")
        return cls(
            stage(
                numbered.join(metadata, "position").select(index, "predictor", "level")
            )
        )

    def encode(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Encode each row as ascending `indices` and their `values`, alongside `keep_cols`.

        Nulls, non-finite numbers and levels unseen during `fit` have no entry. Rows are shuffled
        only for predictors whose level lookup table is too large to broadcast.
        """
        size_bytes = F.sum(F.octet_length("level") + 16)
        layout = self.columns.groupBy("predictor").agg(
            F.min("index").alias("first"), size_bytes
        )
        rows = df.select(F.struct("*").alias("row"))
        entries = []
        for name, offset, level_bytes in sorted(
            layout.collect(), key=lambda row: row.first
        ):
            value = F.col("row")[name]
            if level_bytes is None:
                value = value.cast("double")
                index = F.when(F.abs(value) < float("inf"), offset)
            else:
                levels = self.columns.filter(F.col("predictor") == name).select(
                    "level", "index"
                )
                levels = levels.toDF("level", f"index_{offset}")
                is_small = level_bytes <= max_broadcast_bytes
                levels = (
                    F.broadcast(levels)
                    if is_small
                    else broadcast_if_small(levels, max_bytes=0)
                )
                rows = rows.join(levels, value == F.col("level"), "left").drop("level")
                index = F.col(f"index_{offset}")
                value = F.lit(1.0)
            entries.append(F.struct(index.alias("index"), value.alias("value")))
        all_entries = F.array(*entries).cast("array<struct<index: int, value: double>>")
        valid_entries = F.filter(all_entries, lambda entry: entry["index"].isNotNull())
        return rows.withColumn("cells", valid_entries).select(
            *[F.col("row")[name].alias(name) for name in keep_cols],
            F.col("cells.index").alias("indices"),
            F.col("cells.value").alias("values"),
        )
