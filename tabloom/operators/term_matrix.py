"""Sparse document-term matrices with no limit on vocabulary size."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.plans.materialize import join_skewed, stage
from tabloom.plans.ordering import number_rows


@dataclass(frozen=True)
class TermIndex:
    """A distributed index of `size` words; `terms` holds each `word`, `index` and `n_documents`.

    Unlike a `Vocabulary`, it is never collected to the driver. The `entries` passed to its methods
    have one row per document and `word`.
    """

    terms: DataFrame
    size: int

    @classmethod
    def fit(cls, entries: DataFrame) -> Self:
        """Assign each word a 0-based column index in code-point order."""
        doc_freq_df = entries.groupBy("word").agg(F.count("*").alias("n_documents"))
        numbered_df, size = number_rows(doc_freq_df, ["word"], "index", stage)
        return cls(numbered_df.withColumn("index", F.col("index") - 1), size)

    def encode(self, entries: DataFrame, key: str, value_col: str) -> DataFrame:
        """Return ascending `indices` and their `values` for each `key` with an indexed word."""
        # Recount for the skew join: words may be far more frequent here than in the fitted data.
        term_counts_df = (
            entries.groupBy("word")
            .agg(F.count("*").alias("_uses"))
            .join(self.terms, "word")
        )
        indexed_df = join_skewed(
            entries.select(key, "word", value_col), term_counts_df, "word", rows="_uses"
        )
        cell = F.struct("index", F.col(value_col).cast("double").alias("value"))
        vectors_df = indexed_df.groupBy(key).agg(
            F.sort_array(F.collect_list(cell)).alias("cells")
        )
        return vectors_df.selectExpr(
            key, "cells.index AS indices", "cells.value AS values"
        )
