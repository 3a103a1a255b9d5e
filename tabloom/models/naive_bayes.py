"""Bernoulli naive Bayes on binary word-presence features."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import collection_literal
from tabloom.functions.numbers import logistic
from tabloom.operators.terms import Vocabulary

# Replaces zero probabilities when smoothing is off, so that a single word cannot rule out a class.
ZERO_PROBABILITY_FLOOR = 0.001


@dataclass(frozen=True)
class NaiveBayes:
    """Per-class document counts and word document frequencies (`holders`), negative class first.

    The model stores only raw counts; smoothing is applied at scoring time.
    """

    vocabulary: Vocabulary
    class_sizes: np.ndarray
    holders: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, is_positive: Column, vocabulary: Vocabulary
    ) -> Self:
        """Fit on documents with a `words` array column, using a single aggregation."""
        sentinel_id = len(vocabulary.words)
        counts = np.zeros((2, sentinel_id + 1), np.int64)
        for positive, term_id, count in (
            vocabulary.with_term_counts(documents)
            .select(is_positive, F.explode(F.array_append("term_ids", sentinel_id)))
            .toDF("positive", "term")
            .groupBy("positive", "term")
            .count()
            .collect()
        ):
            counts[int(positive), term_id] = count
        return cls(vocabulary, counts[:, sentinel_id], counts[:, :sentinel_id])

    def probability(self, laplace: float = 1.0) -> Column:
        """Return the positive-class posterior for rows encoded with the vocabulary's `term_ids`.

        Absent words also contribute. Their log-likelihood ratios are precomputed into a bias term,
        so the cost per document depends only on the words it contains. Summing in log space avoids
        underflow on long documents.
        """
        if not self.class_sizes.all():
            return F.lit(float(self.class_sizes[1] > 0))
        sizes = self.class_sizes[:, None]
        probs = (np.stack([self.holders, sizes - self.holders]) + laplace) / (
            sizes + 2 * laplace
        )
        log_probs = np.log(np.where(probs > 0, probs, ZERO_PROBABILITY_FLOOR))
        present_log_ratio, absent_log_ratio = log_probs[:, 1] - log_probs[:, 0]
        bias = float(
            np.log(self.class_sizes[1] / self.class_sizes[0]) + absent_log_ratio.sum()
        )
        weights = collection_literal(
            (present_log_ratio - absent_log_ratio).tolist(), "array<double>"
        )
        weight_sum = F.aggregate(
            "term_ids", F.lit(0.0), lambda acc, term_id: acc + weights[term_id]
        )
        return logistic(bias + weight_sum)

    def with_probability(
        self, documents: DataFrame, output_col: str, laplace: float = 1.0
    ) -> DataFrame:
        """Score documents with a `words` array column. Needs no shuffle and supports streaming."""
        encoded_df = self.vocabulary.with_term_counts(documents)
        return encoded_df.withColumn(output_col, self.probability(laplace)).drop(
            "term_ids", "term_counts"
        )
