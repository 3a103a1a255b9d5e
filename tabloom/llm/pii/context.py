"""What the words around a span say about it: learned weights of hashed words, summed natively."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.columns import collection_literal
from tabloom.llm.arrays import counts_to_group_ids, sigmoid

WORDS_BEFORE, WORDS_AFTER = 3, 1
# Rarer words would only be memorised. Of the others, those with the largest weights are kept.
MIN_OCCURRENCES = 4
MAX_WEIGHTS = 1024
_L2_PENALTY = 1.0
_NUM_ITERATIONS = 150


def context_hashes(span: Column, kind_no: Column) -> Column:
    """Hashes of the nearest words on each side, by themselves and with the span's kind."""

    def hashed(side: int, words: Column) -> Column:
        def both(word: Column) -> Column:
            return F.array(
                F.hash(word, F.lit(side)), F.hash(word, F.lit(side), kind_no)
            )

        return F.flatten(F.transform(words, both))

    before, after = (
        F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
        for text in (span.before, span.after)
    )
    nearest = F.slice(F.reverse(before), 1, WORDS_BEFORE), F.slice(
        after, 1, WORDS_AFTER
    )
    return F.concat(*map(hashed, (0, 1), nearest))


@dataclass(frozen=True)
class ContextWeights:
    """How much each of some `hashes` adds to the log-odds that its span is personal data."""

    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, contexts: list[list[int]], y: np.ndarray, prior: np.ndarray
    ) -> "ContextWeights":
        """A ridge logistic regression of what the log-odds `prior`, from the format, leave open."""
        rows = counts_to_group_ids(list(map(len, contexts)))
        hashes, columns = np.unique(
            np.concatenate([[], *contexts]), return_inverse=True
        )
        is_common = np.bincount(columns) >= MIN_OCCURRENCES
        weights = np.zeros(len(hashes))
        per_row = 2 * (WORDS_BEFORE + WORDS_AFTER)
        for _ in range(_NUM_ITERATIONS):
            chance = sigmoid(prior + np.bincount(rows, weights[columns], len(y)))
            slope = np.bincount(columns, (y - chance)[rows]) - _L2_PENALTY * weights
            curvature = (
                np.bincount(columns, (chance * (1 - chance))[rows]) + _L2_PENALTY
            )
            weights += is_common * slope / (per_row * curvature)
        kept = np.argsort(-np.abs(weights), kind="stable")[
            : min(MAX_WEIGHTS, is_common.sum())
        ]
        return cls(hashes[kept].astype(int), weights[kept].round(3))

    def scores(self, contexts: list[list[int]]) -> np.ndarray:
        """The summed weights of each list of hashes."""
        known = dict(zip(self.hashes.tolist(), self.weights.tolist()))
        return np.array(
            [sum(known.get(each, 0.0) for each in context) for context in contexts]
        )

    def score(self, context: Column) -> Column:
        """`scores` for one array of hashes."""
        known = F.map_from_arrays(
            collection_literal(self.hashes.tolist(), "array<int>"),
            collection_literal(self.weights.tolist(), "array<double>"),
        )

        def add(total: Column, each: Column) -> Column:
            return total + F.coalesce(F.try_element_at(known, each), F.lit(0.0))

        return F.aggregate(context, F.lit(0.0), add)
