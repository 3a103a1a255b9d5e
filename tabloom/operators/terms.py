"""Text features: stop word removal, TF-IDF, a fixed vocabulary and stem frequencies by class."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import collection_literal
from tabloom.functions.stemming import stem
from tabloom.operators.frequencies import with_group_total
from tabloom.operators.reshape import to_long, to_wide
from tabloom.plans.materialize import checkpoint, join_skewed, create_small_df, stage
from tabloom.plans.ordering import with_rank

MAX_INLINE_STOP_WORDS = 10_000


def remove_stop_words(
    documents: DataFrame,
    key: str,
    stop_words: DataFrame,
    max_inline: int = MAX_INLINE_STOP_WORDS,
) -> DataFrame:
    """Return each document's `key` and `words` with stop words removed, preserving word order.

    A short stop word list is applied without a shuffle; a longer one uses an anti join.
    """
    if len(stop_rows := stop_words.take(max_inline + 1)) <= max_inline:
        remover = StopWordsRemover(
            inputCol="words",
            outputCol="kept",
            stopWords=[w for (w,) in stop_rows],
            caseSensitive=True,
        )
        return remover.transform(documents).select(key, F.col("kept").alias("words"))
    ordered_words = F.sort_array(F.collect_list(F.struct("position", "word")))["word"]
    filtered_df = (
        documents.select(key, F.posexplode("words").alias("position", "word"))
        .join(stop_words, "word", "anti")
        .groupBy(key)
        .agg(ordered_words.alias("kept"))
    )
    words = F.coalesce("kept", F.array()).alias("words")
    return documents.join(filtered_df, key, "left").select(key, words)


def tf_idf(documents: DataFrame, key: str, stop_words: DataFrame) -> DataFrame:
    """Compute the count `n`, `tf`, `idf` = ln(N / d) and `tf_idf` per document and word.

    N is the number of non-empty documents after stop word removal; d is the document frequency.
    """
    filtered_df = remove_stop_words(documents, key, stop_words)
    non_empty_df = stage(filtered_df.withColumn("words", F.sort_array("words"))).filter(
        F.size("words") > 0
    )
    docs_by_word = non_empty_df.select(
        F.explode(F.array_distinct("words")).alias("word")
    ).groupBy("word")
    idf_df = docs_by_word.count().withColumn(
        "idf", F.log(non_empty_df.count() / F.col("count"))
    )
    # Sorting makes equal words adjacent, so term counts are run lengths computed within each row.
    words, length = F.col("words"), F.size("words")
    positions = F.sequence(F.lit(0), length)
    run_starts = F.filter(
        positions, lambda i: ~F.get(words, i).eqNullSafe(F.get(words, i - 1))
    )
    n = (F.get("starts", F.col("run") + 1) - F.col("start")).cast("bigint")
    term_freq_df = (
        non_empty_df.withColumn("starts", run_starts)
        .select(
            "*",
            F.posexplode(F.slice("starts", 1, F.size("starts") - 1)).alias(
                "run", "start"
            ),
        )
        .select(
            key,
            words[F.col("start")].alias("word"),
            n.alias("n"),
            (n / length).alias("tf"),
        )
    )
    joined_df = join_skewed(term_freq_df, idf_df, "word", rows="count")
    return joined_df.select(key, "word", "n", "tf", "idf", F.expr("tf * idf AS tf_idf"))


def stem_frequencies(
    documents: DataFrame, label: str, classes: Sequence[str], stop_words: DataFrame
) -> DataFrame:
    """Compute the count `n`, `share` of the class total and `stem_rank` per stem and class.

    Every stem has a row for every class; share and rank are null where it doesn't occur.
    Words are aggregated before stemming, so each distinct word is stemmed only once per class.
    """
    stems_df = (
        documents.select(label, F.explode("words").alias("word"))
        .groupBy(label, "word")
        .count()
        .join(stop_words, "word", "anti")
        .withColumn("stem", stem("word"))
    )
    wide_df = to_wide(stems_df, ["stem"], label, "count", classes, prefix="n_", fill=0)
    counts_df = checkpoint(
        to_long(
            wide_df,
            {name: F.col(f"n_{name}") for name in classes},
            ["stem"],
            label,
            "n",
        )
    )
    nonzero_count = F.nullif("n", F.lit(0))
    totals_df = with_group_total(counts_df, "n", "class_total", [label])
    return with_rank(totals_df, nonzero_count, "stem_rank", [label]).select(
        "stem",
        label,
        "n",
        (nonzero_count / F.col("class_total")).alias("share"),
        "stem_rank",
    )


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words, indexed from 0, with their document frequencies."""

    words: list[str]
    documents_with_word: np.ndarray
    documents: int

    @classmethod
    def fit(cls, documents: DataFrame, stop_words: DataFrame, size: int) -> Self:
        """Select the `size` most frequent words, breaking ties in code-point order."""
        distinct_words = F.array_distinct("words")
        all_words = F.col("words")
        is_occurrence = F.col("position") < F.col("length")
        top_words = (
            documents.select(
                F.size(all_words).alias("length"),
                F.posexplode(F.concat(all_words, distinct_words)).alias(
                    "position", "word"
                ),
            )
            .groupBy("word")
            .agg(
                F.count_if(is_occurrence).alias("n"),
                F.count_if(~is_occurrence).alias("holders"),
            )
            .join(stop_words, "word", "anti")
            .orderBy(F.desc("n"), "word")
            .limit(size)
            .toArrow()
        )
        return cls(
            top_words["word"].to_pylist(),
            top_words["holders"].to_numpy(),
            documents.count(),
        )

    def with_term_counts(self, documents: DataFrame) -> DataFrame:
        """Add ascending `term_ids` and their `term_counts`. Supports streaming DataFrames."""
        # Words are never empty, so "" is a safe placeholder for an empty vocabulary.
        vectorizer = CountVectorizerModel.from_vocabulary(
            self.words or [""], "words", "_counts"
        )
        sparse_vector = F.unwrap_udt("_counts")
        columns = {
            "term_ids": sparse_vector["indices"],
            "term_counts": sparse_vector["values"],
        }
        return vectorizer.transform(documents).withColumns(columns).drop("_counts")

    def with_tf_idf(self, documents: DataFrame) -> DataFrame:
        """Add `term_ids` and `weights`: term frequency among vocabulary words x ln(1 + N / d)."""
        idf_values = np.log1p(self.documents / self.documents_with_word)
        idf = collection_literal(idf_values.tolist(), "array<double>")
        length = F.aggregate("term_counts", F.lit(0.0), lambda acc, count: acc + count)
        weights = F.zip_with(
            "term_ids",
            "term_counts",
            lambda term_id, count: count / F.col("_length") * idf[term_id],
        )
        # The explode stops Spark from inlining the sum and recomputing it for every term.
        counts_df = self.with_term_counts(documents).withColumn(
            "_length", F.explode(F.array(length))
        )
        return counts_df.withColumn("weights", weights).drop("term_counts", "_length")

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame of term IDs, words and document frequencies."""
        rows = zip(range(len(self.words)), self.words, self.documents_with_word)
        return create_small_df(
            spark, rows, "term_id int, word string, n_documents bigint"
        )
