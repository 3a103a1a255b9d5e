"""Train word embeddings from word co-occurrence counts.

The embeddings are a low-rank approximation of the positive pointwise mutual information (PPMI)
matrix of words and their contexts, which skip-gram training factorises implicitly (Levy and
Goldberg, 2014). The matrix is stored as a sparse table with a row and a column for every word,
whereas MLlib's Word2Vec holds every vector in each task and loses quality as partitions are added.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.randomness import random_sort_key, derive_random_bits
from tabloom.plans.blocks import Block, map_batches, map_blocks, aggregate_blocks
from tabloom.plans.materialize import join_skewed, stage
from tabloom.plans.ordering import number_rows
from tabloom.plans.sparse import VECTOR_SCHEMA, SparseMatrix

# Smoothing exponent that reduces the PMI of rare context words (Levy, Goldberg and Dagan, 2015).
CONTEXT_SMOOTHING = 0.75
# Gram matrix eigenvalues below this fraction of the largest are treated as rounding error.
ZERO_TOLERANCE = 1e-12


def train_word_vectors(
    sentences: DataFrame, dimensions: int, window: int, min_count: int, seed: int
) -> DataFrame:
    """Return each `word` with its count `n` and a unit-length `embedding`.

    `sentences` must have a `words` array column with the tokens in reading order. Words that occur
    fewer than `min_count` times get no embedding but are still used as context words.
    """
    tokens = sentences.select(F.explode("words").alias("word"))
    word_counts = tokens.groupBy("word").agg(F.count("*").alias("n"))
    vocabulary, vocab_size = number_rows(word_counts, [F.desc("n"), "word"], "id")
    frequent_words = vocabulary.filter(F.col("n") >= min_count)
    frequent_words = frequent_words.withColumn(
        "draw", random_sort_key("word", seed, "direction")
    )
    ppmi_matrix = SparseMatrix(
        positive_pmi(sentences, vocabulary, window, min_count), vocab_size
    )

    def generate_random_vectors(word_seeds: np.ndarray) -> np.ndarray:
        return (
            derive_random_bits(word_seeds[:, None], np.arange(dimensions)) / 2**15 - 1
        )

    def initialize_vectors(block: Block) -> Iterator[list[np.ndarray]]:
        yield [block["id"], generate_random_vectors(block["draw"])]

    # Power iteration moves random vectors towards the top singular vectors (Halko et al., 2011).
    projected = map_blocks(
        frequent_words.select("id", "draw"), initialize_vectors, VECTOR_SCHEMA
    )
    for _ in range(2):
        basis, projected = ppmi_matrix.round_trip(projected, dimensions)
    basis_transform = _orthonormalising_transform(basis, dimensions)

    def compute_embeddings(batch: pa.RecordBatch) -> Iterator[list]:
        vectors = np.zeros((len(batch), dimensions))
        projections = batch["vector"].flatten().to_numpy().reshape(-1, dimensions)
        vectors[batch["vector"].is_valid().to_numpy(False)] = (
            projections @ basis_transform
        )
        # Fall back to a random vector for words that aren't associated with any context word.
        is_zero = np.linalg.norm(vectors, axis=1) < 1e-6
        vectors[is_zero] = generate_random_vectors(batch["draw"].to_numpy()[is_zero])
        yield [
            batch["word"],
            batch["n"],
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
        ]

    joined = frequent_words.join(projected, "id", "left")
    return map_batches(
        joined, compute_embeddings, "word string, n bigint, embedding array<float>"
    )


def positive_pmi(
    sentences: DataFrame, vocabulary: DataFrame, window: int, min_count: int
) -> DataFrame:
    """Return the positive PMI `value` per frequent word id `row` and context word id `column`."""
    offsets = [offset for offset in range(-window, window + 1) if offset]
    context_words = F.array(
        *[F.get("words", F.col("position") + offset) for offset in offsets]
    )
    tokens = sentences.select("words", F.posexplode("words").alias("position", "word"))
    pairs = tokens.select("word", F.explode(context_words).alias("neighbor")).dropna()
    pair_counts = stage(pairs.groupBy("word", "neighbor").count())
    # Co-occurrence is symmetric, so a word's row total is also its column total.
    totals = pair_counts.groupBy("word").agg(F.sum("count").alias("pairs"))
    totals = stage(totals.join(vocabulary, "word"))
    smoothed_count = F.pow("pairs", CONTEXT_SMOOTHING)
    context_prob = smoothed_count / (totals.agg(F.sum(smoothed_count)).first()[0] or 1)
    rows = totals.filter(F.col("n") >= min_count).select(
        "word", F.col("id").alias("row"), "pairs"
    )
    columns = totals.select("word", "id", context_prob, "n").toDF(
        "neighbor", "column", "chance", "n"
    )
    cells = join_skewed(
        join_skewed(pair_counts, rows, "word", "pairs"), columns, "neighbor", "n"
    )
    pmi = cells.selectExpr("row", "column", "ln(count / pairs / chance) AS value")
    return pmi.filter("value > 0")


def _orthonormalising_transform(basis: DataFrame, dimensions: int) -> np.ndarray:
    """Return the matrix that orthonormalises the basis columns, zeroing degenerate directions."""
    gram = aggregate_blocks(
        basis, lambda block: block["vector"].T.astype(float) @ block["vector"]
    )
    eigvals, eigvecs = np.linalg.eigh(
        np.zeros((dimensions, dimensions)) if gram is None else gram
    )
    return eigvecs / np.sqrt(
        np.where(eigvals > ZERO_TOLERANCE * eigvals.max(), eigvals, np.inf)
    )
