"""Apply pretrained word embeddings: normalisation, document vectors and cosine similarity."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabloom.plans.blocks import Block, map_batches, map_blocks, to_block
from tabloom.plans.materialize import (
    MAX_BROADCAST_BYTES,
    MAX_POPULAR_KEYS,
    broadcast_if_small,
)
from tabloom.plans.sparse import weighted_segment_sums

# A mean of unit vectors with a norm below this is zero up to rounding error.
ZERO_NORM_TOLERANCE = 1e-14
# Salt the join to avoid skew: replicate a word's vector once per this many occurrences.
OCCURRENCES_PER_COPY = 10_000


def unit_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """Return each `word` with its L2-normalised `vector`.

    Embeddings are dropped unless they have exactly `dimensions` finite values, not all zero.
    """
    return map_blocks(
        _filter_by_dimensions(embeddings, dimensions),
        _normalize,
        "word string, vector array<double>",
    )


def lookup_word_vectors(
    embeddings: DataFrame, words: Sequence[str], dimensions: int
) -> dict[str, np.ndarray]:
    """Collect the unit vectors of a few words in input order, skipping missing or invalid ones."""
    vectors_by_word = dict(
        unit_vectors(
            embeddings.filter(F.col("word").isin(*words)), dimensions
        ).collect()
    )
    return {
        word: np.array(vectors_by_word[word])
        for word in words
        if word in vectors_by_word
    }


def word_cosine_similarities(
    embeddings: DataFrame, targets: Sequence[np.ndarray], dimensions: int
) -> DataFrame:
    """Return each `word` with a valid embedding and its `cosines` to the unit-length targets."""

    def compute_similarities(block: Block) -> Iterator[list[np.ndarray]]:
        for words, vectors in _normalize(block):
            yield [words, _cosine_similarities(vectors, targets)]

    return map_blocks(
        _filter_by_dimensions(embeddings, dimensions),
        compute_similarities,
        "word string, cosines array<double>",
    )


def document_vectors(
    documents: DataFrame,
    key: str,
    embeddings: DataFrame,
    dimensions: int,
    targets: Sequence[np.ndarray] = (),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's mean word `vector` and its `cosines` to the targets.

    Word vectors are L2-normalised first, and `n_known` counts the in-vocabulary words averaged. A
    document with none gets a zero vector and NaN cosines. Embeddings that fit within
    `max_broadcast_bytes` are broadcast to avoid shuffling the documents; larger ones are joined to
    the tokens.
    """
    vectors = unit_vectors(embeddings, dimensions)
    estimated_bytes = (
        embeddings.agg(F.sum(8 * dimensions + F.octet_length("word"))).first()[0] or 0
    )
    if estimated_bytes <= max_broadcast_bytes and len(table := vectors.toArrow()):
        sc = documents.sparkSession.sparkContext
        broadcast_vectors = sc.broadcast(
            (table["word"].combine_chunks(), to_block(table)["vector"])
        )
        input_df, get_means = documents.select(key, "words"), partial(
            _mean_vectors_via_broadcast, broadcast_vectors
        )
    else:
        input_df, get_means = (
            _mean_vectors_via_join(documents, key, vectors, dimensions),
            _read_means,
        )

    def embed_documents(batch: pa.RecordBatch) -> Iterator[list]:
        counts, means = get_means(batch)
        yield [
            batch[key],
            counts,
            means.astype(np.float32),
            _cosine_similarities(means, targets),
        ]

    output_fields = StructType.fromDDL(
        "n_known bigint, vector array<float>, cosines array<double>"
    )
    return map_batches(
        input_df, embed_documents, StructType([input_df.schema[key], *output_fields])
    )


def _filter_by_dimensions(embeddings: DataFrame, dimensions: int) -> DataFrame:
    return embeddings.filter(F.size("embedding") == dimensions).select(
        "word", "embedding"
    )


def _normalize(block: Block) -> Iterator[list[np.ndarray]]:
    vectors = block["embedding"].astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    is_valid = np.isfinite(norms) & (norms > 0)
    yield [block["word"][is_valid], vectors[is_valid] / norms[is_valid, None]]


def _cosine_similarities(
    vectors: np.ndarray, targets: Sequence[np.ndarray]
) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    dot_products = np.einsum(
        "ij,tj->it", vectors, np.reshape(targets, (-1, vectors.shape[1]))
    )
    return np.clip(
        dot_products / np.where(norms > ZERO_NORM_TOLERANCE, norms, np.nan), -1, 1
    )


def _mean_vectors_via_broadcast(
    shared: Broadcast, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    vocabulary, matrix = shared.value
    word_ids = (
        pc.index_in(batch["words"].flatten(), vocabulary).fill_null(-1).to_numpy()
    )
    doc_ids = pc.list_parent_indices(batch["words"]).to_numpy()[word_ids >= 0]
    counts = np.bincount(doc_ids, minlength=len(batch))
    sums = weighted_segment_sums(
        doc_ids, word_ids[word_ids >= 0], np.ones(len(doc_ids)), matrix, len(batch)
    )
    return counts, np.divide(sums, np.maximum(counts, 1)[:, None], out=sums)


def _mean_vectors_via_join(
    documents: DataFrame, key: str, vectors: DataFrame, dimensions: int
) -> DataFrame:
    tokens = documents.select(key, F.explode("words").alias("word"))
    salt_counts = tokens.groupBy("word").agg(
        F.ceil(F.count("*") / OCCURRENCES_PER_COPY).alias("copies")
    )
    skewed_words = salt_counts.filter("copies > 1").orderBy(F.desc("copies"), "word")
    hot_keys = broadcast_if_small(skewed_words.limit(MAX_POPULAR_KEYS))
    tokens = tokens.join(hot_keys, "word", "left").fillna(1, "copies")
    vectors = vectors.join(hot_keys, "word", "left").fillna(1, "copies")
    salted_vectors = vectors.select(
        "word",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"),
        array_to_vector(F.col("vector")).alias("vector"),
    )
    means = (
        tokens.withColumn("copy", F.pmod(F.xxhash64(key), "copies"))
        .join(salted_vectors.hint("merge"), ["word", "copy"])
        .groupBy(key)
        .agg(
            F.count("*").alias("n_known"),
            Summarizer.mean(F.col("vector")).alias("mean"),
        )
        .withColumn("mean", vector_to_array(F.col("mean")))
    )
    return documents.join(means, key, "left").select(
        key,
        F.coalesce("n_known", F.lit(0)).alias("n_known"),
        F.coalesce("mean", F.array_repeat(F.lit(0.0), dimensions)).alias("mean"),
    )


def _read_means(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    block = to_block(batch)
    return block["n_known"], block["mean"]
