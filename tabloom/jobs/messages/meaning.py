"""Word embeddings: similarity of words and messages to meal terms, and embedding training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import collection_literal
from tabloom.functions.numbers import finite
from tabloom.functions.randomness import DEFAULT_SEED
from tabloom.jobs.messages.corpus import (
    read_messages,
    read_stop_words,
    tokenize_messages,
)
from tabloom.models.word_vectors import train_word_vectors
from tabloom.operators.embeddings import (
    document_vectors,
    lookup_word_vectors,
    word_cosine_similarities,
)
from tabloom.operators.terms import remove_stop_words
from tabloom.plans.materialize import checkpoint
from tabloom.sources.runs import Run
from tabloom.sources.tables import read_table

MEALS = ("breakfast", "lunch", "dinner")
EMBEDDING_DIM = 300


def word_meal_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every word's cosine similarity to each meal term, flagging the nearest one."""
    lexicon = read_table(spark, data_dir, "lexicon")
    meal_vectors = lookup_word_vectors(lexicon, MEALS, EMBEDDING_DIM)
    similarities = word_cosine_similarities(
        lexicon, list(meal_vectors.values()), EMBEDDING_DIM
    )
    nearest_index = F.array_position("cosines", F.array_max("cosines")) - 1
    return similarities.select(
        "*", F.posexplode("cosines").alias("place", "cosine")
    ).select(
        "word",
        collection_literal(list(meal_vectors), "array<string>")[F.col("place")].alias(
            "meal"
        ),
        "cosine",
        (F.col("place") == nearest_index).alias("is_nearest"),
    )


def sms_meal_similarity(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the cosine similarity of each message's mean word vector to each meal term.

    Stop words and words without a valid vector are skipped. The run saves the message vectors.
    """
    lexicon = read_table(spark, data_dir, "lexicon")
    meal_vectors = lookup_word_vectors(lexicon, MEALS, EMBEDDING_DIM)
    messages = read_messages(spark, data_dir)
    content_words = lexicon.filter(~F.col("is_stop"))
    scored = document_vectors(
        messages,
        "message_id",
        content_words,
        EMBEDDING_DIM,
        list(meal_vectors.values()),
    )
    similarity_cols = {meal: F.col("cosines")[i] for i, meal in enumerate(meal_vectors)}
    message_vectors = scored.select(
        "message_id",
        "n_known",
        *[
            finite(similarity_cols.get(meal, F.lit(None))).alias(f"sim_{meal}")
            for meal in MEALS
        ],
        F.when(F.col("n_known") > 0, F.col("vector").cast("array<float>")).alias(
            "vector"
        ),
    )
    with Run(spark, "sms_meal_similarity", output_dir) as run:
        return run.write("message_vectors", message_vectors).drop("vector")


def sms_word_embedding_training(
    spark: SparkSession,
    data_dir: str,
    *,
    window: int = 5,
    min_count: int = 5,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Train word embeddings on the messages, so words in similar contexts get similar vectors.

    Every word that occurs at least `min_count` times gets a unit vector. The lexicon's pretrained
    vectors are not used.
    """
    sentences = remove_stop_words(
        tokenize_messages(spark, data_dir),
        "message_id",
        read_stop_words(spark, data_dir),
    )
    vectors = train_word_vectors(
        checkpoint(sentences), EMBEDDING_DIM, window, min_count, seed
    )
    with Run(spark, "sms_word_embedding_training", output_dir) as run:
        return run.write("word_vectors", vectors)
