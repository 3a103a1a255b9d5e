"""Term frequencies and TF-IDF weights for SMS messages."""

from pyspark.sql import DataFrame, SparkSession

from tabloom.jobs.messages.corpus import (
    LABELS,
    read_messages,
    read_stop_words,
    tokenize_messages,
)
from tabloom.operators.terms import Vocabulary, stem_frequencies, tf_idf
from tabloom.sources.runs import Run


def sms_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each word in each message.

    Returns one row per message and word. Stop words are removed and resent messages are
    deduplicated.
    """
    return tf_idf(
        tokenize_messages(spark, data_dir),
        "message_id",
        read_stop_words(spark, data_dir),
    )


def sms_document_term_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary_size: int = 1000,
    output_dir: str | None = None,
) -> DataFrame:
    """Encode each message as a sparse TF-IDF vector and save the vocabulary to encode new ones."""
    messages = read_messages(spark, data_dir)
    vocabulary = Vocabulary.fit(
        messages, read_stop_words(spark, data_dir), vocabulary_size
    )
    with Run(spark, "sms_document_term_matrix", output_dir) as run:
        run.save_model("vocabulary", vocabulary)
        run.report(terms=vocabulary.table(spark))
        return vocabulary.with_tf_idf(messages).select(
            "message_id", "term_ids", "weights"
        )


def sms_class_word_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stem frequencies for ham and spam, as input for per-class word clouds."""
    messages = read_messages(spark, data_dir, labelled_only=True)
    return stem_frequencies(
        messages, "sms_type", LABELS, read_stop_words(spark, data_dir)
    )
