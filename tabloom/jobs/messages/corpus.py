"""Load tokenized SMS messages and the lexicon's stop words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.text import words
from tabloom.plans.materialize import stage
from tabloom.sources.tables import read_table

LABELS = ("ham", "spam")


def read_messages(
    spark: SparkSession, data_dir: str, labelled_only: bool = False
) -> DataFrame:
    """Materialize the result of `tokenize_messages` so repeated reads tokenize only once."""
    return stage(tokenize_messages(spark, data_dir, labelled_only))


def tokenize_messages(
    spark: SparkSession, data_dir: str, labelled_only: bool = False
) -> DataFrame:
    """Return deduplicated messages with their `sms_type` and a `words` array of all tokens."""
    messages = read_table(spark, data_dir, "sms_messages").drop("received_at")
    if labelled_only:
        messages = messages.filter(F.col("sms_type").isin(*LABELS))
    return messages.distinct().withColumn("words", words("body")).drop("body")


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicon's stop words as a single `word` column."""
    return read_table(spark, data_dir, "lexicon").filter("is_stop").select("word")
