"""Naive Bayes spam filter: training, smoothing comparison and streaming inference."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.categories import is_in_levels
from tabloom.functions.text import words
from tabloom.jobs.messages.corpus import LABELS, read_messages, read_stop_words
from tabloom.models.naive_bayes import NaiveBayes
from tabloom.operators.evaluation import CONFUSION_COLUMNS
from tabloom.operators.reports import ClassificationSpec, report_classifier
from tabloom.operators.reshape import to_long
from tabloom.operators.splits import (
    held_out,
    ordered_split,
    train_test_shares,
    training,
)
from tabloom.operators.terms import Vocabulary
from tabloom.plans.concurrency import run_concurrently
from tabloom.sources.runs import Run
from tabloom.streaming.replay import stream_table
from tabloom.streaming.resends import deduplicate_stream
from tabloom.streaming.sinks import append_to_table

SPAM = ClassificationSpec(
    *LABELS, score="prob_spam", actual="actual_type", predicted="predicted_type"
)
TRAIN_FRACTION = 0.75
VOCABULARY_SIZE = 1000


def sms_spam_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    laplace: float = 1,
    vocabulary_size: int = VOCABULARY_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on the first 75% of the labelled messages, then score and classify the rest.

    Features are the presence or absence of the most frequent terms (Bernoulli naive Bayes). The run
    saves the model, the confusion matrix, the class metrics and the ROC curve.
    """
    model, test_df = _train(spark, data_dir, vocabulary_size)
    scored = SPAM.with_verdict(model.with_probability(test_df, SPAM.score, laplace))
    columns = ["message_id", SPAM.actual, SPAM.score, SPAM.predicted]
    with Run(spark, "sms_spam_filter", output_dir) as run:
        run.save_model("model", model)
        predictions = run.write("predictions", scored.select(*columns))
        report_classifier(run, predictions, SPAM)
    return predictions


def sms_smoothing_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    laplace_values: Sequence[int] = (0, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Return test metrics for each Laplace smoothing value, reusing one set of fitted counts."""
    model, test_df = _train(spark, data_dir, VOCABULARY_SIZE)
    score_exprs = {laplace: model.probability(laplace) for laplace in laplace_values}
    encoded = model.vocabulary.with_term_counts(test_df)
    scored = to_long(
        encoded, score_exprs, ["message_id", SPAM.actual], "laplace", SPAM.score
    )
    with Run(spark, "sms_smoothing_comparison", output_dir) as run:
        predictions = run.write("predictions", SPAM.with_verdict(scored))
        report_classifier(run, predictions, SPAM, by=["laplace"])
    return run.read("test_class_metrics").select(
        "laplace", *CONFUSION_COLUMNS, "accuracy"
    )


def sms_spam_stream_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Score each unlabelled message in a stream exactly once, training on the labelled ones.

    Duplicates can arrive arbitrarily late, so every scored ID stays in the state store. Pass a
    stopped run's `run_id` to resume it with its original model.
    """
    with Run(spark, "sms_spam_stream_scoring", output_dir, run_id) as run:
        if not run.has("model/_SUCCESS"):
            labelled = read_messages(spark, data_dir, labelled_only=True)
            vocabulary = Vocabulary.fit(
                labelled, read_stop_words(spark, data_dir), VOCABULARY_SIZE
            )
            is_spam = F.col("sms_type") == SPAM.positive
            run.save_model("model", NaiveBayes.fit(labelled, is_spam, vocabulary))
        messages = stream_table(run, data_dir, "sms_messages", batches)
        unlabelled = messages.filter(~is_in_levels("sms_type", LABELS)).select(
            "message_id", "body"
        )
        deduplicated = deduplicate_stream(unlabelled, ["message_id"]).withColumn(
            "words", words("body")
        )
        scored = run.load_model("model", NaiveBayes).with_probability(
            deduplicated, SPAM.score
        )
        return append_to_table(
            run, "scores", SPAM.with_verdict(scored.select("message_id", SPAM.score))
        )


def _train(
    spark: SparkSession, data_dir: str, vocabulary_size: int
) -> tuple[NaiveBayes, DataFrame]:
    """Return the fitted model and the test set. The vocabulary uses all labelled messages."""
    labelled = read_messages(spark, data_dir, labelled_only=True)
    labelled = labelled.withColumnRenamed("sms_type", SPAM.actual)
    tasks = [
        lambda: Vocabulary.fit(
            labelled, read_stop_words(spark, data_dir), vocabulary_size
        ),
        lambda: ordered_split(
            labelled, "message_id", train_test_shares(TRAIN_FRACTION)
        ),
    ]
    vocabulary, messages = run_concurrently(spark, tasks)
    return NaiveBayes.fit(training(messages), SPAM.truth(), vocabulary), held_out(
        messages
    )
