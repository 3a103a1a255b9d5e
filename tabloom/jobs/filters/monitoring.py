"""Monitor daily spam filter performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.jobs.filters.score_log import (
    SPAM,
    has_valid_score,
    has_valid_prediction,
    deduplicate_cases,
    scored_on,
)
from tabloom.operators.evaluation import (
    CONFUSION_COLUMNS,
    approximate_auc,
    with_class_metrics,
)
from tabloom.sources.runs import Run
from tabloom.sources.tables import read_table
from tabloom.streaming.replay import stream_table
from tabloom.streaming.resends import deduplicate_stream
from tabloom.streaming.sinks import upsert_by_day


def filter_daily_auc_approx(
    spark: SparkSession, data_dir: str, *, max_error: float = 0.005
) -> DataFrame:
    """Approximate each filter's daily AUC within `max_error`, using sketches instead of ranking."""
    log = read_table(spark, data_dir, "filter_scores")
    valid_rows = log.filter(has_valid_score() & F.col("scored_at").isNotNull())
    scores = deduplicate_cases(valid_rows, SPAM.score, scored_on())
    auc_df = approximate_auc(
        scores, SPAM.truth(), SPAM.score, ["model", "scored_on"], max_error
    )
    return auc_df.withColumnsRenamed({"n_positive": "n_spam", "n_negative": "n_ham"})


def filter_daily_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Upsert each filter's daily confusion counts, accuracy and kappa from a stream.

    Cases are deduplicated and counted by event date however late they arrive, so there is no
    watermark and every key stays in the state store. Pass a stopped run's `run_id` to resume it.
    """

    def with_metrics(counts: DataFrame) -> DataFrame:
        daily_counts = counts.select("model", "scored_on", *CONFUSION_COLUMNS)
        return with_class_metrics(daily_counts, ["accuracy", "kappa"])

    with Run(spark, "filter_daily_metrics_stream", output_dir, run_id) as run:
        cases = (
            stream_table(run, data_dir, "filter_scores", batches)
            .filter(has_valid_prediction() & F.col("scored_at").isNotNull())
            .select("case_id", "model", scored_on(), SPAM.actual, SPAM.predicted)
        )
        counts = SPAM.counts(
            deduplicate_stream(cases, ["case_id", "model"]), ["model", "scored_on"]
        )
        return upsert_by_day(
            run, "daily_metrics", counts, "scored_on", ["model"], with_metrics
        )
