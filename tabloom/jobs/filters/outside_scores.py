"""Join an external model's score file, which has no ids, to the logged scores by row position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.numbers import null_if_out_of_range
from tabloom.jobs.filters.score_log import LABELS, SPAM, deduplicate_cases
from tabloom.operators.evaluation import ScoreRanking
from tabloom.operators.reshape import to_long
from tabloom.operators.rows import join_by_position, filter_by_mask, slice_rows
from tabloom.sources.csv_files import read_csv, with_file_order
from tabloom.sources.runs import Run


def filter_paired_cases(log: DataFrame, model: str, other_model: str) -> DataFrame:
    """Return the deduplicated rows of `model` for cases also logged for `other_model`."""
    model_log, other_log = (
        log.filter(F.col("model") == name) for name in (model, other_model)
    )
    return deduplicate_cases(model_log, SPAM.score).join(other_log, "case_id", "semi")


def merge_score_file(
    log: DataFrame,
    score_path: str,
    *,
    positions: Sequence[int] = range(1, 7),
    drop_positions: bool = False,
    mask_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Join `p_spam` from the knn filter's CSV file by position to the cases both filters logged.

    Cases are ordered by id and part files by name; a row count mismatch raises an error. The result
    has both filters' ham probabilities, null where a score is not in [0, 1].

    The run also reports their ROC curves and AUC, an `extract` that keeps or drops the rows at
    `positions`, and the `picked` cases: those selected by the single-column TRUE/FALSE mask at
    `mask_path`, or by default those whose score in the file is missing or invalid.
    """
    spark = log.sparkSession
    scores = with_file_order(read_csv(spark, score_path, "d"))
    joined = join_by_position(
        filter_paired_cases(log, "bayes", "knn"), ["case_id"], scores, ["file_order"]
    )
    score_columns = {"bayes_p_ham": SPAM.score, "knn_p_ham": "p_spam"}
    ham_probs = [
        (1 - null_if_out_of_range(p_spam, 0, 1)).alias(name)
        for name, p_spam in score_columns.items()
    ]
    with Run(spark, "filter_score_file_merge", output_dir) as run:
        merged = run.write(
            "merged", joined.select("case_id", "row_no", SPAM.actual, *ham_probs)
        )
        if mask_path is None:
            mask = scores.select(
                null_if_out_of_range("p_spam", 0, 1).isNull(), "file_order"
            )
        else:
            mask = with_file_order(read_csv(spark, mask_path, "l"))
        labelled = merged.filter(F.col(SPAM.actual).isin(*LABELS))
        long_df = to_long(
            labelled, {name: F.col(name) for name in score_columns}, [SPAM.actual]
        )
        ranking = ScoreRanking(long_df, ~SPAM.truth(), "value", ["variable"])
        run.report(
            roc_curve=ranking.roc_curve(),
            auc=ranking.auc(),
            extract=slice_rows(merged, ["case_id"], positions, drop_positions),
            picked=filter_by_mask(
                merged, ["case_id"], mask.toDF("is_kept", "place"), ["place"]
            ),
        )
    return merged
