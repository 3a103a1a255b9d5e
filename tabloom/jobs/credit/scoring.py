"""Score unlabelled loans with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import collection_literal
from tabloom.functions.numbers import indicator
from tabloom.functions.randomness import DEFAULT_SEED
from tabloom.jobs.credit.boosting import SMALL_BOOSTING_PARAMS, fit_and_save
from tabloom.jobs.credit.loans import DEFAULT_CLASSES, has_label, read_labelled_loans
from tabloom.models.trees.ensembles import BoostedTrees
from tabloom.models.trees.training import MAX_BINS
from tabloom.sources.model_store import load_model
from tabloom.sources.runs import Run
from tabloom.sources.tables import read_table


def credit_new_loan_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    max_bins: int = MAX_BINS,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the default probability of each unlabelled loan using a saved boosted model.

    If `model_path` is not given, a ten-tree model is first fitted on the labelled loans and saved.
    """
    new_loans = read_table(spark, data_dir, "loans").filter(~has_label())
    with Run(spark, "credit_new_loan_scoring", output_dir) as run:
        if model_path is None:
            fit_and_save(
                run,
                read_labelled_loans(spark, data_dir),
                SMALL_BOOSTING_PARAMS,
                seed,
                max_bins,
            )
            model = run.load_model("model", BoostedTrees)
        else:
            model = load_model(spark, BoostedTrees, model_path)
        output_cols = [
            "loan_id",
            "defaulted",
            "n_missing",
            "n_unseen",
            DEFAULT_CLASSES.score,
            "predicted",
        ]
        return run.write(
            "scored_loans", score_loans(model, new_loans).select(*output_cols)
        )


def score_loans(model: BoostedTrees, loans: DataFrame) -> DataFrame:
    """Add each loan's default probability and predicted class. Inference only; needs no label.

    `n_missing` counts the loan's null predictors and `n_unseen` counts its category levels not
    seen in training. Higher counts indicate a less reliable score.
    """
    predictors = model.questions.predictors
    missing_flags = [F.isnull(predictor.name) for predictor in predictors]
    unseen_flags = [
        F.isnotnull(predictor.name)
        & ~F.array_contains(
            collection_literal(predictor.levels, "array<string>"), F.col(predictor.name)
        )
        for predictor in predictors
        if predictor.is_category
    ]
    n_missing, n_unseen = (
        sum(map(indicator, flags), F.lit(0)) for flags in (missing_flags, unseen_flags)
    )
    with_counts = loans.withColumns({"n_missing": n_missing, "n_unseen": n_unseen})
    return DEFAULT_CLASSES.with_verdict(
        model.with_probability(with_counts, DEFAULT_CLASSES.score, with_counts.columns)
    )
