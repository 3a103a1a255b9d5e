"""Predict loan default from a sparse matrix of dummy-encoded features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.randomness import DEFAULT_SEED
from tabloom.jobs.credit import loans as credit
from tabloom.jobs.credit.loans import DEFAULT_CLASSES, PREDICTORS, SPLIT_COLUMNS
from tabloom.models.trees.sequence import Boosting
from tabloom.models.trees.sparse_boosting import SparseBoostedTrees
from tabloom.operators.sparse_coding import SparseEncoder
from tabloom.operators.splits import training
from tabloom.plans.materialize import spread, stage
from tabloom.sources.runs import Run


def credit_sparse_boosting(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = 100,
    max_depth: int = 6,
    learning_rate: float = 0.3,
    min_gain: float = 3.0,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit boosted trees on a sparse feature matrix of 90% of the loans and score every loan.

    The encoder is fitted on the training set only. No rows are dropped or imputed: each split
    learns a default direction for missing entries. Also writes the model, the matrix columns with
    their total split gain, and the test set report.
    """
    loans = credit.split_loans(spark, data_dir, seed)
    encoder = SparseEncoder.fit(training(loans), PREDICTORS)
    matrix = stage(encoder.encode(loans, SPLIT_COLUMNS))
    params = Boosting(trees, max_depth, learning_rate, min_gain=min_gain, min_leaf=20)
    model = SparseBoostedTrees.fit(
        training(matrix), "loan_id", DEFAULT_CLASSES.truth(), params, seed
    )

    gains = model.split_table(spark).groupBy("index").agg(F.sum("gain").alias("gain"))
    column_gains = encoder.columns.join(gains, "index", "left").fillna({"gain": 0.0})
    scored = model.with_probability(
        spread(matrix, "loan_id"), DEFAULT_CLASSES.score, SPLIT_COLUMNS
    )
    with Run(spark, "credit_sparse_boosting", output_dir) as run:
        run.save_model("model", model)
        run.report(matrix_columns=column_gains, training_loss=model.loss_table(spark))
        return credit.write_holdout_results(run, scored)
