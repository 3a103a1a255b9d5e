"""Model the strength of concrete from its mixture and age."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.randomness import DEFAULT_SEED
from tabloom.jobs.ingest.layouts import CONCRETE_FIELDS, load_valid_lines
from tabloom.models.neural import Architecture, fit_networks, with_predictions
from tabloom.operators.evaluation import regression_metrics
from tabloom.operators.reshape import to_long
from tabloom.operators.scaling import Scaler
from tabloom.operators.splits import (
    held_out,
    ordered_split,
    train_test_shares,
    training,
)
from tabloom.sources.runs import Run

PREDICTORS = [name for name in CONCRETE_FIELDS if name != "strength"]
TRAIN_FRACTION = Fraction(773, 1030)
NETWORKS = {
    "predicted_one": Architecture(hidden_units=1),
    "predicted_five": Architecture(hidden_units=5, penalty=0.1),
}


def concrete_neural_network(
    spark: SparkSession,
    data_dir: str,
    *,
    max_iterations: int = 100,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the strength of holdout mixtures using networks with one and five hidden units.

    Both are trained on the first rows in `line_id` order. The run stores their weights and test
    errors.
    """
    with Run(spark, "concrete_neural_network", output_dir) as run:
        complete_rows = load_valid_lines(run, data_dir, "concrete").dropna()
        mixtures = ordered_split(
            complete_rows, "line_id", train_test_shares(TRAIN_FRACTION)
        )
        scaler = Scaler.fit(complete_rows, PREDICTORS)
        networks = fit_networks(
            training(mixtures),
            "line_id",
            "strength",
            scaler,
            NETWORKS,
            max_iterations,
            seed,
        )
        run.save_model("networks", networks)
        scored = with_predictions(held_out(mixtures), networks, ["line_id", "strength"])
        predictions = run.write("predictions", scored)
        long_df = to_long(
            predictions,
            {name: F.col(name) for name in networks},
            ["strength"],
            "network",
        )
        run.report(
            test_errors=regression_metrics(long_df, "strength", "value", ["network"])
        )
    return predictions
