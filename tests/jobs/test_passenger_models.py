"""Tests for the passenger survival tree, feature selection and feature preparation."""

import numpy as np
import pytest

from tabloom.jobs import passengers
from tabloom.sources.runs import Run
from tabloom.sources.tables import read_table
from tests.support import frame

PREDICTORS = ["pclass", "sex", "age_group"]


def squared_error(group):
    return group.survived.var(ddof=0) * len(group)


def reference_pruned_leaves(group, penalty):
    """Return the cost and leaves of the best pruned subtree, evaluating every split per node."""
    splits = [
        (group[group[name] <= value], group[group[name] > value])
        for name in PREDICTORS
        for value in sorted(set(group[name]))
    ]
    splits = [
        split for split in splits if min(map(len, split)) >= 7 and len(group) >= 20
    ]
    best = squared_error(group) + penalty, [group]
    if splits:
        best_split = min(splits, key=lambda split: sum(map(squared_error, split)))
        (left_cost, left), (right_cost, right) = (
            reference_pruned_leaves(child, penalty) for child in best_split
        )
        best = min(
            best,
            (left_cost + right_cost, left + right),
            key=lambda candidate: candidate[0],
        )
    return best


@pytest.mark.parametrize("cost_complexity", [0.01, 0.0001])
def test_survival_tree_matches_exhaustive_search(spark, odd, cost_complexity):
    tree_df = passengers.passenger_survival_tree(
        spark, odd.folder, cost_complexity=cost_complexity
    )
    result = frame(tree_df, *PREDICTORS)
    train_pdf = odd.frame("passengers").dropna(subset="pclass")
    train_pdf = train_pdf[
        train_pdf.survived.isin([0, 1])
        & np.isfinite(train_pdf.age)
        & train_pdf.sex.isin(["male", "female"])
    ]
    train_pdf = train_pdf.assign(
        age_group=np.where(train_pdf.age < 18, "Child", "Adult")
    )
    assert result.n.sum() == len(train_pdf)
    for leaf in reference_pruned_leaves(
        train_pdf, cost_complexity * squared_error(train_pdf)
    )[1]:
        for group_key, group_rows in leaf.groupby(PREDICTORS):
            expected = [len(group_rows), len(leaf), leaf.survived.mean()]
            assert result.loc[group_key].tolist() == pytest.approx(expected)


def test_feature_selection_confirms_informative_features_but_not_noise(
    spark, sample, output
):
    features_df = passengers.passenger_relevant_features(
        spark, sample.folder, max_rounds=16, output_dir=output
    )
    result = frame(features_df, "feature")
    informative = result.loc[["sex", "pclass"]]
    noise = result.loc[["passenger_id", "rand_vals"]]
    assert (informative.decision == "confirmed").all() and (
        informative.rounds == 10
    ).all()
    assert (noise.decision != "confirmed").all()
    assert informative.mean_importance.min() > noise.mean_importance.max()
    importances_df = Run.latest(spark, "passenger_relevant_features", output).read(
        "importances"
    )
    assert importances_df.count() == 12 * result.rounds.max()
