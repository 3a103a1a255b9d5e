"""Test the loan default models for output consistency and performance on held-out data."""

import numpy as np
import pytest

from tabloom.jobs import credit
from tabloom.models.trees.forest import Forest
from tabloom.sources.runs import Run
from tabloom.sources.tables import read_table
from tests.support import area_under_curve, frame, kappa

OPPOSITE_LABEL = {"yes": "no", "no": "yes"}


@pytest.fixture(scope="module")
def labelled(sample):
    return int(sample.frame("loans").defaulted.isin(OPPOSITE_LABEL).sum())


def holdout_auc(result, score_col="prob_yes"):
    test = result[result.subset == "test"]
    assert len(result) - len(test) == len(result) * 9 // 10
    assert (result.predicted.isin(["yes", 1]) == (result[score_col] > 0.5)).all()
    return area_under_curve(test.actual.isin(["yes", 1]), test[score_col])


def check_best_candidate(
    result, num_resamples=10, scores_col="fold_scores", mean_col="mean_score"
):
    assert (result[scores_col].map(len) == num_resamples).all()
    assert np.allclose(result[scores_col].map(np.mean), result[mean_col])
    assert list(result.index[result.is_best]) == [result[mean_col].idxmax()]
    return result[result.is_best].iloc[0]


def test_decision_tree_predicts_training_default_rate_per_leaf(
    spark, sample, labelled, output
):
    result = frame(
        credit.credit_decision_tree(spark, sample.folder, output_dir=output), "loan_id"
    )
    train = result[result.subset == "train"]
    leaf_default_rates = (train.actual == "yes").groupby(train.leaf_id).mean()
    assert len(result) == labelled
    assert (result.prob_yes == result.leaf_id.map(leaf_default_rates)).all()
    assert holdout_auc(result) >= 0.68
    nodes = frame(
        Run.latest(spark, "credit_decision_tree", output).read("nodes"), "node_id"
    )
    assert (
        nodes["size"][nodes.is_leaf].to_dict() == train.leaf_id.value_counts().to_dict()
    )
    assert list(nodes.groupby("parent_id")["size"].sum()) == list(
        nodes["size"][~nodes.is_leaf]
    )


def test_saved_forest_scores_loans_without_ids_or_labels(spark, sample, output):
    result = frame(
        credit.credit_random_forest(spark, sample.folder, output_dir=output), "loan_id"
    )
    assert holdout_auc(result) >= 0.76
    forest = Run.latest(spark, "credit_random_forest", output).load_model(
        "forest", Forest
    )
    new_loans_df = read_table(spark, sample.folder, "loans").withColumnRenamed(
        "loan_id", "no"
    )
    votes = frame(forest.with_votes(new_loans_df.drop("defaulted"), ["no"]), "no")
    assert (votes["mean"][result.index] == result.prob_yes).all()


def test_saved_model_scores_new_loans_with_nulls_and_unseen_levels(
    spark, sample, built, output
):
    scored_df = credit.credit_new_loan_scoring(spark, sample.folder, output_dir=output)
    scored = frame(scored_df, "loan_id")
    loans = sample.frame("loans").set_index("loan_id")
    labels = loans.defaulted[loans.defaulted.isin(OPPOSITE_LABEL)]
    assert set(scored.index) == set(loans.index) - set(labels.index)
    assert scored.prob_yes.mean() == pytest.approx((labels == "yes").mean(), abs=0.1)
    prob_by_balance = scored.prob_yes.groupby(loans.checking_balance).mean()
    assert prob_by_balance["overdrawn"] >= prob_by_balance["unknown"] + 0.2

    loan_id = scored.index[scored.n_missing == 0][0]
    loan = next(row for row in sample.rows("loans") if row["loan_id"] == loan_id)
    overrides = {
        "loan_id": -1,
        "job": "astronaut",
        "purpose": "",
        "phone": None,
        "age": None,
    }
    built.write("loans", [loan, loan | overrides])
    model_path = Run.latest(spark, "credit_new_loan_scoring", output).path("model")
    rescored = frame(
        credit.credit_new_loan_scoring(spark, built.folder, model_path=model_path),
        "loan_id",
    )
    assert (
        rescored.prob_yes[loan_id] == scored.prob_yes[loan_id]
        and 0 < rescored.prob_yes[-1] < 1
    )
    assert rescored[["n_missing", "n_unseen"]].to_numpy().tolist() == [[2, 2], [0, 0]]


def test_boosted_trees_do_not_leak_test_labels(spark, sample, built):
    result = frame(credit.credit_boosted_trees(spark, sample.folder), "loan_id")
    assert holdout_auc(result) >= 0.75
    test_ids = set(result.index[result.subset == "test"])
    rows = sample.rows("loans")[::-1]
    built.write(
        "loans",
        [
            (
                r | {"defaulted": OPPOSITE_LABEL[r["defaulted"]]}
                if r["loan_id"] in test_ids
                else r
            )
            for r in rows
        ],
    )
    assert frame(
        credit.credit_boosted_trees(spark, built.folder), "loan_id"
    ).prob_yes.equals(result.prob_yes)


def test_gradient_boosting_training_loss_decreases(spark, sample, output):
    result_df = credit.credit_gradient_boosting(
        spark, sample.folder, trees=30, output_dir=output
    )
    assert holdout_auc(frame(result_df, "loan_id"), "prob_default") >= 0.74
    losses = frame(
        Run.latest(spark, "credit_gradient_boosting", output).read("training_loss"),
        "trees",
    )
    assert (
        list(losses.index) == [10, 20, 30] and losses.log_loss.is_monotonic_decreasing
    )


def test_forest_from_csv_preserves_all_loans(spark, odd):
    result = credit.credit_forest_from_csv(spark, odd.folder).first()
    loans = odd.frame("loans")
    labelled_loans = loans[loans.defaulted.isin(OPPOSITE_LABEL)]
    assert result[:3] == (len(loans), len(labelled_loans), labelled_loans.amount.sum())
    assert result.n_train + result.n_test == len(labelled_loans)
    assert result.n_train == pytest.approx(
        0.75 * len(labelled_loans), abs=2.5 * len(labelled_loans) ** 0.5
    )
    assert result.auc >= 0.76


def test_forest_from_csv_with_single_class_and_null_columns_has_null_auc(
    spark, tiny, built
):
    overrides = {"defaulted": "no", "amount": None, "job": None}
    built.write("loans", [loan | overrides for loan in tiny.rows("loans")])
    assert credit.credit_forest_from_csv(spark, built.folder).first().auc is None


def test_feature_importances_are_ranked_and_sum_to_one(spark, sample):
    result = frame(
        credit.credit_forest_importance(spark, sample.folder), "importance_rank"
    )
    assert (
        list(result.index) == list(range(1, 17))
        and result.importance.is_monotonic_decreasing
    )
    assert result.importance.sum() == pytest.approx(1)
    assert "checking_balance" in set(result.feature[:3]) and "phone" in set(
        result.feature[8:]
    )


def test_out_of_bag_votes_use_about_a_third_of_trees(spark, sample):
    result = frame(
        credit.credit_forest_out_of_bag(spark, sample.folder, trees=100), "loan_id"
    )
    assert result.oob_trees.mean() == pytest.approx(100 / np.e, abs=0.5)
    assert (
        (result.predicted == "yes") == (2 * result.votes_yes > result.oob_trees)
    ).all()
    assert 0.28 <= kappa(result.actual, result.predicted) <= 0.65


def test_bagged_trees_training_kappa_exceeds_cv_kappa(spark, sample):
    result = frame(credit.credit_bagged_trees(spark, sample.folder), "loan_id")
    assert ((result.predicted == "yes") == (result.votes_yes >= 13)).all()
    assert np.ptp(result.fold.value_counts()) <= 1
    assert (
        0.35
        <= kappa(result.actual, result.cv_predicted)
        < kappa(result.actual, result.predicted)
    )


def test_adaboost_training_history(spark, sample, labelled):
    history = frame(credit.credit_adaboost(spark, sample.folder, trees=25), "round_no")
    error_rates = (history.fp + history.fn) / history.n
    assert list(history.index) == list(range(1, 26))
    assert (history[["tp", "fp", "fn", "tn"]].sum(axis=1) == labelled).all()
    assert np.allclose(history.alpha, np.arctanh(1 - 2 * history.weighted_error))
    assert history.weighted_error[1] == pytest.approx(error_rates[1], abs=1e-12)
    assert error_rates[25] <= 0.23


def test_cross_validation_excludes_held_out_fold_from_training(spark, sample, built):
    result = frame(credit.credit_tree_cross_validation(spark, sample.folder), "loan_id")
    assert result.fold.count() == result.prob_yes.count() == len(result) * 9 // 10
    fold_aucs = [
        area_under_curve(f.actual == "yes", f.prob_yes)
        for _, f in result.groupby("fold")
    ]
    assert len(fold_aucs) == 10 and 0.7 <= np.mean(fold_aucs) <= 0.92
    held_out_ids = result.index[result.fold == 3]
    perturbed_ids = set(held_out_ids[::2])
    control_ids = held_out_ids[1::2]
    overrides = {"defaulted": "yes", "amount": 1, "age": 99}
    built.write(
        "loans",
        [
            r | overrides if r["loan_id"] in perturbed_ids else r
            for r in sample.rows("loans")
        ],
    )
    perturbed_result = frame(
        credit.credit_tree_cross_validation(spark, built.folder), "loan_id"
    )
    assert perturbed_result.prob_yes[control_ids].equals(result.prob_yes[control_ids])


def test_fold_kappas(spark, sample, labelled):
    folds = frame(credit.credit_fold_kappa(spark, sample.folder), "fold")
    assert folds[["tp", "fp", "fn", "tn"]].sum().sum() == folds.n[1] == labelled
    assert np.ptp(folds.tp + folds.fn) <= 1
    assert (folds.mean_kappa[1], folds.sd_kappa[1]) == pytest.approx(
        (folds.kappa.mean(), folds.kappa.std())
    )
    assert 0.3 <= folds.mean_kappa[1] <= 0.65


def test_tree_grid_search(spark, sample):
    result = frame(credit.credit_tree_grid_search(spark, sample.folder), "candidate")
    assert len(result) == 64 and tuple(result.iloc[6, :3]) == (1e-10, 5, 27)
    assert check_best_candidate(result).mean_score >= 0.75
    assert (
        result.test_accuracy.count() == 1
        and check_best_candidate(result).test_accuracy >= 0.72
    )
    assert result.mean_score[13] < check_best_candidate(result).mean_score - 0.02


def test_tree_random_search(spark, sample):
    result = frame(
        credit.credit_tree_random_search(spark, sample.folder, candidates=6),
        "candidate",
    )
    assert len(result) == 6 and check_best_candidate(result).test_accuracy > 0.66
    assert result.tree_depth.between(1, 15).all() and result.min_n.between(2, 40).all()
    assert result.mean_score.between(0.66, 0.88).all()
