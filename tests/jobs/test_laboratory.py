"""Evaluate the wine, concrete, mushroom and letter models on held-out data."""

import numpy as np
import pytest

from tabloom.jobs import laboratory, letters
from tabloom.jobs.laboratory.wine import PREDICTORS
from tabloom.sources.runs import Run
from tests.support import frame


def parsed_lines(spark, job_name, output, folder):
    lines = frame(
        Run.latest(spark, job_name, output).read(f"{folder}_lines"), "line_id"
    )
    return lines[lines.status == "ok"].drop(columns="raw_line")


def error_ratio(result):
    train = result[result.subset == "train"]
    test = result[result.subset == "test"]
    assert (
        len(train) == len(result) * 3750 // 4898
        and train.index.max() < test.index.min()
    )
    baseline_mae = (train.quality.mean() - test.quality).abs().mean()
    return (test.predicted - test.quality).abs().mean() / baseline_mae


def test_regression_tree_predicts_leaf_means(spark, sample):
    result = frame(laboratory.wine_regression_tree(spark, sample.folder), "line_id")
    quality_by_leaf = result[result.subset == "train"].groupby("leaf_id").quality
    assert np.allclose(
        result.predicted, result.leaf_id.map(quality_by_leaf.mean()), rtol=1e-14
    )
    assert quality_by_leaf.size().min() >= 7 and error_ratio(result) <= 0.8


def test_model_tree_matches_least_squares_fit_per_rule(spark, sample, output):
    result = frame(
        laboratory.wine_model_tree(spark, sample.folder, output_dir=output), "line_id"
    )
    design_matrix = parsed_lines(spark, "wine_model_tree", output, "whitewines")[
        PREDICTORS
    ].assign(one=1)
    for _, rule_rows in result.groupby("rule_id"):
        train = rule_rows[rule_rows.subset == "train"]
        coefficients = np.linalg.lstsq(design_matrix.loc[train.index], train.quality)[0]
        assert np.allclose(
            rule_rows.predicted, design_matrix.loc[rule_rows.index] @ coefficients
        )
    assert result.rule_id.nunique() >= 2 and error_ratio(result) <= 0.72


def test_all_wine_models_beat_mean_baseline(spark, sample):
    result = frame(
        laboratory.wine_model_comparison(spark, sample.folder), "color", "model"
    )
    assert (
        len(result) == 4
        and (result.n_train == (result.n_train + result.n_test) * 3 // 4).all()
    )
    assert ((result.mae < result.baseline_mae) & (result.mae <= result.rmse)).all()


@pytest.mark.parametrize("choice", [{"color": "rosé"}, {"model": "forest"}])
def test_model_comparison_rejects_unknown_color_or_model(spark, tiny, choice):
    with pytest.raises(ValueError, match="unknown"):
        laboratory.wine_model_comparison(spark, tiny.folder, **choice)


def test_quality_correlations(spark, odd, output):
    result_df = laboratory.wine_quality_correlations(
        spark, odd.folder, output_dir=output
    )
    wines = parsed_lines(spark, "wine_quality_correlations", output, "redwines")
    expected = wines[PREDICTORS].corrwith(wines.quality).to_dict()
    assert frame(result_df, "color", "variable").correlation[
        "red"
    ].to_dict() == pytest.approx(expected)


def test_five_hidden_units_outperform_one(spark, sample):
    result = frame(
        laboratory.concrete_neural_network(spark, sample.folder, max_iterations=30),
        "line_id",
    )
    _, one_unit_corr, five_unit_corr = result.corr().strength
    assert 0.8 <= one_unit_corr < five_unit_corr and five_unit_corr >= 0.92


@pytest.mark.parametrize(("max_rules", "accuracy"), [(100, 0.98), (4, 0.7)])
def test_applying_mushroom_rules_reproduces_reported_counts(
    spark, sample, output, max_rules, accuracy
):
    rules_df = laboratory.mushroom_rule_learner(
        spark, sample.folder, max_rules=max_rules, output_dir=output
    )
    rules = frame(rules_df, "rule_no")
    remaining = parsed_lines(
        spark, "mushroom_rule_learner", output, "mushrooms"
    ).fillna("NA")
    remaining = remaining[remaining.type.isin(["edible", "poisonous"])]
    assert len(rules) <= max_rules and rules.n_correct.sum() >= accuracy * len(
        remaining
    )
    assert list(rules.index[rules.conditions.map(len) == 0]) == [len(rules)]
    for rule in rules.itertuples():
        covered = remaining
        for field, value in (condition.split("=") for condition in rule.conditions):
            covered = covered[covered[field] == value]
        assert (len(covered), (covered.type == rule.predicted_type).sum()) == (
            rule.n_covered,
            rule.n_correct,
        )
        remaining = remaining.drop(covered.index)


@pytest.mark.parametrize(
    ("job", "accuracy"),
    [(letters.letter_svm_linear, 0.65), (letters.letter_svm_rbf, 0.85)],
)
def test_letter_svm_meets_accuracy_threshold(spark, sample, output, job, accuracy):
    result = frame(job(spark, sample.folder, output_dir=output), "glyph_id")
    ids = sorted(sample.frame("glyphs").dropna().glyph_id)
    assert list(result.index) == ids[len(ids) * 4 // 5 :]
    assert result.agrees.mean() >= accuracy
    confusion = frame(
        Run.latest(spark, job.__name__, output).read("letter_table"),
        "actual",
        "predicted",
    )
    assert len(confusion) == 26 * 26
    assert (
        confusion.n[confusion.n > 0].to_dict()
        == result.value_counts(["letter", "predicted"]).to_dict()
    )


def test_cost_sweep_flags_all_best_costs(spark, sample, output):
    result_df = letters.letter_svm_cost_sweep(
        spark, sample.folder, costs=[1, 10, 40], output_dir=output
    )
    result = frame(result_df, "cost")
    assert (result.is_best == (result.n_correct == result.n_correct.max())).all()
    assert result.accuracy.max() >= 0.85
    agreement = (
        Run.latest(spark, "letter_svm_cost_sweep", output).read("agreement").first()
    )
    assert (agreement.n, agreement.n_agree) == (
        result.n_test[1],
        result.n_correct.max(),
    )
