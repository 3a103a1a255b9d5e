"""Test the linear and logistic regression jobs against textbook formulas."""

import numpy as np
import pandas as pd
import pytest

from tabloom.jobs import insurance, passengers
from tabloom.jobs.insurance.churn import CHURN_PREDICTORS
from tabloom.jobs.insurance.expenses import AUTO_LEVELS, AUTO_PREDICTORS, score_persons
from tabloom.sources.runs import Run
from tests.support import frame, least_squares, logistic_fit


def build_auto_terms(policies, augmented):
    predictors = policies[AUTO_PREDICTORS].dropna()
    for name, levels in AUTO_LEVELS.items():
        predictors[name] = pd.Categorical(predictors[name], levels)
    terms = pd.get_dummies(predictors.dropna(), drop_first=True).astype(float)
    extra_terms = {
        "age2": terms.age**2,
        "braking_x_late": terms.hard_braking_ind * terms.late_driving_ind,
    }
    return terms.assign(intercept=1.0, **(extra_terms if augmented else {}))


@pytest.fixture(scope="module")
def policies(odd):
    return odd.frame("policies").set_index("member_id").sort_index()


def fit_auto_model(policies, augmented):
    terms = build_auto_terms(policies[np.isfinite(policies.expenses)], augmented)
    return terms, least_squares(terms, policies.expenses[terms.index])


def test_auto_coefficients(spark, odd, policies, output):
    result = frame(
        insurance.auto_expenses_regression(spark, odd.folder, output_dir=output),
        "model",
        "term",
    )
    for model_name in ("base", "augmented"):
        terms, expected = fit_auto_model(policies, model_name == "augmented")
        pd.testing.assert_frame_equal(
            result.loc[model_name, expected.columns], expected, check_names=False
        )
        assert (result.n[model_name] == len(terms)).all()
    usage = dict(
        Run.latest(spark, "auto_expenses_regression", output)
        .read("row_usage")
        .collect()
    )
    assert usage["used"] == len(terms) and sum(usage.values()) == len(policies)


def test_auto_fit_metrics(spark, odd, policies):
    result = frame(insurance.auto_expenses_fit_metrics(spark, odd.folder), "model")
    terms, fit = fit_auto_model(policies, augmented=True)
    predicted = terms @ fit.estimate
    actual = policies.expenses[terms.index]
    assert result.mae["augmented"] == pytest.approx((predicted - actual).abs().mean())
    assert result.correlation["augmented"] == pytest.approx(predicted.corr(actual))
    assert result.rmse["mean"] == pytest.approx(actual.std(ddof=0))
    assert np.isnan(result.rsq["mean"]) and result.rmse.is_monotonic_increasing


def test_auto_scoring_scenarios(spark, odd, policies):
    result = frame(insurance.auto_expenses_scoring(spark, odd.folder), "member_id")
    estimates = fit_auto_model(policies, True)[1].estimate
    unlabeled = policies[~np.isfinite(policies.expenses)]
    terms = build_auto_terms(unlabeled, True).reindex(unlabeled.index)
    not_clean = terms.assign(clean_driving_ind=0)
    scenarios = [
        terms,
        not_clean,
        not_clean.assign(miles_driven=terms.miles_driven + 10_000),
    ]
    expected = np.column_stack([scenario @ estimates for scenario in scenarios])
    np.testing.assert_allclose(result, expected, rtol=1e-6)


def test_medical_regression_recovers_coefficients_and_drops_missing_level(
    spark, built, output
):
    rng = np.random.default_rng(3)
    lines = ["header", "30,male,?,0,no,northeast,1", "1,2"]
    for i in range(300):
        age = rng.integers(18, 65)
        bmi = rng.integers(20, 40)
        is_smoker = i % 3 == 0
        expenses = (
            100 + 2 * age**2 + 5000 * (is_smoker and bmi >= 30) + rng.normal(scale=0.01)
        )
        sex, region = ["female", "male"][i % 2], ["northeast", "southeast"][i % 5 == 0]
        lines.append(
            f"{age},{sex},{bmi},{i % 4},{'yes' if is_smoker else 'no'},{region},{expenses}"
        )
    built.write_lines("medical", lines)
    coefficients_df = insurance.medical_expenses_regression(
        spark, built.folder, output_dir=output
    )
    result = frame(coefficients_df, "model", "term").loc["augmented"]
    assert (result.n == 300).all()
    assert result.estimate[["age2", "bmi30_x_smoker_yes"]].tolist() == pytest.approx(
        [2, 5000], rel=1e-4
    )
    assert (
        result.loc["region_northwest", ["estimate", "std_error", "t_value"]]
        .isna()
        .all()
    )
    persons = [
        (10.0, "male", 35.0, 0.0, "yes", region) for region in ("northeast", "moon")
    ]
    scored_df = score_persons(
        spark.createDataFrame(persons, "age sex bmi children smoker region".split()),
        output,
    )
    assert [row.predicted_expenses for row in scored_df.collect()] == [
        pytest.approx(5300, abs=0.1),
        None,
    ]


@pytest.fixture(scope="module")
def churn_fit(policies):
    train_pdf = policies[policies.churn.isin([0, 1])].dropna(subset=CHURN_PREDICTORS)
    return train_pdf, *logistic_fit(
        train_pdf[CHURN_PREDICTORS].assign(intercept=1.0), train_pdf.churn
    )


def test_churn_model(spark, odd, churn_fit):
    train_pdf, expected, deviance = churn_fit
    result = frame(insurance.churn_logistic_model(spark, odd.folder), "term")
    np.testing.assert_allclose(result[expected.columns], expected, rtol=1e-7)
    null_deviance = logistic_fit(train_pdf[[]].assign(intercept=1.0), train_pdf.churn)[
        1
    ]
    fit_stats = result.loc[
        "intercept", ["n", "deviance", "null_deviance", "aic"]
    ].tolist()
    assert fit_stats == pytest.approx(
        [len(train_pdf), deviance, null_deviance, deviance + 16]
    )


def test_churn_ranking(spark, odd, policies, churn_fit):
    result = frame(insurance.churn_risk_ranking(spark, odd.folder), "member_id")
    terms = policies[policies.churn.isna()][CHURN_PREDICTORS].assign(intercept=1.0)
    np.testing.assert_allclose(
        result.churn_prob, 1 / (1 + np.exp(-terms @ churn_fit[1].estimate))
    )
    ranks = result.churn_prob.rank(method="first", ascending=False)
    assert result.top_rank.dropna().to_dict() == ranks[ranks <= 5].to_dict()


def test_stepwise_selection_minimizes_aic_at_each_step(spark, odd):
    result = frame(
        passengers.passenger_stepwise_selection(spark, odd.folder),
        "direction",
        "step_no",
    )
    train_pdf = odd.frame("passengers").replace([np.inf, -np.inf], np.nan)
    train_pdf = train_pdf[train_pdf.survived.isin([0, 1])].dropna(
        subset=["fare", "sex", "pclass", "sibsp"]
    )
    train_pdf = train_pdf.assign(age_mvi=train_pdf.age.isna()).fillna(
        {"age": train_pdf.age.mean(), "embarked": "X"}
    )
    features = ["age", "age_mvi", "embarked", "sex", "pclass", "sibsp", "fare"]

    def aic(selected):
        terms = pd.get_dummies(
            train_pdf[sorted(selected)].assign(intercept=1.0), drop_first=True
        )
        return (
            logistic_fit(terms.astype(float), train_pdf.survived)[1]
            + 2 * terms.shape[1]
        )

    for direction, selected in {"forward": set(), "backward": set(features)}.items():
        steps, remaining = [(None, aic(selected))], list(features)
        while remaining:
            best = min(remaining, key=lambda name: aic(selected ^ {name}))
            if aic(selected ^ {best}) >= aic(selected):
                break
            selected ^= {best}
            remaining.remove(best)
            steps.append((best, aic(selected)))
        assert list(result.term[direction]) == [term for term, _ in steps]
        assert list(result.aic[direction]) == pytest.approx(
            [value for _, value in steps]
        )
