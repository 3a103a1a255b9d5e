"""Test that approximate jobs stay within their documented error bounds."""

import numpy as np
import pytest

from tabloom.jobs import cars, filters, passengers
from tests.odd_rows import NOON
from tests.support import area_under_curve, frame


def test_approx_quantiles_are_within_rank_error_bound(spark, built):
    prices = np.random.default_rng(1).lognormal(9, 1, 30_000).astype(int)
    rows = [{"listing_id": 1, "model": "A", "price": price} for price in prices]
    built.write("used_cars", [*rows, {"listing_id": 2, "mileage": 7}])
    result = frame(cars.used_cars_quantiles_approx(spark, built.folder))
    assert len(result) == 10
    assert (result[result.model.isna()].estimate == 7).all()
    for row in result[result.model == "A"].itertuples():
        assert row.n == len(prices)
        assert (prices < row.estimate).mean() <= row.level_percent / 100 + 0.001
        assert (prices <= row.estimate).mean() >= row.level_percent / 100 - 0.001


@pytest.mark.parametrize(
    "distort", [lambda x: 1 / (1 + np.exp(-25 * x)), lambda x: (x > 0) * 1.0]
)
def test_daily_auc_is_within_tolerance_for_saturated_and_tied_scores(
    spark, built, distort
):
    rng = np.random.default_rng(2)
    is_spam = rng.random(8000) < 0.3
    scores = distort(rng.normal(size=8000) + is_spam - 1)
    rows = [
        {"case_id": case_id, "model": "m", "scored_at": NOON, "prob_spam": score}
        | {"actual_type": "spam" if spam else "ham"}
        for case_id, (spam, score) in enumerate(zip(is_spam, scores))
    ]
    built.write("filter_scores", [*rows, *rows[:99], rows[0] | {"model": "one_class"}])
    result = frame(filters.filter_daily_auc_approx(spark, built.folder), "model")
    exact_auc = area_under_curve(is_spam, built.frame("filter_scores").prob_spam[:8000])
    assert (result.n_spam["m"], result.n_ham["m"]) == (is_spam.sum(), (~is_spam).sum())
    assert result.auc["m"] == pytest.approx(exact_auc, abs=0.005)
    assert np.isnan(result.auc["one_class"])


@pytest.mark.parametrize("oldest", [80.0, 3000.0])
def test_kde_error_is_within_one_percent_of_peak_density(spark, odd, built, oldest):
    outlier = {"passenger_id": 1, "survived": 1, "age": oldest}
    built.write("passengers", [*odd.rows("passengers"), outlier])
    result = frame(
        passengers.passenger_age_density(spark, built.folder), "survived", "point_no"
    )
    table = built.frame("passengers")
    table = table[np.isfinite(table.age) & table.survived.isin([0, 1])]
    grid = np.linspace(table.age.min(), table.age.max(), 512)
    for survived, ages in table.groupby("survived").age:
        robust_std = (ages.quantile(0.75) - ages.quantile(0.25)) / 1.34 or ages.std()
        bandwidth = 0.9 * min(ages.std(), robust_std) * len(ages) ** -0.2
        kernels = np.exp(-0.5 * ((grid[:, None] - ages.to_numpy()) / bandwidth) ** 2)
        expected = kernels.mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)
        curve = result.loc[survived]
        assert np.allclose(curve.age, grid) and np.allclose(curve.bandwidth, bandwidth)
        assert np.abs(curve.density - expected).max() <= 0.01 * expected.max()
