"""Test train/test splits, cross-validation folds and bootstrap sampling of the loans table."""

import math

import pandas as pd
import pytest

from tabloom.jobs import credit
from tabloom.sources.runs import Run
from tests.support import frame

SAMPLING_JOBS = [
    credit.credit_holdout_split,
    credit.credit_stratified_split,
    credit.credit_stratified_folds,
    credit.credit_bootstrap_sample,
]


@pytest.mark.parametrize("job", SAMPLING_JOBS)
def test_sampling_depends_on_seed_but_not_row_order(spark, tiny, built, job):
    loans = tiny.rows("loans")[::-1]
    built.write("loans", loans[:100], part="a")
    built.write("loans", loans[100:], part="b")
    baseline = frame(job(spark, tiny.folder), "loan_id")
    assert baseline.equals(frame(job(spark, built.folder), "loan_id"))
    assert not baseline.equals(frame(job(spark, tiny.folder, seed=7), "loan_id"))


def test_holdout_split_has_exact_sizes_and_ignores_id_order(spark, sample, output):
    result_df = credit.credit_holdout_split(spark, sample.folder, output_dir=output)
    subsets = frame(result_df, "loan_id").subset
    n = len(subsets)
    expected_sizes = {
        "train": n // 2,
        "validate": 3 * n // 4 - n // 2,
        "test": n - 3 * n // 4,
    }
    assert subsets.value_counts().to_dict() == expected_sizes
    assert (subsets.iloc[: n // 2] == "train").mean() == pytest.approx(0.5, abs=0.04)
    saved_df = Run.latest(spark, "credit_holdout_split", output).read("loans")
    assert (saved_df.count(), len(saved_df.columns)) == (n, 19)


def test_stratified_split_rounds_up_train_size_per_stratum(spark, odd):
    result = frame(credit.credit_stratified_split(spark, odd.folder), "loan_id")
    assert len(result) == len(odd.rows("loans"))
    for _, stratum in result.groupby("defaulted", dropna=False):
        assert (stratum.subset == "train").sum() == math.ceil(0.75 * len(stratum))


def test_folds_are_balanced_overall_and_per_stratum(spark, odd):
    result = frame(credit.credit_stratified_folds(spark, odd.folder), "loan_id").fillna(
        "null"
    )
    counts = pd.crosstab(result.fold, result.defaulted, margins=True).drop("All")
    assert list(counts.index) == list(range(1, 11))
    assert (counts.max() - counts.min() <= 1).all()


def test_bootstrap_makes_exactly_n_draws(spark, sample):
    result = frame(credit.credit_bootstrap_sample(spark, sample.folder), "loan_id")
    n = len(sample.rows("loans"))
    assert len(result) == result.times_drawn.sum() == n
    assert result.expected_left_out.iloc[0] == pytest.approx((1 - 1 / n) ** n)
    assert result.left_out.mean() == pytest.approx(math.exp(-1), abs=2 / math.sqrt(n))
