"""Jobs return the same result when shuffle files and cached blocks are lost mid-run."""

import pytest

from tabloom.jobs import credit, filters
from tests.support import assert_survives_lost_executors


@pytest.mark.parametrize(
    "job",
    [
        credit.credit_stratified_folds,
        credit.credit_fold_kappa,
        filters.filter_roc_curve,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, tiny, job):
    assert_survives_lost_executors(spark, job, tiny)
