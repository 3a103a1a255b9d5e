"""Test that operators that shuffle return the same result when shuffle files are lost mid-run."""

import pytest

from tabloom.llm.jobs import reports
from tests.support import assert_survives_lost_executors


@pytest.mark.parametrize(
    "job",
    [
        reports.substring_dedup,
        reports.suffix_array_dedup,
        reports.jaccard_groups,
        reports.benchmark_contamination,
        reports.sequence_packing,
        reports.nearest_neighbors,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, tiny, job):
    assert_survives_lost_executors(spark, job, tiny)
