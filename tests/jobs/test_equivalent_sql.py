"""Test that every job with an equivalent SQL query returns the same rows as DuckDB."""

import pytest

from tabloom.jobs import get_job_registry, get_equivalent_sql
from tests.support import assert_same_rows

JOBS_WITH_SQL = {
    name: job for name, job in get_job_registry().items() if get_equivalent_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(spark, odd, name):
    result_df = JOBS_WITH_SQL[name](spark, odd.folder)
    assert_same_rows(
        result_df.toArrow(), odd.query(get_equivalent_sql(JOBS_WITH_SQL[name]))
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
