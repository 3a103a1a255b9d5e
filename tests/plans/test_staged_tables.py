"""Cleanup deletes only the staged intermediate tables that are no longer needed."""

import pytest
from pyspark.sql import functions as F

from tabloom.plans.materialize import CheckpointChain, stage
from tests.support import list_staged_tables


def doubled(df):
    return stage(df.select((2 * F.col("id")).alias("id"))).distinct()


def ids(df):
    return sorted(row.id for row in df.collect())


def test_chain_keeps_input_and_latest_checkpoint(spark):
    df = input_df = stage(spark.range(3))
    tables_before = list_staged_tables(spark)
    chain = CheckpointChain()
    for _ in range(3):
        df = chain.advance(doubled, df)
        assert len(list_staged_tables(spark) - tables_before) == 1
    assert (ids(input_df), ids(df)) == ([0, 1, 2], [0, 8, 16])


def test_outer_step_deletes_nested_chain_checkpoint(spark):
    tables_before = list_staged_tables(spark)
    result_df = CheckpointChain().advance(
        CheckpointChain().advance, doubled, spark.range(3)
    )
    assert len(list_staged_tables(spark) - tables_before) == 1 and ids(result_df) == [
        0,
        2,
        4,
    ]


def test_failed_step_keeps_previous_checkpoint(spark):
    chain = CheckpointChain()
    df = chain.advance(doubled, spark.range(3))
    with pytest.raises(Exception, match="broken"):
        chain.advance(df.where, F.raise_error("broken").isNull())
    assert ids(chain.advance(doubled, df)) == [0, 4, 8]
