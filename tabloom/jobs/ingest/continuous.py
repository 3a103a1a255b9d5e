"""Streaming CSV ingestion."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.jobs.ingest.layouts import LAYOUTS
from tabloom.plans.concurrency import run_concurrently
from tabloom.plans.materialize import spread
from tabloom.sources.csv_lines import (
    OK,
    extract_data_lines,
    line_status,
    rejected_lines,
    cast_fields,
)
from tabloom.sources.runs import Run
from tabloom.streaming.replay import stream_table
from tabloom.streaming.sinks import for_each_batch, read_sink_table, write_batch

QUARANTINE = "quarantine"
UNKNOWN_FOLDER = "unknown_folder"


def csv_stream_load(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Stream valid lines into one typed table per folder and all others into the quarantine table.

    Returns counts of the rows written for each file. Pass a stopped run's `run_id` to resume it.
    """
    with Run(spark, "csv_stream_load", output_dir, run_id) as run:
        stream = stream_table(run, data_dir, "csv_lines", batches)
        for_each_batch(run, stream, partial(_process_micro_batch, run))
    tables = _build_output_tables(_with_status(stream))
    return _count_outcomes_by_file(
        {
            name: read_sink_table(run, name, table.schema)
            for name, table in tables.items()
        }
    )


def _process_micro_batch(run: Run, batch: DataFrame, batch_id: int) -> None:
    lines = _with_status(spread(batch, "line_id")).persist()
    try:
        tables = _build_output_tables(lines)
        write_tasks = [
            partial(write_batch, run, name, tables[name], batch_id) for name in tables
        ]
        run_concurrently(run.spark, write_tasks)
    finally:
        lines.unpersist()


def _with_status(lines: DataFrame) -> DataFrame:
    status_exprs = [
        F.when(F.col("folder") == name, line_status(LAYOUTS[name])) for name in LAYOUTS
    ]
    return extract_data_lines(lines).withColumn(
        "status", F.coalesce(*status_exprs, F.lit(UNKNOWN_FOLDER))
    )


def _build_output_tables(lines: DataFrame) -> dict[str, DataFrame]:
    tables = {QUARANTINE: rejected_lines(lines)}
    for folder, schema in LAYOUTS.items():
        valid_lines = lines.filter(
            (F.col("folder") == folder) & (F.col("status") == OK)
        )
        tables[folder] = valid_lines.select(
            "line_id", "file_name", "line_no", *cast_fields(schema)
        )
    return tables


def _count_outcomes_by_file(tables: dict[str, DataFrame]) -> DataFrame:
    outcomes = [
        tables[QUARANTINE].select(
            "folder", "file_name", F.lit("rejected").alias("outcome")
        )
    ]
    for folder, schema in LAYOUTS.items():
        has_null = reduce(or_, map(F.isnull, schema))
        outcome = F.when(has_null, "incomplete").otherwise("complete")
        outcomes.append(tables[folder].select(F.lit(folder), "file_name", outcome))
    return (
        reduce(DataFrame.union, outcomes)
        .groupBy("folder", "file_name")
        .agg(
            F.count_if(F.col("outcome") != "rejected").alias("n_loaded"),
            F.count_if(F.col("outcome") == "incomplete").alias("n_incomplete"),
            F.count_if(F.col("outcome") == "rejected").alias("n_rejected"),
        )
    )
