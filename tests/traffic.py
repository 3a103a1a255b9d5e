"""Measure shuffle writes and task result sizes using the Spark scheduler's task metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class TrafficMetrics:
    """Task result bytes returned to the driver, and shuffle bytes and rows written."""

    returned: int = 0
    shuffled: int = 0
    shuffled_rows: int = 0


@contextmanager
def traffic_of(spark: SparkSession) -> Iterator[TrafficMetrics]:
    """Collect traffic metrics for jobs run inside the context. Values are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = TrafficMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in filter(
        tracker.getStageInfo, {sid for job in jobs for sid in job.stageIds}
    ):
        stage = scala_sc.statusStore().lastStageAttempt(stage_id)
        metrics.returned += stage.resultSize()
        metrics.shuffled += stage.shuffleWriteBytes()
        metrics.shuffled_rows += stage.shuffleWriteRecords()
