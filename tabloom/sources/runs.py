"""Versioned job outputs: one directory per run, published atomically.

A run writes its tables and models under `<output_dir>/<job>/<run id>/` and adds a completion
marker once all writes succeed. `Run.latest` opens the most recent complete run, so a rerun
replaces all of a job's outputs at once, a failed run replaces none, and no files are deleted
while a reader is using them.
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from tabloom.plans.concurrency import MAX_CONCURRENT_ACTIONS, submit
from tabloom.plans.materialize import get_shared_dir
from tabloom.sources import files
from tabloom.sources.model_store import load_model, save_model

COMPLETE_MARKER = "_COMPLETE"
OUTPUT_DIR_CONF_KEY = "spark.tabloom.output.dir"

log = logging.getLogger(__name__)


class Run:
    """The output directory of one run. Use it as a context manager around the job's writes."""

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        output_dir: str | None = None,
        run_id: str | None = None,
    ):
        """Start a new run, or reopen an existing one by `run_id`.

        `output_dir` defaults to `spark.tabloom.output.dir` or, if that is unset, to a
        subdirectory of the cluster's shared checkpoint directory.
        """
        self.spark = spark
        self.run_id = (
            run_id or f"{datetime.now(UTC):%Y%m%d_%H%M%S_%f}_{uuid.uuid4().hex[:6]}"
        )
        self.folder = f"{_job_output_dir(spark, job, output_dir)}/{self.run_id}"
        self._pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
        self._pending: list[Future] = []

    @classmethod
    def latest(
        cls, spark: SparkSession, job: str, output_dir: str | None = None
    ) -> Self:
        """Open the job's most recent complete run."""
        job_dir = _job_output_dir(spark, job, output_dir)
        for run_id in reversed(files.list_dir(spark, job_dir)):
            if files.exists(spark, f"{job_dir}/{run_id}/{COMPLETE_MARKER}"):
                return cls(spark, job, output_dir, run_id)
        raise FileNotFoundError(f"no complete run in {job_dir}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        with self._pool:
            if exc_type is None:
                self._finish_pending()
        if exc_type is None and not self.has(COMPLETE_MARKER):
            files.write_bytes(self.spark, self.path(COMPLETE_MARKER), b"")
            log.info("published %s", self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the named output exists."""
        return files.exists(self.spark, self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table synchronously and read it back, so that later steps don't recompute it."""
        df.write.partitionBy(*partition_by).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def report(self, **tables: DataFrame) -> None:
        """Write tables asynchronously. Use for outputs that the job doesn't read again."""
        for name, df in tables.items():
            self.in_background(df.write.parquet, self.path(name))

    def save_model(self, name: str, model: Any) -> None:
        """Save a fitted model asynchronously."""
        self.in_background(save_model, self.spark, model, self.path(name))

    def in_background(self, action: Callable[..., object], *args: object) -> None:
        """Submit a background action that must succeed before the run is published."""
        self._pending.append(submit(self._pool, self.spark, lambda: action(*args)))

    def read(self, name: str) -> DataFrame:
        """Read a table from this run, after waiting for pending writes."""
        self._finish_pending()
        return self.spark.read.parquet(self.path(name))

    def load_model[T](self, name: str, model_type: type[T]) -> T:
        """Load a model from this run, after waiting for pending writes."""
        self._finish_pending()
        return load_model(self.spark, model_type, self.path(name))

    def _finish_pending(self) -> None:
        while self._pending:
            self._pending.pop(0).result()


def _job_output_dir(spark: SparkSession, job: str, output_dir: str | None) -> str:
    root = output_dir or spark.conf.get(OUTPUT_DIR_CONF_KEY, None)
    return f"{(root or f'{get_shared_dir(spark)}/tabloom-output').rstrip('/')}/{job}"
