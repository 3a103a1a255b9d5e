"""Helpers for building input tables and comparing results."""

import math
import time
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from threading import Event, Thread

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tabloom.jobs import Job
from tabloom.plans.materialize import get_shared_dir
from tabloom.sources.files import list_dir
from tabloom.sources.tables import SCHEMAS

NUM_EXECUTOR_LOSSES = 3
ARROW_TYPES = {
    "array<float>": pa.list_(pa.float32()),
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


@dataclass(frozen=True)
class Tables:
    """A directory of Parquet input tables."""

    path: Path

    @property
    def folder(self) -> str:
        return str(self.path)

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(self.path / f"{name}.parquet").to_pylist()

    def frame(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(self.path / f"{name}.parquet")

    def write(
        self, name: str, rows: Iterable[Mapping], part: str | None = None
    ) -> None:
        """Write a table, or one of its part files if `part` is set. Missing columns are null."""
        columns = (column.split() for column in SCHEMAS[name].split(", "))
        schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
        target = self.path / f"{name}.parquet" / (f"{part}.parquet" if part else "")
        target.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.Table.from_pylist(list(rows), schema), target)

    def write_lines(self, folder: str, lines: Iterable[str]) -> None:
        """Write the lines of one CSV file, header first, as the `csv_lines` table."""
        source = {"folder": folder, "file_name": "built.csv"}
        numbered_lines = enumerate(lines, start=1)
        self.write(
            "csv_lines",
            [
                source | {"line_id": n, "line_no": n, "raw_line": line}
                for n, line in numbered_lines
            ],
        )

    def query(self, sql: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                if (path := self.path / f"{name}.parquet").exists():
                    files = path / "*.parquet" if path.is_dir() else path
                    connection.read_parquet(str(files)).create_view(name)
            return connection.sql(sql).to_arrow_table()


def frame(df: DataFrame, *index_cols: str) -> pd.DataFrame:
    """Convert a DataFrame to pandas, indexed and sorted by the given columns."""
    pdf = df.toArrow().to_pandas()
    return (
        pdf.set_index(list(index_cols), verify_integrity=True).sort_index()
        if index_cols
        else pdf
    )


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sorted_tables = [
        sorted(zip(*table.to_pydict().values()), key=_tolerant_sort_key)
        for table in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_tables):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by dropping all shuffle outputs and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)


@contextmanager
def losing_executors(spark: SparkSession, pause: float = 0.3) -> Iterator[None]:
    """Simulate a few executor losses, `pause` seconds apart, while the context is active."""
    stop_event = Event()

    def inject_failures() -> None:
        for _ in range(NUM_EXECUTOR_LOSSES):
            if not stop_event.wait(pause):
                simulate_executor_loss(spark)

    injector_thread = Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()


def assert_survives_lost_executors(
    spark: SparkSession, job: Job, tables: Tables
) -> None:
    """Assert that the job returns the same rows despite executor loss during and after its run."""
    start = time.perf_counter()
    baseline = job(spark, tables.folder).toArrow()
    # A second run may take only half as long as the first.
    with losing_executors(
        spark, (time.perf_counter() - start) / 2 / (NUM_EXECUTOR_LOSSES + 1)
    ):
        result = job(spark, tables.folder)
    simulate_executor_loss(spark)
    assert_same_rows(result.toArrow(), baseline)


def list_staged_tables(spark: SparkSession) -> set[str]:
    """Return the names of the session's intermediate Parquet tables in the shared directory."""
    get_shared_dir(spark)
    names = list_dir(spark, spark.sparkContext.getCheckpointDir())
    return {name for name in names if name.startswith("table-")}


def area_under_curve(is_positive: pd.Series, scores: pd.Series) -> float:
    """Compute the ROC AUC by pairwise comparison of positive and negative scores."""
    score_diffs = (
        scores[is_positive].to_numpy()[:, None] - scores[~is_positive].to_numpy()
    )
    return float((np.sign(score_diffs).mean() + 1) / 2)


def kappa(actual: pd.Series, predicted: pd.Series) -> float:
    """Compute Cohen's kappa directly from its definition."""
    chance_agreement = sum(
        (actual == label).mean() * (predicted == label).mean() for label in set(actual)
    )
    return ((actual == predicted).mean() - chance_agreement) / (1 - chance_agreement)


def least_squares(features: pd.DataFrame, target: pd.Series) -> pd.DataFrame:
    """Fit an OLS model and return each term's `estimate` and `std_error`, sorted by term."""
    pseudoinverse = np.linalg.pinv(features.to_numpy())
    estimates = pseudoinverse @ target.to_numpy()
    variance = np.square(target - features @ estimates).sum() / (
        len(features) - features.shape[1]
    )
    std_errors = np.sqrt(variance * np.square(pseudoinverse).sum(axis=1))
    return pd.DataFrame(
        {"estimate": estimates, "std_error": std_errors}, features.columns
    ).sort_index()


def logistic_fit(
    features: pd.DataFrame, target: pd.Series
) -> tuple[pd.DataFrame, float]:
    """Fit a logistic model and return its coefficients (as in `least_squares`) and deviance."""
    x = features.to_numpy()
    y = target.to_numpy()
    estimates = np.zeros(features.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-x @ estimates))
        covariance = np.linalg.pinv(x.T * (probs * (1 - probs)) @ x)
        estimates += covariance @ x.T @ (y - probs)
    coefficients = {"estimate": estimates, "std_error": np.sqrt(covariance.diagonal())}
    deviance = -2 * np.log(np.where(y == 1, probs, 1 - probs)).sum()
    return pd.DataFrame(coefficients, features.columns).sort_index(), deviance


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _tolerant_sort_key(row: tuple) -> tuple:
    exact = [value for value in row if not isinstance(value, float | list)]
    rounded = [float(f"{value:.7g}") for value in row if isinstance(value, float)]
    return str(exact), rounded


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-10)
    return got == wanted
