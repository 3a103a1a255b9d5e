"""Shared fixtures: the Spark session, sample datasets and temporary directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tabloom.session import build_session
from tests.odd_rows import write_with_edge_cases
from tests.support import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
        "spark.sql.shuffle.partitions": "4",
        # Split even small tables into several partitions and Arrow batches to test the boundaries.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny() -> Tables:
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample() -> Tables:
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large() -> Tables:
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd(tiny: Tables, tmp_path_factory: pytest.TempPathFactory) -> Tables:
    """Return the tiny tables plus edge-case rows; a third of each table is one duplicated row."""
    tables = Tables(tmp_path_factory.mktemp("odd"))
    write_with_edge_cases(tiny, tables)
    return tables


@pytest.fixture
def built(tmp_path: Path) -> Tables:
    """Return an empty dataset that a test can write its own input tables to."""
    return Tables(tmp_path / "tables")


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
