"""End-to-end jobs, with one package per domain.

A job is a function that takes a SparkSession and the directory containing the input tables. It
returns its main result as a DataFrame and writes models, reports and other artifacts to a `Run`
directory.
"""

import importlib
import pkgutil
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def get_job_registry() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    packages = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query that reproduces the job's result, or None if there is none."""
    sql_path = files(job.__module__) / f"{job.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
