"""Make the library importable in the executors' Python workers."""

import io
import uuid
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tabloom.plans.materialize import get_shared_dir
from tabloom.sources.files import write_bytes

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to the executors, once per SparkContext.

    Skipped if the package was imported from an archive, as `--py-files` already distributed it.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        path = f"{get_shared_dir(spark)}/tabloom-code/tabloom-{uuid.uuid4().hex}.zip"
        spark.sparkContext.addPyFile(write_bytes(spark, path, buffer.getvalue()))
        _shipped_contexts.add(spark.sparkContext)
