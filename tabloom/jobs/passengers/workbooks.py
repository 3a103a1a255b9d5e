"""Load passenger lists from Excel workbooks."""

from pyspark.sql import DataFrame, SparkSession

from tabloom.sources.runs import Run
from tabloom.sources.tables import SCHEMAS
from tabloom.sources.workbooks import read_workbooks


def load_passenger_workbooks(
    spark: SparkSession, folder: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of Excel workbooks into a single table with the passengers schema."""
    with Run(spark, "load_passenger_workbooks", output_dir) as run:
        return run.write(
            "passengers", read_workbooks(spark, folder, SCHEMAS["passengers"])
        )
