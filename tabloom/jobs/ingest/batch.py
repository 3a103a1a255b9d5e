"""Batch CSV ingestion and schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.categories import null_if_unknown_level, is_above_level
from tabloom.jobs.ingest.layouts import LAYOUTS, parse_folder
from tabloom.plans.materialize import checkpoint, spread
from tabloom.sources.csv_lines import OK, infer_layouts, rejected_lines
from tabloom.sources.runs import Run
from tabloom.sources.tables import read_table

# Allowed levels of the categorical patient columns; symptoms are in ascending order of severity.
PATIENT_LEVELS = {
    "gender": ("MALE", "FEMALE"),
    "blood_type": ("A", "B", "AB", "O"),
    "symptoms": ("MILD", "MODERATE", "SEVERE"),
}


def patients_csv_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the patient files, writing valid lines to `patients` and invalid ones to `quarantine`.

    Unknown categorical levels become null. Both tables are published together and replace those of
    the previous run. Returns every data line with its status.
    """
    derived_columns = {
        "temp_c": (F.col("temperature") - 32) * 5 / 9,
        "above_moderate": is_above_level(
            "symptoms", "MODERATE", PATIENT_LEVELS["symptoms"]
        ),
    }
    lines = checkpoint(
        parse_folder(read_table(spark, data_dir, "csv_lines"), "patients")
        .withColumns(
            {
                name: null_if_unknown_level(name, levels)
                for name, levels in PATIENT_LEVELS.items()
            }
        )
        .withColumns(derived_columns)
    )
    fields = [*LAYOUTS["patients"], *derived_columns]
    with Run(spark, "patients_csv_ingest", output_dir) as run:
        run.report(
            patients=lines.filter(F.col("status") == OK).select("line_id", *fields),
            quarantine=rejected_lines(lines),
        )
    return lines.select("line_id", "status", *fields)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer normalized column names and types for each folder of CSV files from the raw text.

    Names come from the folder's first header. A column is `boolean` or `double` only if all its
    non-missing values parse as that type; the counts show why a column does not qualify.
    """
    return infer_layouts(spread(read_table(spark, data_dir, "csv_lines"), "line_id"))
