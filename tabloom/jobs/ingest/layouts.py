"""Schemas for each folder of CSV files, and helpers to parse a folder into typed columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.plans.materialize import spread
from tabloom.sources.csv_lines import OK, Layout, parse_lines
from tabloom.sources.runs import Run
from tabloom.sources.tables import read_table

# Raw headers of the wine files; `tidy` normalizes them into column names.
WINE_HEADERS = (
    "fixed acidity, volatile acidity, citric acid, residual sugar, chlorides, free sulfur dioxide, "
    "total sulfur dioxide, density, pH, sulphates, alcohol, quality"
).split(", ")
CONCRETE_FIELDS = (
    "cement slag ash water superplastic coarseagg fineagg age strength".split()
)
MUSHROOM_FIELDS = (
    "type cap_shape cap_color bruises odor gill_size gill_color stalk_root veil_type ring_count "
    "spore_color habitat"
).split()


def tidy(title: str) -> str:
    """Normalize a column header by lowercasing it and replacing whitespace with underscores."""
    return "_".join(title.lower().split())


LAYOUTS: dict[str, Layout] = {
    "patients": {
        "subject_name": "string",
        "temperature": "double",
        "flu_status": "boolean",
        "gender": "string",
        "blood_type": "string",
        "symptoms": "string",
    },
    "medical": {
        "age": "double",
        "sex": "string",
        "bmi": "double",
        "children": "double",
        "smoker": "string",
        "region": "string",
        "expenses": "double",
    },
    "concrete": dict.fromkeys(CONCRETE_FIELDS, "double"),
    "mushrooms": dict.fromkeys(MUSHROOM_FIELDS, "string"),
    "redwines": dict.fromkeys(map(tidy, WINE_HEADERS), "double"),
    "whitewines": dict.fromkeys(map(tidy, WINE_HEADERS), "double"),
}


def parse_folder(lines: DataFrame, folder: str) -> DataFrame:
    """Parse every data line of a folder into a status and typed fields."""
    return parse_lines(
        spread(lines.filter(F.col("folder") == folder), "line_id"), LAYOUTS[folder]
    )


def load_valid_lines(run: Run, data_dir: str, folder: str) -> DataFrame:
    """Return the `line_id` and typed fields of a folder's valid lines.

    The text is parsed once and written to the run's `<folder>_lines` table. `<folder>_line_counts`
    reports how many lines were accepted and how many were rejected for each reason.
    """
    lines = read_table(run.spark, data_dir, "csv_lines")
    parsed = run.write(f"{folder}_lines", parse_folder(lines, folder))
    run.report(
        **{
            f"{folder}_line_counts": parsed.groupBy("status").agg(
                F.count("*").alias("n")
            )
        }
    )
    return parsed.filter(F.col("status") == OK).select("line_id", *LAYOUTS[folder])
