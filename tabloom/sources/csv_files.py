"""Spark readers and writers for CSV and other text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabloom.functions.columns import quoted
from tabloom.plans.materialize import join_group_stats
from tabloom.plans.ordering import number_rows

# Single-letter column types: character, double, integer, logical, factor (categorical) and date.
TYPE_CODES = {
    "c": "string",
    "d": "double",
    "i": "int",
    "l": "boolean",
    "f": "string",
    "D": "date",
}

# Quotes are doubled, empty strings are quoted and nulls are \N, so all three stay distinct.
LOSSLESS_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    types: str | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Read CSV from a file, directory or glob, treating empty fields and `NA` as null.

    `types` has one of `TYPE_CODES` per column; if omitted, an extra pass infers the schema.
    `names` gives the column names for files without a header. Malformed lines raise an error.
    """
    reader = spark.read.options(
        header=names is None, escape='"', nullValue="NA", mode="FAILFAST"
    )
    if types is None:
        inferred_df = reader.csv(path, inferSchema=True)
        return inferred_df.toDF(*names or inferred_df.columns)
    if unknown_codes := set(types) - set(TYPE_CODES):
        raise ValueError(f"unknown type letters: {''.join(sorted(unknown_codes))}")
    columns = zip(names or reader.csv(path).columns, types, strict=True)
    return reader.csv(
        path, ", ".join(f"{quoted(name)} {TYPE_CODES[t]}" for name, t in columns)
    )


def export_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files with headers that `import_csv` reads back losslessly."""
    df.write.options(**LOSSLESS_OPTIONS).csv(path)


def import_csv(
    spark: SparkSession, path: str, schema: StructType | str, line_breaks: bool = False
) -> DataFrame:
    """Read CSV written by `export_csv`, splitting large files across tasks.

    Multiline values require `line_breaks`, in which case each file is read by a single task.
    """
    multiline_options = {"multiLine": True, "lineSep": "\n"} if line_breaks else {}
    return spark.read.options(
        **LOSSLESS_OPTIONS, **multiline_options, mode="FAILFAST"
    ).csv(path, schema)


def with_file_order(scan_df: DataFrame) -> DataFrame:
    """Add `file_order`, a sort key by file path and line, to a DataFrame just read from files."""
    row_id = F.monotonically_increasing_id().alias("place")
    sort_key = F.struct("_metadata.file_path", "_metadata.file_block_start", row_id)
    return scan_df.select("*", sort_key.alias("file_order"))


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read text files recursively, one numbered line per row, in the `csv_lines` table schema."""
    text_df = spark.read.option("recursiveFileLookup", True).text(input_dir)
    keyed_df = with_file_order(text_df)
    lines_df = keyed_df.selectExpr(
        "value AS raw_line", "file_order.file_path", "file_order"
    )
    numbered_df, _ = number_rows(lines_df, ["file_order"], "line_id")
    first_lines_df = numbered_df.groupBy("file_path").agg(
        F.min("line_id").alias("first_line")
    )
    path_parts = F.split(
        F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B"))), "/"
    )
    return join_group_stats(numbered_df, first_lines_df, ["file_path"]).select(
        "line_id",
        F.element_at(path_parts, -2).alias("folder"),
        F.element_at(path_parts, -1).alias("file_name"),
        (F.col("line_id") - F.col("first_line") + 1).cast("int").alias("line_no"),
        "raw_line",
    )
