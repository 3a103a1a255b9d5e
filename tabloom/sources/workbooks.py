"""Read and write directories of Excel workbooks. Each workbook is processed by a single task."""

from collections.abc import Iterator
from itertools import batched
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from tabloom.functions.columns import as_column
from tabloom.plans.blocks import map_batches
from tabloom.sources import files
from tabloom.sources.spreadsheet_xml import read_first_sheet_rows, build_workbook

MAX_SHEET_ROWS = 2**20
ROWS_PER_BATCH = 10_000
PADDING_CHARS = " \t"


def read_workbooks(spark: SparkSession, input_dir: str, schema: str) -> DataFrame:
    """Read the data rows from the first sheet of every `.xlsx` file in a directory.

    Columns are matched by header name, ignoring order and case. Leading and trailing spaces and
    tabs are trimmed. Cells that are missing, empty or can't be cast to the column type become null.
    An invalid workbook or a missing column raises an error that includes the file path. Dates are
    read as Excel serial numbers.
    """
    target_schema = StructType.fromDDL(schema)
    names = [name.lower() for name in target_schema.names]

    def parse_workbooks(batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                for rows in batched(
                    _read_rows_by_header(content.as_py(), names), ROWS_PER_BATCH
                ):
                    yield [pa.array(column, pa.string()) for column in zip(*rows)]
            except (BadZipFile, LookupError, ParseError) as error:
                raise ValueError(f"can't read {path}: {error!r}") from error

    # Skip the lock files of open workbooks, whose names start with a tilde.
    files_df = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter="[!~]*.xlsx"
    )
    string_schema = StructType(
        [StructField(name, StringType()) for name in target_schema.names]
    )
    raw_df = map_batches(
        files_df.select("path", "content"), parse_workbooks, string_schema
    )
    return raw_df.select(*map(_cast_field, target_schema))


def write_workbooks(
    df: DataFrame, output_dir: str, use_shared_strings: bool = True
) -> None:
    """Write string, numeric and boolean columns to a new directory, one workbook per batch.

    Each workbook has a header row of column names. Excel keeps only 15 significant digits, so cast
    long IDs to string first.
    """

    def serialize_batch(batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        for rows in batched(zip(*batch.to_pydict().values()), MAX_SHEET_ROWS - 1):
            # Spark has no binary file writer. Its text writer appends a newline, so declare that
            # newline as the ZIP archive comment and strip it here.
            content = build_workbook(
                [batch.schema.names, *rows], use_shared_strings, comment=b"\n"
            )
            yield [pa.array([content[:-1]], pa.binary())]

    xlsx_df = map_batches(df, serialize_batch, "content binary").select(
        F.col("content").cast("string")
    )
    xlsx_df.write.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none", lineSep="\n"
    )
    files.change_file_extensions(df.sparkSession, output_dir, ".txt", ".xlsx")


def _read_rows_by_header(
    workbook: bytes, names: list[str]
) -> Iterator[list[str | None]]:
    rows = read_first_sheet_rows(workbook)
    if header := {
        text.strip().lower(): column for column, text in next(rows, {}).items()
    }:
        columns = [header[name] for name in names]
        for cells in rows:
            yield [
                cells.get(column, "").strip(PADDING_CHARS) or None for column in columns
            ]


def _cast_field(field: StructField) -> Column:
    value = as_column(field.name)
    if isinstance(field.dataType, IntegralType):
        # Integers may be stored as 3.0 or 3E+2.
        decimal_value = value.try_cast("decimal(38, 18)")
        value = F.when(decimal_value % 1 == 0, decimal_value)
    return value.try_cast(field.dataType).alias(field.name)
