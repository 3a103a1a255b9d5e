"""Strict parsing and validation of CSV text stored one line per row.

Spark's CSV reader is permissive: it pads short lines, reads `NaN` as a number and accepts stray
quotes. Quarantining bad records requires a status and a rejection reason for each line, so the
fields are split and validated here with built-in string functions.

The input has the columns `line_id`, `folder`, `file_name`, `line_no` and `raw_line`; line 1 of
each file is its header.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import quoted
from tabloom.functions.text import normalize_name
from tabloom.plans.materialize import checkpoint, broadcast_if_small

# Maps field names, in file order, to their types: "string", "double" or "boolean".
Layout = Mapping[str, str]

OK = "ok"
BAD_FIELD_COUNT = "bad_field_count"
BAD_VALUE = "bad_value"

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
# SQL predicate templates; {0} is the placeholder for a field's raw value.
_IS_MISSING_SQL = "{0} IN ('', 'NA')"
_IS_WELL_FORMED_SQL = {
    "string": "true",
    "boolean": r"{0} RLIKE r'(?i)\A(true|false|t|f)\z'",
    "double": (
        r"{0} RLIKE r'\A[+-]?[0-9]++(\.[0-9]++)?+([eE][+-]?[0-9]++)?+\z'"
        " AND abs(try_cast({0} AS double)) < double('inf')"
    ),
}


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, trimmed values; an empty array if its quoting is malformed."""
    line = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    raw_fields = (
        F.when(~line.contains('"'), F.split(line, ","))
        .when(
            line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
            F.regexp_extract_all(
                F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
            ),
        )
        .otherwise(F.array())
    )
    return F.transform(raw_fields, _unquote)


def _unquote(piece: Column) -> Column:
    unquoted = F.replace(
        F.substring(piece, 2, F.length(piece) - 2), F.lit('""'), F.lit('"')
    )
    return F.trim(F.when(piece.startswith('"'), unquoted).otherwise(piece))


def extract_data_lines(lines_df: DataFrame) -> DataFrame:
    """Return the non-header lines, with their values in the array column `fields`."""
    # Using a generator stops the optimizer from inlining the split into every later field check.
    fields = F.explode(F.array(split_fields(F.col("raw_line"))))
    return lines_df.filter(F.col("line_no") > 1).withColumn("fields", fields)


def line_status(layout: Layout) -> Column:
    """Return `OK` or the rejection reason for each row from `extract_data_lines`."""
    is_valid_sql = " AND ".join(
        f"({_IS_MISSING_SQL} OR {_IS_WELL_FORMED_SQL[dtype]})".format(
            f"get(fields, {position})"
        )
        for position, dtype in enumerate(layout.values())
    )
    return (
        F.when(F.size("fields") != len(layout), BAD_FIELD_COUNT)
        .when(F.expr(is_valid_sql), OK)
        .otherwise(BAD_VALUE)
    )


def cast_fields(layout: Layout) -> list[Column]:
    """Return one typed column per field, null on rejected lines. Needs `fields` and `status`."""
    template = f"if(status = '{OK}' AND NOT {_IS_MISSING_SQL}, {{0}}, NULL)"
    return [
        F.expr(
            f"CAST({template.format(f'get(fields, {position})')} AS {dtype}) AS {quoted(name)}"
        )
        for position, (name, dtype) in enumerate(layout.items())
    ]


def parse_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse each data line into a `status` and typed fields. Only rejected lines keep `raw_line`."""
    validated_df = extract_data_lines(lines_df).withColumn(
        "status", line_status(layout)
    )
    rejected_text = F.when(F.col("status") != OK, F.col("raw_line")).alias("raw_line")
    lineage_cols = ["line_id", "folder", "file_name", "line_no"]
    return validated_df.select(
        *lineage_cols, "status", rejected_text, *cast_fields(layout)
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source location, reason and raw text."""
    return parsed_df.filter(F.col("status") != OK).select(
        "line_id",
        "folder",
        "file_name",
        "line_no",
        F.col("status").alias("reason"),
        "raw_line",
    )


def infer_layouts(lines_df: DataFrame) -> DataFrame:
    """Infer each folder's schema from its first header and all lines with the same field count."""
    first_headers_df = (
        lines_df.filter(F.col("line_no") == 1)
        .groupBy("folder")
        .agg(F.min_by("raw_line", "line_id").alias("header"))
    )
    headers_df = checkpoint(
        first_headers_df.withColumn("header", split_fields(F.col("header")))
    )
    widths_df = broadcast_if_small(
        headers_df.select("folder", F.size("header").alias("width"))
    )
    value_type_sql = (
        f"CASE WHEN {_IS_MISSING_SQL} THEN 'missing'"
        f" WHEN {_IS_WELL_FORMED_SQL['double']} THEN 'number'"
        f" WHEN {_IS_WELL_FORMED_SQL['boolean']} THEN 'logical' ELSE 'text' END"
    )
    count_cols = {
        f"n_{name}": name for name in ("missing", "logical", "number", "text")
    }
    type_counts_df = (
        extract_data_lines(lines_df)
        .join(widths_df, "folder")
        .filter(F.size("fields") == F.col("width"))
        .select("folder", F.posexplode("fields").alias("position", "value"))
        .withColumn("kind", F.expr(value_type_sql.format("value")))
        .groupBy("folder", "position")
        .agg(
            *[
                F.count_if(F.col("kind") == name).alias(alias)
                for alias, name in count_cols.items()
            ]
        )
    )
    inferred_type = (
        F.when(F.col("n_number") + F.col("n_text") == 0, "boolean")
        .when(F.col("n_logical") + F.col("n_text") == 0, "double")
        .otherwise("string")
    )
    columns_df = headers_df.select(
        "folder", F.posexplode("header").alias("position", "title")
    )
    return (
        columns_df.join(type_counts_df, ["folder", "position"], "left")
        .fillna(0, list(count_cols))
        .select(
            "folder",
            (F.col("position") + 1).alias("column_no"),
            normalize_name("title").alias("column_name"),
            inferred_type.alias("inferred_type"),
            *count_cols,
        )
    )
