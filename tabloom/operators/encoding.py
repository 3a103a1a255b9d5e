"""Encode numeric and categorical predictors as a sparse design matrix."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import as_column
from tabloom.operators.reshape import to_long
from tabloom.plans.materialize import (
    collect_bounded,
    broadcast_if_small,
    create_small_df,
)
from tabloom.plans.ordering import number_rows

MAX_LEVELS = 1000


def observed_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Collect each categorical column's sorted non-null levels, for use as named dummy columns."""
    distinct_values = (
        to_long(df, {name: as_column(name) for name in columns}).dropna().distinct()
    )
    level_rows = collect_bounded(
        distinct_values, MAX_LEVELS, "levels; lump the rare ones first"
    )
    return {
        name: sorted(row.value for row in level_rows if row.variable == name)
        for name in columns
    }


class DesignMatrix(NamedTuple):
    """The encoded rows and a mapping from each matrix column to its predictor and level."""

    rows: DataFrame
    columns: DataFrame


def design_matrix(df: DataFrame, key: str, predictors: Sequence[str]) -> DesignMatrix:
    """Encode rows as sparse vectors with `width`, ascending `indices` and non-zero `entries`.

    Rows with a null predictor are dropped. A numeric predictor maps to one matrix column. A string
    predictor is one-hot encoded in code-point order, dropping the first level. The levels are kept
    in a DataFrame, so there is no limit on cardinality.
    """
    complete_rows = df.dropna(subset=list(predictors))
    is_categorical = [dict(df.dtypes)[name] == "string" for name in predictors]
    predictor_info = create_small_df(
        df.sparkSession,
        zip(range(len(predictors)), predictors, is_categorical),
        "position int, predictor string, is_text boolean",
    )
    level_exprs = [
        as_column(name) if is_cat else F.lit(None)
        for name, is_cat in zip(predictors, is_categorical)
    ]
    levels = (
        complete_rows.select(F.posexplode(F.array(*level_exprs).cast("array<string>")))
        .toDF("position", "level")
        .dropna()
        .distinct()
    )
    reference_levels = levels.groupBy("position").agg(F.min("level").alias("level"))
    numeric_predictors = predictor_info.filter(~F.col("is_text")).select(
        "position", F.lit(None).alias("level")
    )
    numbered, width = number_rows(
        levels.join(reference_levels, ["position", "level"], "anti").union(
            numeric_predictors
        ),
        ["position", "level"],
    )
    columns = numbered.select(
        "position", "level", (F.col("row_no") - 1).cast("int").alias("index")
    )
    lookup = broadcast_if_small(columns)
    encoded = complete_rows
    cells = []
    numeric_indices = dict(
        columns.filter(F.col("level").isNull()).select("position", "index").collect()
    )
    for position, name in enumerate(predictors):
        if is_categorical[position]:
            level_indices = lookup.filter(F.col("position") == position).select(
                "level", "index"
            )
            encoded = encoded.join(
                level_indices.toDF(name, f"_index_{position}"), name, "left"
            )
            index = F.col(f"_index_{position}")
            entry = F.lit(1.0)
        else:
            index = F.lit(numeric_indices[position])
            entry = as_column(name).cast("double")
        cells.append(F.struct(index.alias("index"), entry.alias("entry")))
    nonzero_cells = F.filter(
        F.array(*cells), lambda cell: cell["index"].isNotNull() & (cell.entry != 0)
    )
    rows = encoded.select(key, nonzero_cells.alias("cells")).select(
        key,
        F.lit(width).alias("width"),
        F.col("cells.index").alias("indices"),
        F.col("cells.entry").alias("entries"),
    )
    return DesignMatrix(
        rows,
        columns.join(predictor_info, "position").select("index", "predictor", "level"),
    )
