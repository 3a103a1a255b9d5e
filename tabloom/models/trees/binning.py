"""Find candidate split levels and thresholds for trees, using exact counts over all rows."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import quoted
from tabloom.models.trees.questions import BinnedPredictor, CandidateSplits
from tabloom.plans.materialize import checkpoint
from tabloom.plans.ordering import with_running_totals

# Up to this many distinct values are collected directly; beyond that, Spark filters them first.
MAX_COLLECTED_VALUES = 2**17
# Each tree node needs a histogram with one bin per level and threshold, so their number is capped.
MAX_CANDIDATE_SPLITS = 2**21


def find_candidate_splits(
    df: DataFrame, predictors: Sequence[str], folds: int, max_bins: int | None
) -> tuple[CandidateSplits, int]:
    """Return the candidate splits for the predictors, and the row count.

    A categorical predictor keeps every level. A numeric predictor gets a threshold between each
    pair of adjacent values, or at `max_bins` exact quantiles if it has more distinct values than
    that. With `folds`, both are also computed with each value of the `fold` column held out in
    turn.
    """
    categorical_cols = {name for name, dtype in df.dtypes if dtype == "string"}
    count_cols = [f"n_{held_out_fold}" for held_out_fold in range(folds + 1)]
    counts_df = _value_counts(df, predictors, categorical_cols, count_cols)
    table = counts_df.limit(MAX_COLLECTED_VALUES + 1).toArrow()
    is_filtered = len(table) > MAX_COLLECTED_VALUES
    if is_filtered:
        table = (
            _filter_threshold_candidates(checkpoint(counts_df), count_cols, max_bins)
            .limit(MAX_CANDIDATE_SPLITS + 1)
            .toArrow()
        )
        if len(table) > MAX_CANDIDATE_SPLITS:
            raise ValueError(
                f"there are more than {MAX_CANDIDATE_SPLITS} levels and thresholds"
            )

    binned, num_rows = [], 0
    for i, name in enumerate(predictors):
        column = "level" if name in categorical_cols else "value"
        predictor_table = table.filter(pc.equal(table["predictor"], i)).sort_by(column)
        counts = np.array(
            [predictor_table[count_col].to_numpy() for count_col in count_cols]
        )
        counts = np.diff(counts, prepend=0) if is_filtered else counts
        values = predictor_table[column].drop_null()
        num_rows, counts = int(counts[0].sum()), counts[:, : len(values)]
        if name in categorical_cols:
            binned.append(
                BinnedPredictor(
                    name, True, values.to_pylist(), counts > 0, np.zeros((0, 0))
                )
            )
        else:
            thresholds = [
                _select_thresholds(values.to_numpy(), fold_counts, max_bins)
                for fold_counts in counts
            ]
            width = max(map(len, thresholds))
            padded = [
                np.pad(row, (0, width - len(row)), constant_values=np.inf)
                for row in thresholds
            ]
            binned.append(
                BinnedPredictor(
                    name, False, [], np.zeros((0, 0), bool), np.array(padded)
                )
            )
    return CandidateSplits(binned), num_rows


def _value_counts(
    df: DataFrame,
    predictors: Sequence[str],
    categorical_cols: set[str],
    count_cols: list[str],
) -> DataFrame:
    """Count rows by `predictor` and `level` or `value`, overall and with each fold held out.

    Missing and non-finite values are grouped under null.
    """
    stack_args = []
    for i, name in enumerate(predictors):
        value = f"double({quoted(name)})"
        numeric_args = f"NULL, if(abs({value}) < double('inf'), {value}, NULL)"
        stack_args.append(
            f"{i}, "
            + (f"{quoted(name)}, NULL" if name in categorical_cols else numeric_args)
        )
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (predictor, level, value)"
    long_df = df.selectExpr(stack_expr, "fold" if len(count_cols) > 1 else "0 AS fold")
    train_counts = [
        F.count_if(F.col("fold") != fold) for fold in range(1, len(count_cols))
    ]
    aggs = [
        agg.alias(name) for name, agg in zip(count_cols, [F.count("*"), *train_counts])
    ]
    group_keys = F.col("level").cast("string"), F.col("value").cast("double")
    return long_df.groupBy("predictor", *group_keys).agg(*aggs)


def _filter_threshold_candidates(
    counts: DataFrame, count_cols: list[str], max_bins: int | None
) -> DataFrame:
    """Keep only the rows that `_select_thresholds` can pick or depends on.

    The returned counts are cumulative. Rows for categorical levels and nulls are always kept.
    """
    num_bins = max_bins or MAX_CANDIDATE_SPLITS
    sum_exprs = {name: F.col(name) for name in count_cols}
    sum_exprs |= {
        f"values_{name}": (F.col(name) > 0).cast("bigint") for name in count_cols
    }
    order_by = [F.asc_nulls_last("level"), F.asc_nulls_last("value")]
    running_df = with_running_totals(counts, order_by, sum_exprs, ["predictor"])
    missing_df = counts.filter("level IS NULL AND value IS NULL").select(
        "predictor", *[F.col(name).alias(f"missing_{name}") for name in count_cols]
    )
    conditions = [F.col("value").isNull()]
    for name in count_cols:
        non_null_count = f"greatest(total_{name} - coalesce(missing_{name}, 0), 1)"
        previous_bin = f"(running_{name} - {name}) * {num_bins} div {non_null_count}"
        crosses_bin_edge = (
            f"running_{name} * {num_bins} div {non_null_count} > {previous_bin}"
        )
        conditions.append(
            F.expr(
                f"{name} > 0 AND (running_values_{name} <= {num_bins + 1} OR {crosses_bin_edge})"
            )
        )
    filtered_df = running_df.join(F.broadcast(missing_df), "predictor", "left").filter(
        reduce(or_, conditions)
    )
    return filtered_df.selectExpr(
        "predictor", "level", "value", *[f"running_{n} AS {n}" for n in count_cols]
    )


def _select_thresholds(
    values: np.ndarray, counts: np.ndarray, max_bins: int | None
) -> np.ndarray:
    values = values[counts > 0]
    counts = counts[counts > 0]
    if max_bins is None or len(values) <= max_bins:
        return values[:-1] / 2 + values[1:] / 2
    edges_crossed = np.diff(counts.cumsum() * max_bins // counts.sum(), prepend=0)
    # A value frequent enough to fill a whole bin also gets a threshold just below it.
    lower_thresholds = np.nextafter(values[1:][edges_crossed[1:] > 1], -np.inf)
    return np.union1d(values[edges_crossed > 0][:-1], lower_thresholds)
