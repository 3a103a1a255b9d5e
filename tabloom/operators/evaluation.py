"""Evaluation metrics for classification and regression. All metrics can be computed per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnOrName, as_column, collection_literal
from tabloom.functions.numbers import pearson
from tabloom.plans.ordering import with_running_totals

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def confusion_counts(
    df: DataFrame,
    truth: Column,
    prediction: Column,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count `tp`, `fp`, `fn` and `tn` from boolean `truth` and `prediction` expressions."""
    conditions = (
        truth & prediction,
        ~truth & prediction,
        truth & ~prediction,
        ~truth & ~prediction,
    )
    counts = [
        _weighted_count_if(cond, weight).alias(name)
        for name, cond in zip(CONFUSION_COLUMNS, conditions)
    ]
    return df.groupBy(*by).agg(*counts)


def _weighted_count_if(condition: Column, weight: str | None) -> Column:
    return (
        F.sum(F.when(condition, F.col(weight)).otherwise(0))
        if weight
        else F.count_if(condition)
    )


def total_count() -> Column:
    """Return the sum of the four `confusion_counts` columns."""
    return sum(map(F.col, CONFUSION_COLUMNS))


def class_metrics() -> dict[str, Column]:
    """Return binary classification metrics over `confusion_counts`; undefined metrics are null."""
    tp, fp, fn, tn = (F.col(name).cast("double") for name in CONFUSION_COLUMNS)
    n, determinant = total_count(), tp * tn - fp * fn
    sensitivity = F.try_divide(tp, tp + fn)
    specificity = F.try_divide(tn, tn + fp)
    return {
        "accuracy": F.try_divide(tp + tn, n),
        "error_rate": F.try_divide(fp + fn, n),
        "sensitivity": sensitivity,
        "specificity": specificity,
        "ppv": F.try_divide(tp, tp + fp),
        "npv": F.try_divide(tn, tn + fn),
        "f_measure": F.try_divide(2 * tp, 2 * tp + fp + fn),
        "detection_prevalence": F.try_divide(tp + fp, n),
        "balanced_accuracy": (sensitivity + specificity) / 2,
        "j_index": sensitivity + specificity - 1,
        "kappa": F.try_divide(
            2 * determinant, (tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)
        ),
        "mcc": F.try_divide(
            determinant, F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
        ),
    }


def with_class_metrics(
    counts: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Add the named `class_metrics`, or all of them, to a table of confusion counts."""
    metrics = class_metrics()
    return counts.withColumns({name: metrics[name] for name in names or metrics})


def confusion_matrix(
    df: DataFrame, actual: str, predicted: str, levels: Sequence, by: Sequence[str] = ()
) -> DataFrame:
    """Return a confusion matrix with one row per pair of `levels`, including empty cells.

    Each cell has its row, column and grand totals, and its proportion of each.
    """
    labels = collection_literal(list(levels), f"array<{dict(df.dtypes)[actual]}>")
    level_positions = F.explode(F.sequence(F.lit(1), F.lit(max(len(levels), 1))))

    def cell_id(row: Column | int, column: Column | int) -> Column:
        """Return a cell's flattened index; row 0 and column 0 hold the marginal totals."""
        return F.lit(row).cast("bigint") * (len(levels) + 1) + column

    def cell_count(row: Column | int, column: Column | int) -> Column:
        return F.coalesce(F.try_element_at("cells", cell_id(row, column)), F.lit(0))

    row, column = F.col("row"), F.col("column")
    cell_and_margin_ids = F.array(
        cell_id(row, column), cell_id(row, 0), cell_id(0, column), cell_id(0, 0)
    )
    return (
        df.groupBy(
            *by,
            F.array_position(labels, as_column(actual)).alias("row"),
            F.array_position(labels, as_column(predicted)).alias("column"),
        )
        .count()
        .filter((row > 0) & (column > 0))
        .withColumn("cell", F.explode(cell_and_margin_ids))
        .groupBy(*by, "cell")
        .agg(F.sum("count").alias("n"))
        .groupBy(*by)
        .agg(F.map_from_entries(F.collect_list(F.struct("cell", "n"))).alias("cells"))
        .withColumn("row", level_positions)
        .withColumn("column", level_positions)
        .select(
            *by,
            F.try_element_at(labels, row).alias("actual"),
            F.try_element_at(labels, column).alias("predicted"),
            cell_count(row, column).alias("n"),
            cell_count(row, 0).alias("row_total"),
            cell_count(0, column).alias("column_total"),
            cell_count(0, 0).alias("total"),
        )
        .transform(_with_proportions)
    )


def binary_confusion_matrix(
    counts: DataFrame, negative: str | int, positive: str | int, by: Sequence[str] = ()
) -> DataFrame:
    """Reshape `confusion_counts` to the `confusion_matrix` layout without rescanning the data."""
    label_pairs = [
        (positive, positive),
        (negative, positive),
        (positive, negative),
        (negative, negative),
    ]
    cells = dict(zip(label_pairs, map(F.col, CONFUSION_COLUMNS)))
    cell_structs = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            n.alias("n"),
            (cells[actual, negative] + cells[actual, positive]).alias("row_total"),
            (cells[negative, predicted] + cells[positive, predicted]).alias(
                "column_total"
            ),
        )
        for (actual, predicted), n in cells.items()
    ]
    return _with_proportions(
        counts.select(
            *by, F.inline(F.array(*cell_structs)), total_count().alias("total")
        )
    )


def _with_proportions(cells: DataFrame) -> DataFrame:
    denominators = {
        "row_share": "row_total",
        "column_share": "column_total",
        "total_share": "total",
    }
    return cells.withColumns(
        {name: F.try_divide("n", total) for name, total in denominators.items()}
    )


def agreement(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n`, `n_agree`, `accuracy` and Cohen's `kappa` for any number of classes."""
    actual = as_column(actual)
    predicted = as_column(predicted)
    label_structs = F.array(
        F.struct(actual.alias("label"), F.lit(True).alias("is_actual")),
        F.struct(predicted.alias("label"), F.lit(False).alias("is_actual")),
    )
    label_counts = (
        df.select(*by, (actual == predicted).alias("agrees"), F.inline(label_structs))
        .groupBy(*by, "label")
        .agg(
            F.count_if("is_actual").alias("actual"),
            F.count_if(~F.col("is_actual")).cast("double").alias("predicted"),
            F.count_if(F.col("is_actual") & F.col("agrees")).alias("agree"),
        )
    )
    n, n_agree = F.sum("actual"), F.sum("agree")
    expected_agreement = F.try_divide(F.sum(F.col("actual") * F.col("predicted")), n**2)
    return label_counts.groupBy(*by).agg(
        n.alias("n"),
        n_agree.alias("n_agree"),
        F.try_divide(n_agree, n).alias("accuracy"),
        F.try_divide(
            F.try_divide(n_agree, n) - expected_agreement, 1 - expected_agreement
        ).alias("kappa"),
    )


class ScoreRanking:
    """Positive and negative counts per distinct score, with running totals by descending score."""

    def __init__(
        self,
        df: DataFrame,
        truth: Column,
        score: str,
        by: Sequence[str] = (),
        weight: str | None = None,
    ):
        """Aggregate class counts by score. `weight` optionally names a frequency weight column."""
        score_counts = df.groupBy(*by, as_column(score).alias("score")).agg(
            _weighted_count_if(truth, weight).alias("positive"),
            _weighted_count_if(~truth, weight).alias("negative"),
        )
        sum_columns = {
            "positive": "positive",
            "negative": "negative",
            "points": F.lit(1),
        }
        self._by = by
        self._steps = with_running_totals(
            score_counts.dropna(subset="score"), [F.desc("score")], sum_columns, by
        )

    def roc_curve(self) -> DataFrame:
        """Return one ROC point per score, numbered by descending `threshold` from origin point 0."""
        score_point = F.struct(
            F.col("running_points").alias("point_no"),
            F.col("score").alias("threshold"),
            F.col("running_positive").alias("tp"),
            F.col("running_negative").alias("fp"),
        )
        origin = F.expr("struct(0 AS point_no, NULL AS threshold, 0 AS tp, 0 AS fp)")
        points = F.when(
            F.col("running_points") == 1, F.array(origin, score_point)
        ).otherwise(F.array(score_point))
        negatives = F.col("total_negative")
        return (
            self._steps.select(*self._by, "total_positive", negatives, F.inline(points))
            .withColumn("sensitivity", F.try_divide("tp", "total_positive"))
            .withColumn("specificity", F.try_divide(negatives - F.col("fp"), negatives))
            .drop("total_positive", "total_negative")
        )

    def auc(self) -> DataFrame:
        """Compute the exact AUC: the fraction of concordant pairs, counting ties as half."""
        return self._steps.groupBy(*self._by).agg(
            F.sum("positive").alias("n_positive"),
            F.sum("negative").alias("n_negative"),
            _auc_expr().alias("auc"),
        )


def approximate_auc(
    df: DataFrame,
    truth: Column,
    score: str,
    by: Sequence[str],
    max_error: float = 0.005,
) -> DataFrame:
    """Estimate the AUC to within `max_error` in a single pass, without ranking all scores.

    Each class is summarised by evenly spaced quantiles from a sketch. The error is bounded in rank
    rather than in score, so the bound holds for any score distribution. The quantile spacing and
    the sketch each contribute at most a quarter of `max_error` per class.
    """
    num_quantiles = round(2 / max_error)
    probabilities = collection_literal(
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)], "array<double>"
    )

    def class_quantiles(in_class: Column, positive: int) -> Column:
        quantiles = F.percentile_approx(
            F.when(in_class, F.col(score)), probabilities, 8 * num_quantiles
        )
        class_flags = [
            F.lit(positive).alias("positive"),
            F.lit(1 - positive).alias("negative"),
        ]
        labeled_quantiles = F.transform(
            quantiles, lambda value: F.struct(value.alias("score"), *class_flags)
        )
        return F.coalesce(labeled_quantiles, F.array())

    count_columns = ["n_positive", "n_negative"]
    score_desc_window = Window.partitionBy(*by).orderBy(F.desc("score"))
    return (
        df.groupBy(*by)
        .agg(
            F.count_if(truth).alias("n_positive"),
            F.count_if(~truth).alias("n_negative"),
            F.concat(class_quantiles(truth, 1), class_quantiles(~truth, 0)).alias(
                "stand_ins"
            ),
        )
        .select(*by, *count_columns, F.inline("stand_ins"))
        .groupBy(*by, *count_columns, "score")
        .agg(F.sum("positive").alias("positive"), F.sum("negative").alias("negative"))
        .withColumn("running_positive", F.sum("positive").over(score_desc_window))
        .groupBy(*by, *count_columns)
        .agg(_auc_expr().alias("auc"))
    )


def regression_metric_exprs(
    actual: ColumnOrName, predicted: ColumnOrName
) -> dict[str, Column]:
    """Return aggregate expressions for the regression metrics, keyed by name.

    The metrics are `n`, `rmse`, `mae`, `correlation`, its square `rsq` and the prediction range.
    """
    predicted = as_column(predicted)
    error = predicted - as_column(actual)
    correlation = pearson(predicted, actual)
    metrics = {
        "n": F.count(as_column(actual)),
        "rmse": F.sqrt(F.avg(error * error)),
        "mae": F.avg(F.abs(error)),
        "correlation": correlation,
        "rsq": correlation * correlation,
        "predicted_min": F.min(predicted),
        "predicted_max": F.max(predicted),
    }
    return {name: metric.alias(name) for name, metric in metrics.items()}


def regression_metrics(
    df: DataFrame, actual: ColumnOrName, predicted: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute every metric in `regression_metric_exprs`, returning one row per group."""
    return df.groupBy(*by).agg(*regression_metric_exprs(actual, predicted).values())


def _auc_expr() -> Column:
    """Return the AUC aggregate over ranked scores.

    Each negative contributes the number of higher-scoring positives plus half of the tied ones.
    """
    concordant_pairs = F.sum(
        F.col("negative") * (F.col("running_positive") - F.col("positive") / 2)
    )
    return F.try_divide(
        concordant_pairs, F.sum("positive").cast("double") * F.sum("negative")
    )
