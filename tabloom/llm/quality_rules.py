"""Unsupervised quality filtering: two fixed thresholds, then outlier detection per peer group.

Text statistics vary by language and source, so each group gets its own robust estimate of location
and scatter. The sample covariance would be inflated by the very outliers it is meant to detect.
Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import as_column
from tabloom.llm.robust_scatter import (
    chi_square_critical_value,
    fit_robust_scatter,
    squared_mahalanobis_distance,
)
from tabloom.llm.text_statistics import text_statistics
from tabloom.plans.materialize import join_skewed, stage

# Maps each variance-stabilised feature to a floor on its standard deviation. Most texts have no
# symbols or repeats at all, so without the floor a single symbol would make a text an outlier.
FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "ln(n_distinct_words) / ln(n_words + 1)": 0.02,
    "asin(sqrt(n_letters / word_chars))": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_dup_lines / n_lines))": 0.16,
    "asin(sqrt(n_repeat_words / n_words))": 0.16,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering.

    A text fails outright if it has fewer than `min_words` words or more than `max_repeat_percent`
    percent repeated words. The remaining texts are tested for outliers within their peer group.
    `support` is the fraction of a group that must be inliers, and `false_alarms` is the false
    positive rate on normally distributed data, which sets the distance cutoff. Fitting a group
    requires at least `min_peers` texts.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.7
    false_alarms: float = 1e-4
    min_peers: int = 30


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ("doc_id",),
    peers: Sequence[str] = ("lang", "source"),
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `keep` columns, `text_statistics`, `base_failed`, `kept` and `distance`.

    Texts are grouped by the `peers` columns, with null treated as a regular value. Groups that are
    too small are pooled by repeatedly dropping the last grouping column. `distance` is the
    Mahalanobis distance from the group's centre. It is null for texts that fail the fixed
    thresholds, including null and empty ones. It is also null when even the coarsest pool is too
    small, in which case the text is kept.

    Duplicate rows all count towards the estimates and get the same result, and rows with tied
    distances are weighted equally. Texts of any length are read once and never shuffled. Other
    columns are ignored, and a result column replaces any `keep` column of the same name. Empty
    input produces an empty result.
    """
    features_df = stage(_compute_features(docs, rules, keep, peers, text_column))
    flagged_df = _with_quality_flags(
        features_df, _fit_peer_distributions(features_df, rules, len(peers)), rules
    )
    result_columns = [
        *flagged_df.select("counts.*").columns,
        "base_failed",
        "kept",
        "distance",
    ]
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in keep
        if name.lower() not in result_columns
    ]
    return flagged_df.select(
        *passthrough_columns, "counts.*", "base_failed", "kept", "distance"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    peers: Sequence[str] = ("lang", "source"),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `evaluate_quality` keeps, including duplicates, with all their columns.

    Features are computed twice, which is cheaper than joining the results back to the texts.
    """
    distributions_df = _fit_peer_distributions(
        stage(_compute_features(docs, rules, peers, peers, text_column)),
        rules,
        len(peers),
    )
    features_df = _compute_features(docs, rules, docs.columns, peers, text_column)
    return (
        _with_quality_flags(features_df, distributions_df, rules)
        .filter("kept")
        .select("row.*")
    )


def _compute_features(
    docs: DataFrame,
    rules: QualityRules,
    keep: Sequence[str],
    peers: Sequence[str],
    text_column: str,
) -> DataFrame:
    """Compute the `row`, `peers`, `counts`, `base_failed` and `vector` columns.

    `row` is a struct of the `keep` columns. The feature `vector` is null if `base_failed` is true.
    """
    counts_df = docs.select(
        F.struct(*map(as_column, keep or [F.lit(0)])).alias("row"),
        F.array(*[as_column(name).cast("string") for name in peers]).cast(
            "array<string>"
        ),
        # Wrapping the counts in explode() stops Spark from recomputing them for every reference.
        F.explode(F.array(text_statistics(as_column(text_column)))),
    ).toDF("row", "peers", "counts")
    base_failed = F.expr(
        f"n_words < {max(rules.min_words, 1)} "
        f"OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    vector = F.when(~base_failed, F.array(*map(F.expr, FEATURES)))
    flattened_df = counts_df.select("*", "counts.*")
    return flattened_df.select(
        *counts_df.columns, base_failed.alias("base_failed"), vector.alias("vector")
    )


def _fit_peer_distributions(
    features_df: DataFrame, rules: QualityRules, n_peer_columns: int
) -> DataFrame:
    """Return the row count (`rows`), fitted `centre` and `precision` matrix per `peers` key."""
    groups_df = features_df.groupBy("peers").agg(
        F.count("*").alias("rows"), F.count("vector").alias("n")
    )
    groups_df = stage(
        groups_df.withColumn(
            "group", F.when(F.col("n") >= rules.min_peers, F.col("peers"))
        )
    )
    for prefix_length in reversed(range(n_peer_columns)):
        prefixed_df = groups_df.withColumn("wider", F.slice("peers", 1, prefix_length))
        unassigned_count = F.sum(F.when(F.isnull("group"), F.col("n"))).alias(
            "unplaced"
        )
        sizes_df = prefixed_df.groupBy("wider").agg(
            unassigned_count, F.count("*").alias("members")
        )
        group = F.coalesce(
            "group", F.when(F.col("unplaced") >= rules.min_peers, F.col("wider"))
        )
        pooled_df = join_skewed(
            prefixed_df, sizes_df, "wider", rows="members"
        ).withColumn("group", group)
        groups_df = stage(pooled_df.select(*groups_df.columns))

    assigned_df = groups_df.filter(F.isnotnull("group")).drop("n")
    vectors_df = join_skewed(
        features_df.filter(F.isnotnull("vector")), assigned_df, "peers", rows="rows"
    )
    std_floors = list(FEATURES.values())
    estimates_df = fit_robust_scatter(
        stage(vectors_df.select("group", "vector")), std_floors, rules.support
    )
    distributions_df = join_skewed(assigned_df, estimates_df, "group", rows="n")
    all_groups_df = distributions_df.unionByName(
        groups_df.filter(F.isnull("group")), allowMissingColumns=True
    )
    return all_groups_df.select("peers", "rows", "centre", "precision")


def _with_quality_flags(
    features_df: DataFrame, distributions_df: DataFrame, rules: QualityRules
) -> DataFrame:
    max_distance = chi_square_critical_value(rules.false_alarms, len(FEATURES)) ** 0.5
    is_scorable = F.isnotnull("vector") & F.isnotnull("centre")
    distance = F.when(is_scorable, F.sqrt(squared_mahalanobis_distance(len(FEATURES))))
    is_kept = ~F.col("base_failed") & F.coalesce(
        F.col("distance") <= max_distance, F.lit(True)
    )
    joined_df = join_skewed(features_df, distributions_df, "peers", rows="rows")
    return joined_df.withColumn("distance", distance).withColumn("kept", is_kept)
