"""Interpretable rule-based classifiers for poisonous versus edible mushrooms."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.jobs.ingest.layouts import MUSHROOM_FIELDS, load_valid_lines
from tabloom.models.trees.rule_sets import BoostedRules, VotingRule
from tabloom.models.trees.rules import RuleList
from tabloom.operators.reports import ClassificationSpec, report_classifier
from tabloom.plans.materialize import create_small_df
from tabloom.sources.runs import Run

EDIBILITY_CLASSES = ClassificationSpec(
    "edible", "poisonous", actual="type", predicted="predicted_type"
)
# veil_type is constant across all rows, so it has no predictive value.
PREDICTORS = [name for name in MUSHROOM_FIELDS if name not in ("type", "veil_type")]
MISSING = "NA"


def mushroom_rule_learner(
    spark: SparkSession,
    data_dir: str,
    *,
    max_rules: int = 100,
    min_rows: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit an ordered if-then rule list and return each rule's coverage and correct count.

    Each row is assigned to the first rule it matches, and missing feature values are filled with
    `NA`. Counts are computed on the training data.
    """
    with Run(spark, "mushroom_rule_learner", output_dir) as run:
        mushrooms = _load_mushrooms(run, data_dir)
        values = mushrooms.unpivot([], MUSHROOM_FIELDS, "field", "value")
        run.report(
            field_values=values.groupBy("field", "value").agg(F.count("*").alias("n"))
        )

        model = RuleList.fit(
            mushrooms,
            "line_id",
            PREDICTORS,
            EDIBILITY_CLASSES.truth(),
            max_rules,
            min_rows,
        )
        predictions = model.with_verdict(mushrooms)
        predictions = predictions.withColumn(
            EDIBILITY_CLASSES.predicted, EDIBILITY_CLASSES.label(F.col("is_positive"))
        )
        run.save_model("rule_list", model)
        report_classifier(run, predictions, EDIBILITY_CLASSES, measured_on="training")
        coverage = predictions.groupBy("rule_no").agg(
            F.count("*").alias("n_covered"),
            F.count_if(F.col("is_positive") == EDIBILITY_CLASSES.truth()).alias(
                "n_correct"
            ),
        )
        rules = (
            _describe_rules(spark, model).join(coverage, "rule_no", "left").fillna(0)
        )
        return run.write("rules", rules)


def mushroom_boosted_rule_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    trials: int = 3,
    min_rows: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit boosted sets of overlapping rules and return each rule's vote and coverage.

    Rule 0 of each trial is its default rule. The run also saves each mushroom's final prediction
    and a classification report marked as measured on the training data.
    """
    with Run(spark, "mushroom_boosted_rule_sets", output_dir) as run:
        mushrooms = _load_mushrooms(run, data_dir)
        model = BoostedRules.fit(
            mushrooms, PREDICTORS, EDIBILITY_CLASSES.truth(), trials, min_rows
        )
        run.save_model("rule_sets", model)
        predicted_label = F.when(model.verdict(), EDIBILITY_CLASSES.positive).otherwise(
            EDIBILITY_CLASSES.negative
        )
        predictions = mushrooms.select(
            "line_id", "type", predicted_label.alias(EDIBILITY_CLASSES.predicted)
        )
        report_classifier(
            run,
            run.write("verdicts", predictions),
            EDIBILITY_CLASSES,
            measured_on="training",
        )
        return run.write("rules", _compute_rule_coverage(model, mushrooms))


def _load_mushrooms(run: Run, data_dir: str) -> DataFrame:
    valid_df = load_valid_lines(run, data_dir, "mushrooms")
    return valid_df.filter(
        F.col("type").isin(EDIBILITY_CLASSES.negative, EDIBILITY_CLASSES.positive)
    ).fillna(MISSING)


def _compute_rule_coverage(model: BoostedRules, mushrooms: DataFrame) -> DataFrame:
    numbered_rules = [
        (trial_no, rule_no, rule, trial.weight)
        for trial_no, trial in enumerate(model.trials, start=1)
        for rule_no, rule in enumerate(
            [VotingRule([], trial.default, 0.0), *trial.rules]
        )
    ]
    predicates = F.expr(
        f"array({', '.join(rule.sql() for _, _, rule, _ in numbered_rules)})"
    )
    matches = mushrooms.select(
        EDIBILITY_CLASSES.truth().alias("truth"),
        F.posexplode(predicates.cast("array<boolean>")),
    )
    count_rows = matches.filter("col").groupBy("pos", "truth").count().collect()
    counts = Counter({(pos, truth): count for pos, truth, count in count_rows})
    rows = [
        (
            trial_no,
            rule_no,
            list(map(str, rule.conditions)),
            (
                EDIBILITY_CLASSES.positive
                if rule.is_positive
                else EDIBILITY_CLASSES.negative
            ),
            counts[pos, False] + counts[pos, True],
            counts[pos, rule.is_positive],
            rule.vote,
            weight,
        )
        for pos, (trial_no, rule_no, rule, weight) in enumerate(numbered_rules)
    ]
    schema = (
        "trial int, rule_no int, conditions array<string>, predicted_type string, "
        "n_covered bigint, n_correct bigint, vote double, trial_weight double"
    )
    return create_small_df(mushrooms.sparkSession, rows, schema)


def _describe_rules(spark: SparkSession, model: RuleList) -> DataFrame:
    rows = [
        (
            rule_no,
            [f"{feature}={level}" for feature, level in rule.levels.items()],
            (
                EDIBILITY_CLASSES.positive
                if rule.is_positive
                else EDIBILITY_CLASSES.negative
            ),
        )
        for rule_no, rule in enumerate(model.rules, start=1)
    ]
    return create_small_df(
        spark, rows, "rule_no int, conditions array<string>, predicted_type string"
    )
