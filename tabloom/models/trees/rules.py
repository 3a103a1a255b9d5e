"""Decision lists: ordered if-then rules on categorical features, extracted from a pruned tree."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import as_column, collection_literal
from tabloom.models.trees.forest import LEAF, Forest
from tabloom.models.trees.gains import information_gain
from tabloom.models.trees.growing import GrowthParams, grow
from tabloom.models.trees.training import TrainingSet

# The information gain, in nats, at which a split is significant at the 1% level.
GAIN_SIGNIFICANCE_THRESHOLD = 3.3


@dataclass(frozen=True)
class Rule:
    """Predicts `is_positive` when every feature equals its value in `levels` (None for null)."""

    levels: dict[str, str | None]
    is_positive: bool

    def is_met(self) -> Column:
        """Return a boolean column that is true when a row satisfies all conditions."""
        conditions = (
            as_column(feature).eqNullSafe(level)
            for feature, level in self.levels.items()
        )
        return reduce(and_, conditions, F.lit(True))


@dataclass(frozen=True)
class RuleList:
    """Ordered rules where the first match applies. Only the last rule has no conditions."""

    rules: list[Rule]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        features: Sequence[str],
        is_positive: Column,
        max_rules: int = 100,
        min_rows: int = 2,
        min_gain: float = GAIN_SIGNIFICANCE_THRESHOLD,
    ) -> Self:
        """Grow a tree by information gain and prune it to at most `max_rules` leaves.

        Regardless of table size, a split must gain `min_gain` and a rule must correct `min_rows`
        errors. Leaves are listed with true branches first. A row that reaches a rule has failed all
        earlier ones, which makes every negated condition on the leaf's path redundant.
        """
        params = GrowthParams(
            max_rules, information_gain, min_leaf=min_rows, min_gain=min_gain
        )
        with TrainingSet(df, key, features, is_positive) as training_set:
            tree = grow(training_set, params)
        penalty = max(min_rows - 0.5, 0.5) / max(tree.misclassified()[0], 1)
        while len(rules := _rules(tree.pruned(tree.misclassified(), penalty))) > max(
            max_rules, 1
        ):
            penalty *= 1.5
        return cls(rules)

    def with_verdict(self, df: DataFrame) -> DataFrame:
        """Add the first matching `rule_no` (1-based) and its prediction `is_positive`.

        Both are computed as row-level column expressions.
        """
        matches = [
            F.when(rule.is_met(), rule_no)
            for rule_no, rule in enumerate(self.rules, start=1)
        ]
        predictions = collection_literal(
            [rule.is_positive for rule in self.rules], "array<boolean>"
        )
        matched_df = df.withColumn("rule_no", F.coalesce(*matches))
        return matched_df.withColumn(
            "is_positive", F.element_at(predictions, F.col("rule_no"))
        )


def _rules(tree: Forest) -> list[Rule]:
    splits = tree.coding.questions
    means = tree.mean
    rules = []
    for node, path in tree.paths():
        if tree.question[node] == LEAF:
            levels = {}
            for split_id in (split_id for split_id, is_equal in path if is_equal):
                feature = splits.predictors[splits.predictor[split_id]]
                levels[feature.name] = [None, *feature.levels][splits.highest[split_id]]
            rules.append(Rule(levels, bool(means[node] > 0.5)))
    return rules
