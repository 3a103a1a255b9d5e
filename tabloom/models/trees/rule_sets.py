"""Boosted sets of unordered, overlapping rules on categorical features (Quinlan, 1993 and 1996).

Each boosting trial grows a tree and extracts one rule per root-to-leaf path. It prunes unnecessary
conditions, which lets rules overlap, then greedily selects the subset that minimizes voting error
plus a complexity penalty. Rows are first aggregated into counts per combination of feature values.
Every later step is a pass over those counts, and fitted rules are plain SQL predicates.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import quoted, sql_string_literal
from tabloom.models.trees.forest import LEAF
from tabloom.models.trees.gains import information_gain
from tabloom.models.trees.growing import GrowthParams, grow
from tabloom.models.trees.multiway import GAIN_SIGNIFICANCE_THRESHOLD, estimated_errors
from tabloom.models.trees.questions import CandidateSplits
from tabloom.models.trees.training import TrainingSet
from tabloom.plans.blocks import Block
from tabloom.plans.materialize import CheckpointChain

MAX_TESTS = 20
# Complexity penalty: the number of errors each condition must prevent to be included in a rule set.
PENALTY_PER_CONDITION = 0.25
# Votes are rounded to multiples of this, so that ties are exact regardless of summation order.
VOTE_RESOLUTION = 2.0**-12


@dataclass(frozen=True)
class Condition:
    """A null-safe equality or inequality test on a feature; a `level` of None means null."""

    trait: str
    level: str | None
    is_equal: bool

    def __str__(self) -> str:
        return f"{self.trait}{'=' if self.is_equal else '!='}{self.level}"

    def sql(self) -> str:
        literal = "NULL" if self.level is None else sql_string_literal(self.level)
        return f"{'' if self.is_equal else 'NOT '}({quoted(self.trait)} <=> {literal})"


@dataclass(frozen=True)
class VotingRule:
    """A rule that votes for its class when all conditions hold, weighted by its smoothed accuracy."""

    conditions: list[Condition]
    is_positive: bool
    vote: float

    def sql(self) -> str:
        return " AND ".join(condition.sql() for condition in self.conditions) or "true"


@dataclass(frozen=True)
class RuleSet:
    """One boosting trial: its rules, the default class for tied votes, and its ensemble `weight`."""

    rules: list[VotingRule]
    default: bool
    weight: float

    def sql(self) -> str:
        """Return a SQL predicate that is true when the rule set predicts the positive class."""
        votes = (
            f"if({r.sql()}, {r.vote if r.is_positive else -r.vote}D, 0D)"
            for r in self.rules
        )
        return f"{' + '.join(['0D', *votes])} {'>=' if self.default else '>'} 0"


@dataclass(frozen=True)
class BoostedRules:
    """An ensemble of rule sets combined by weighted vote; ties go to the positive class."""

    trials: list[RuleSet]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        is_positive: Column,
        trials: int = 3,
        min_rows: int = 1,
        max_rules: int = 100,
    ) -> Self:
        """Fit rule sets in sequence, upweighting misclassified rows as in AdaBoost.M1.

        Each trial's tree has at most `max_rules` leaves, each with at least the weight of
        `min_rows` average rows. Boosting stops early after a trial with no errors, or before adding
        a later trial that is no better than chance. An empty DataFrame produces no trials.
        """
        grouped = df.groupBy(*map(quoted, features), is_positive.alias("_positive"))
        counts_df = grouped.agg(F.count("*").cast("double").alias("_weight"))
        checkpoints, rule_sets = CheckpointChain(), []
        weighted_df = checkpoints.advance(
            counts_df.withColumn, "_key", F.xxhash64(*map(quoted, features))
        )
        weight = F.col("_weight")
        positive_weight = weight * F.col("_positive").cast("int")
        while len(rule_sets) < trials:
            with TrainingSet(
                weighted_df, "_key", features, positive_weight, weight=weight
            ) as training_set:
                if not training_set.rows:
                    break
                rules, default, error_weight, total_weight = _learn_rule_set(
                    training_set, min_rows, max_rules
                )
            if rule_sets and 2 * error_weight >= total_weight:
                break
            alpha = 0.5 * math.log(
                (total_weight - error_weight + 0.5) / (error_weight + 0.5)
            )
            rule_sets.append(
                RuleSet(rules, default, max(_quantize_vote(alpha), VOTE_RESOLUTION))
            )
            if error_weight < 1e-9 * total_weight or len(rule_sets) == trials:
                break
            is_misclassified = F.expr(rule_sets[-1].sql()) != F.col("_positive")
            factor = F.when(is_misclassified, math.exp(alpha)).otherwise(1.0)
            normalizer = total_weight / (
                total_weight + math.expm1(alpha) * error_weight
            )
            weighted_df = checkpoints.advance(
                weighted_df.withColumn, "_weight", weight * factor * normalizer
            )
        return cls(rule_sets)

    def verdict(self) -> Column:
        """Return a boolean column that is true when the ensemble predicts the positive class."""
        votes = (
            f"if({trial.sql()}, {trial.weight}D, {-trial.weight}D)"
            for trial in self.trials
        )
        return F.expr(f"{' + '.join(['0D', *votes])} >= 0")


class _CandidateRule(NamedTuple):
    """A rule during training: its conditions as (split index, outcome) pairs, and its class."""

    tests: tuple[tuple[int, bool], ...]
    is_positive: bool

    def failures(self, questions: CandidateSplits, block: Block) -> np.ndarray:
        """Return a (condition, row) mask that is true where the row fails the condition."""
        split_ids, expected = map(np.array, zip(*self.tests))
        is_equal = (
            block["codes"][0][questions.predictor[split_ids]]
            == questions.highest[split_ids, None]
        )
        return is_equal != expected[:, None]

    def conditions(self, questions: CandidateSplits) -> list[Condition]:
        features = [
            questions.predictors[questions.predictor[split_id]]
            for split_id, _ in self.tests
        ]
        return [
            Condition(
                feature.name,
                [None, *feature.levels][questions.highest[split_id]],
                is_equal,
            )
            for feature, (split_id, is_equal) in zip(features, self.tests)
        ]


def _learn_rule_set(training_set: TrainingSet, min_rows: int, max_rules: int) -> tuple:
    """Fit one trial and return its rules, default class, misclassified weight and total weight."""
    questions = training_set.coding.questions
    coverage = _simplify_rules(
        training_set, _extract_rules(training_set, min_rows, max_rules)
    )
    drafts = list(coverage)
    votes = np.array(
        [_quantize_vote((n - errors + 1) / (n + 2)) for n, errors in coverage.values()]
    )
    signed_votes = np.where([rule.is_positive for rule in drafts], votes, -votes)
    penalties = PENALTY_PER_CONDITION * np.array([len(rule.tests) for rule in drafts])
    chosen = np.zeros(len(drafts), bool)
    while True:
        error_deltas, confusion = training_set.blocks.total(
            partial(_evaluate_rule_toggles, questions, drafts, signed_votes, chosen)
        )
        gains = -error_deltas - np.where(chosen, -penalties, penalties)
        if gains.max(initial=0) <= 1e-9 * confusion.sum():
            break
        chosen[gains.argmax()] ^= True
    predicted_negative, tied, predicted_positive = confusion
    negative_weight, positive_weight = tied if tied.any() else confusion.sum(axis=0)
    default = bool(positive_weight >= negative_weight)
    rules = [
        VotingRule(
            drafts[i].conditions(questions), drafts[i].is_positive, float(votes[i])
        )
        for i in np.argsort(-votes, kind="stable")
        if chosen[i]
    ]
    error_weight = (
        predicted_negative[1] + predicted_positive[0] + tied[int(not default)]
    )
    return rules, default, float(error_weight), float(confusion.sum())


def _extract_rules(
    training_set: TrainingSet, min_rows: int, max_rules: int
) -> list[_CandidateRule]:
    params = GrowthParams(
        MAX_TESTS,
        information_gain,
        min_leaf=min_rows,
        min_gain=GAIN_SIGNIFICANCE_THRESHOLD,
    )
    tree = full_tree = grow(training_set, params)
    penalty = PENALTY_PER_CONDITION / max(full_tree.misclassified()[0], 1)
    while (tree.reached() & (tree.question == LEAF)).sum() > max(max_rules, 1):
        tree, penalty = (
            full_tree.pruned(full_tree.misclassified(), penalty),
            penalty * 1.5,
        )
    leaves = [
        (node, path)
        for node, path in tree.paths()
        if path and tree.question[node] == LEAF
    ]
    return [
        _CandidateRule(tuple(sorted(path)), bool(tree.mean[node] > 0.5))
        for node, path in leaves
    ]


def _simplify_rules(
    training_set: TrainingSet, drafts: list[_CandidateRule]
) -> dict[_CandidateRule, tuple[float, float]]:
    """Prune and deduplicate rules, mapping each to its covered weight and misclassified weight.

    Each pass drops the condition whose removal gives the rule the lowest pessimistic error rate,
    unless that would increase the rate.
    """
    simplified = {}
    while drafts:
        coverage = training_set.blocks.total(
            partial(_compute_coverage, training_set.coding.questions, drafts)
        )
        pruned_rules = []
        for rule, sums in zip(drafts, coverage):
            weight, error_weight = np.vstack([sums[0], sums[0] + sums[1:]]).T
            current_rate, *pruned_rates = (
                estimated_errors(weight, error_weight) / weight
            )
            if len(pruned_rates) > 1 and min(pruned_rates) <= current_rate:
                drop_idx = int(np.argmin(pruned_rates))
                pruned_rules.append(
                    rule._replace(
                        tests=rule.tests[:drop_idx] + rule.tests[drop_idx + 1 :]
                    )
                )
            else:
                simplified[rule] = weight[0], error_weight[0]
        drafts = [
            rule for rule in dict.fromkeys(pruned_rules) if rule not in simplified
        ]
    return simplified


def _class_weights(block: Block) -> np.ndarray:
    return np.column_stack([block["weight"] - block["target"], block["target"]])


def _compute_coverage(
    questions: CandidateSplits, drafts: list[_CandidateRule], block: Block
) -> list[np.ndarray]:
    """Return an array of (total weight, misclassified weight) pairs for each rule.

    The first pair is for the rows the rule covers. It is followed by one pair per condition, for
    the rows that fail only that condition.
    """
    class_weights = _class_weights(block)
    coverage = []
    for rule in drafts:
        failures = rule.failures(questions, block)
        num_failed = failures.sum(axis=0)
        row_weights = np.column_stack(
            [block["weight"], class_weights[:, int(not rule.is_positive)]]
        )
        coverage.append(
            np.vstack([num_failed == 0, failures & (num_failed == 1)]) @ row_weights
        )
    return coverage


def _evaluate_rule_toggles(
    questions: CandidateSplits,
    drafts: list[_CandidateRule],
    votes: np.ndarray,
    chosen: np.ndarray,
    block: Block,
) -> list[np.ndarray]:
    """Return the change in error from adding or removing each rule, and the confusion matrix.

    The matrix holds the class weights for each current outcome: negative, tied and positive.
    A tied vote counts as half an error, so that rules are selected for both classes.
    """
    class_weights = _class_weights(block)
    matches = np.array(
        [~rule.failures(questions, block).any(axis=0) for rule in drafts]
    )
    row_votes = votes[:, None] * matches.reshape(len(drafts), len(class_weights))
    scores = chosen @ row_votes
    sign_changes = np.sign(
        scores + np.where(chosen, -1, 1)[:, None] * row_votes
    ) - np.sign(scores)
    confusion = (np.sign(scores) == [[-1], [0], [1]]) @ class_weights
    return [sign_changes @ (class_weights[:, 0] - class_weights[:, 1]) / 2, confusion]


def _quantize_vote(vote: float) -> float:
    return round(vote / VOTE_RESOLUTION) * VOTE_RESOLUTION
