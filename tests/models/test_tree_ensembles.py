"""Test committees, boosted rule sets and permutation importance against reference calculations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabloom.functions.randomness import bootstrap_counts
from tabloom.jobs.laboratory import mushroom_boosted_rule_sets, wine_model_committee
from tabloom.jobs.laboratory.wine import PREDICTORS
from tabloom.jobs.passengers import passenger_permutation_importance
from tabloom.models.trees import permutation
from tabloom.models.trees.committee import Committee
from tabloom.models.trees.forest import LEAF
from tabloom.models.trees.growing import GrowthParams, grow
from tabloom.models.trees.rule_sets import BoostedRules
from tabloom.models.trees.training import TrainingSet
from tabloom.plans.materialize import create_small_df
from tabloom.sources.runs import Run
from tests.support import frame


def decision_path(forest, node, values):
    """Return the node IDs from the given node to the leaf for one row of numeric features."""
    if (split := forest.question[node]) == LEAF:
        return [node]
    splits = forest.coding.questions
    feature_idx = splits.predictor[split]
    threshold = splits.predictors[feature_idx].thresholds[0, splits.highest[split] - 1]
    return [
        node,
        *decision_path(
            forest, forest.yes_child[node] + (values[feature_idx] > threshold), values
        ),
    ]


def test_committee_members_are_smoothed_fits_to_adjusted_targets(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 2))
    y = np.abs(x[:, 0]) * 2 + np.sin(2 * x[:, 1]) + rng.normal(0, 0.1, 600)
    df = create_small_df(
        spark, zip(range(600), *x.T, y), "id int, a double, b double, y double"
    )
    committee = Committee.fit(df, "id", ["a", "b"], "y", members=3, max_depth=3)
    result = frame(committee.with_predictions(df, ["id"]), "id")
    design, target = np.column_stack([np.ones(600), x]), y
    for member, actual in zip(
        committee.members, np.stack(result.members).T, strict=True
    ):
        paths = [decision_path(member.tree, 0, values) for values in x]
        node_masks = {
            node: np.array([node in path for path in paths])
            for node in set().union(*paths)
        }
        fits = {
            n: design @ np.linalg.lstsq(design[mask], target[mask])[0]
            for n, mask in node_masks.items()
        }
        expected = np.array([fits[path[-1]][row] for row, path in enumerate(paths)])
        for row, path in enumerate(paths):
            for child, parent in zip(path[::-1], path[-2::-1]):
                size = node_masks[child].sum()
                expected[row] = (size * expected[row] + 15 * fits[parent][row]) / (
                    size + 15
                )
        assert len(node_masks) > 5 and np.allclose(actual, expected)
        target = 2 * y - expected
    assert np.allclose(result.committee, np.stack(result.members).mean(axis=1))


def test_wine_predictions_are_adjusted_by_nearest_neighbour_residuals(
    spark, sample, output
):
    result = frame(
        wine_model_committee(spark, sample.folder, output_dir=output), "line_id"
    )
    run = Run.latest(spark, "wine_model_committee", output)
    features = frame(run.read("whitewines_lines"), "line_id").loc[
        result.index, PREDICTORS
    ]
    train = result[result.subset == "train"]
    test = result[result.subset == "test"]
    scaled = features / features.loc[train.index].std()
    train_points = scaled.loc[train.index].to_numpy()
    residuals = (train.quality - train.committee).to_numpy()
    for wine, point in zip(test.itertuples(), scaled.loc[test.index].to_numpy()):
        distances = np.abs(train_points - point).sum(axis=1)
        nearest = np.argsort(distances, kind="stable")[:9]
        adjustment = np.average(
            residuals[nearest], weights=1 / (distances[nearest] + 0.5)
        )
        assert wine.predicted == pytest.approx(wine.committee + adjustment)
    assert train.predicted.isna().all() and set(frame(run.read("rules")).member) == {
        1,
        2,
        3,
        4,
        5,
    }
    baseline_mae = (test.quality - train.quality.mean()).abs().mean()
    assert (frame(run.read("test_errors")).mae / baseline_mae).max() <= 0.7


def test_rule_pruning_drops_redundant_conditions(spark):
    bit_exprs = [
        f"if(shiftright(id, {bit}) % 2 = 1, 'on', NULL) AS {name}"
        for bit, name in enumerate("abcd")
    ]
    df = spark.range(1600).selectExpr(*bit_exprs)
    label = F.expr("a || b IS NOT NULL OR c || d IS NOT NULL")
    model = BoostedRules.fit(df, list("abcd"), label)
    (trial,) = model.trials
    positive_rules = [
        "".join(c.trait for c in rule.conditions)
        for rule in trial.rules
        if rule.is_positive
    ]
    assert sorted(positive_rules) == ["ab", "cd"]
    assert df.filter(model.verdict() != label).isEmpty()


def test_mushroom_rule_coverage_and_votes_match_reference(spark, sample, output):
    rules = frame(
        mushroom_boosted_rule_sets(spark, sample.folder, output_dir=output),
        "trial",
        "rule_no",
    )
    run = Run.latest(spark, "mushroom_boosted_rule_sets", output)
    predictions = frame(run.read("verdicts"), "line_id")
    mushrooms = (
        frame(run.read("mushrooms_lines"), "line_id")
        .loc[predictions.index]
        .fillna("NA")
    )

    def match_conditions(conditions):
        parsed = [condition.split("=", 1) for condition in conditions]
        masks = [
            (mushrooms[name.rstrip("!")] == level) != name.endswith("!")
            for name, level in parsed
        ]
        return np.all([np.ones(len(mushrooms), bool), *masks], axis=0)

    ensemble_score = 0
    overlaps = []
    signs = {"edible": -1, "poisonous": 1}
    for _, trial in rules.groupby("trial"):
        rule_masks = np.array(
            [match_conditions(conditions) for conditions in trial.conditions]
        )
        for rule, mask in zip(trial.itertuples(), rule_masks):
            assert (rule.n_covered, rule.n_correct) == (
                mask.sum(),
                (mushrooms.type[mask] == rule.predicted_type).sum(),
            )
            assert all(
                match_conditions(set(rule.conditions) - {c}).sum() > mask.sum()
                for c in rule.conditions
            )
        rule_signs = trial.predicted_type.map(signs).to_numpy()
        net_vote = (rule_signs * trial.vote.to_numpy())[1:] @ rule_masks[1:]
        ensemble_score += trial.trial_weight.iloc[0] * np.where(
            net_vote == 0, rule_signs[0], np.sign(net_vote)
        )
        overlaps.append(rule_masks[1:].sum(axis=0).max() > 1)
    assert np.array_equal(
        ensemble_score >= 0, predictions.predicted_type == "poisonous"
    )
    assert (
        len({frozenset(map(tuple, t.conditions)) for _, t in rules.groupby("trial")})
        == 3
    )
    assert (
        any(overlaps)
        and (predictions.type == predictions.predicted_type).mean() >= 0.985
    )


def test_accuracy_drops_match_row_level_rescoring(spark, monkeypatch):
    monkeypatch.setattr(permutation, "ROWS_PER_GROUP", 100)
    df = spark.range(300).selectExpr("id", "id * 7 % 10 AS a", "id * id % 7 AS b")
    label = F.expr("a + b + id % 3 > 7")
    with TrainingSet(df, "id", ["a", "b", "id"], label) as training:
        forest = grow(
            training, GrowthParams(5, predictors_per_split=2), [0] * 4, bootstrap=True
        )
    importance = permutation.PermutationImportance.measure(
        forest, df.repartition(5), label
    )

    pdf = frame(
        df.withColumns({"y": label, "draw": forest.coding.inputs(df)["draw"]}), "draw"
    )
    for tree in range(4):
        out_of_bag = pdf[bootstrap_counts(pdf.index.to_numpy(), tree) == 0]

        def accuracy(eval_pdf):
            leaves = [
                decision_path(forest, tree, row)[-1]
                for row in eval_pdf[["a", "b", "id"]].to_numpy()
            ]
            return ((forest.mean[leaves] > 0.5) == eval_pdf.y).mean()

        for feature_idx, name in enumerate(["a", "b", "id"]):
            permuted = out_of_bag.copy()
            for group, group_pdf in out_of_bag.groupby(out_of_bag.index % 3):
                order = permutation.generate_permutations(
                    forest.coding.seed, group, tree, 3, len(group_pdf)
                )[feature_idx]
                permuted.loc[group_pdf.index, name] = group_pdf[name].to_numpy()[order]
            assert importance.drops[feature_idx, tree] == pytest.approx(
                accuracy(out_of_bag) - accuracy(permuted)
            )


def test_id_and_noise_features_have_negligible_importance(spark, sample):
    result = frame(passenger_permutation_importance(spark, sample.folder), "feature")
    drops = np.stack(result.tree_drops)
    assert drops.shape == (6, 500) and np.allclose(
        result.importance, drops.mean(axis=1)
    )
    assert np.allclose(
        result.z_score, drops.mean(axis=1) * 500**0.5 / drops.std(axis=1, ddof=1)
    )
    assert set(result.index[result.importance_rank <= 2]) == {"sex", "pclass"}
    assert result.importance[["sex", "pclass"]].min() > 0.035
    assert result.importance[["passenger_id", "rand_vals"]].abs().max() < 0.005
