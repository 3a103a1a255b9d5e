"""Operators checked against brute force, including code paths that normally need large inputs."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabloom.operators import (
    balancing,
    embeddings,
    evaluation,
    frequencies,
    itemsets,
    reshape,
    rows,
    terms,
)
from tabloom.operators.lumping import LumpingRule, lump_levels
from tabloom.operators.scaling import RANGE, ZSCORE, Scaler
from tests.support import frame, to_sorted_tuples


def points(spark, vectors):
    return spark.createDataFrame(
        enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )


def make_clustered_data(n_rows, seed=5):
    rng = np.random.default_rng(seed)
    mixing_matrix = rng.normal(size=(6, 20))
    centres = 3 * rng.normal(size=(8, 6))
    latent = rng.choice(centres, n_rows) + rng.normal(size=(n_rows, 6))
    return latent @ mixing_matrix + 0.1 * rng.normal(size=(n_rows, 20))


@pytest.mark.parametrize("max_candidates", [itemsets.MAX_CANDIDATES, 30, 3])
def test_frequent_itemsets_by_counting_and_by_pattern_growth(spark, max_candidates):
    item_mask = np.random.default_rng(6).random((1500, 8)) < np.linspace(0.3, 0.9, 8)
    baskets = [
        [item for item, present in zip("abcdefgé", row) if present] for row in item_mask
    ]
    counts = Counter(
        s
        for basket in baskets
        for size in (1, 2, 3, 4)
        for s in combinations(basket, size)
    )
    baskets_df = spark.createDataFrame(zip(baskets), "items array<string>")
    actual = itemsets.frequent_itemsets(baskets_df, 150, 4, max_candidates).collect()
    assert {tuple(items): n for items, n in actual} == {
        s: n for s, n in counts.items() if n >= 150
    }


@pytest.mark.parametrize("limit", [10**6, 0])
def test_document_vectors_by_broadcast_and_by_join(spark, limit):
    lexicon = [
        ("up", [0.0, 5.0]),
        ("down", [0.0, -1.0]),
        ("east", [2.0, 0.0]),
        ("flat", [0.0, 0.0]),
    ]
    documents = [(1, ["up", "east", "up", "flat"]), (2, ["up", "down"]), (3, [])]
    vectors_df = embeddings.document_vectors(
        spark.createDataFrame(documents, "id int, words array<string>"),
        "id",
        spark.createDataFrame(lexicon, "word string, embedding array<float>"),
        2,
        [np.array([1.0, 0.0])],
        max_broadcast_bytes=limit,
    )
    result = frame(vectors_df, "id")
    assert list(result.n_known) == [3, 2, 0]
    np.testing.assert_allclose(
        np.stack(result.vector), [[1 / 3, 2 / 3], [0, 0], [0, 0]], rtol=1e-6
    )
    np.testing.assert_allclose(
        np.concatenate(list(result.cosines)), [5**-0.5, np.nan, np.nan]
    )


@pytest.mark.parametrize("max_listed", [10, 1])
def test_removes_stop_words_by_list_and_by_join(spark, max_listed):
    documents_df = spark.createDataFrame(
        [(1, ["z", "a", "y", "z"]), (2, ["b"])], "id int, words array<string>"
    )
    stop_words_df = spark.createDataFrame(zip("ab"), "word string")
    assert to_sorted_tuples(
        terms.remove_stop_words(documents_df, "id", stop_words_df, max_listed)
    ) == [(1, list("zyz")), (2, [])]


@pytest.mark.parametrize("factor", [1, 10**12])
def test_class_metrics_of_known_confusion_matrix_at_any_scale(spark, factor):
    counts_df = spark.createDataFrame(
        [[n * factor for n in (152, 4, 31, 1203)]], evaluation.CONFUSION_COLUMNS
    )
    metrics = evaluation.with_class_metrics(counts_df).first()
    expected = {
        "accuracy": 0.974820,
        "kappa": 0.882520,
        "mcc": 0.886167,
        "f_measure": 0.896755,
    }
    assert {name: metrics[name] for name in expected} == pytest.approx(
        expected, abs=1e-6
    )


def test_kappa_of_three_classes(spark):
    predictions_df = spark.createDataFrame(
        map(tuple, "aa aa ab bb bc cc".split()), ["actual", "predicted"]
    )
    assert tuple(
        evaluation.agreement(predictions_df, "actual", "predicted").first()
    ) == pytest.approx((6, 4, 4 / 6, 0.5))


@pytest.mark.parametrize(
    ("table", "statistic", "degrees"),
    [
        ([[27, 51], [7, 16], [17, 32]], 0.153956, 2),
        ([[10, 0], [5, 5]], 4.266667, 1),
        ([[5, 5], [5, 6]], 0, 1),
        ([[4, 0], [0, 2], [0, 2]], 8, 2),
        ([[3, 4]], None, 0),
    ],
)
def test_chi_square_with_empty_cells_and_continuity_correction(
    spark, table, statistic, degrees
):
    observations = [
        (i, j)
        for i, row in enumerate(table)
        for j, n in enumerate(row)
        for _ in range(n)
    ]
    result = frequencies.chi_square_test(
        spark.createDataFrame(observations, ["a", "b"]), "a", "b"
    ).first()
    assert (result.statistic, result.degrees) == pytest.approx(
        (statistic, degrees), abs=1e-6
    )


def test_lumping_keeps_levels_tied_at_cutoff(spark):
    letters_df = spark.createDataFrame(zip([*"aaaaabbccd", None]), "letter string")
    lumped_df = lump_levels(
        letters_df,
        "letter",
        {"top": LumpingRule(top=2), "share": LumpingRule(min_share=0.5)},
        "-",
    )
    assert {"".join(row) for row in lumped_df.dropna().collect()} == {
        "aaa",
        "bb-",
        "cc-",
        "d--",
    }


@pytest.mark.parametrize("method", [RANGE, ZSCORE])
def test_scaling_is_invertible(spark, method):
    df = spark.createDataFrame([(1.0, 0.1), (4.0, 0.1), (9.0, 0.1)], ["x", "same"])
    scaler = Scaler.fit(df, df.columns)
    restored = F.transform(
        scaler.vector(method), lambda x, i: scaler.unscale(x, i, method)
    )
    np.testing.assert_allclose(
        [values for (values,) in df.select(restored).collect()], df.collect()
    )


def test_long_and_wide_forms_are_inverses(spark):
    wide_df = spark.createDataFrame(
        [(1, 2, None), (2, 3, 4)], "id int, a bigint, b bigint"
    )
    long_df = reshape.to_long(wide_df, {name: F.col(name) for name in "ab"}, ["id"])
    assert to_sorted_tuples(
        reshape.to_wide(long_df, ["id"], "variable", "value", ["a", "b"])
    ) == to_sorted_tuples(wide_df)


def test_slice_top_n_and_positional_join(spark):
    def collect_names(df):
        return "".join(sorted(row["name"] for row in df.collect()))

    input_df = spark.createDataFrame(zip("abcd", [5, 9, 5, 1]), ["name", "x"])
    assert collect_names(rows.slice_rows(input_df, ["x", "name"], range(2, 4))) == "ac"
    assert (
        collect_names(rows.slice_rows(input_df, ["x", "name"], [1, 3], drop=True))
        == "ab"
    )
    assert collect_names(rows.top_n_with_ties(input_df, "x", 2)) == "abc"
    joined_df = rows.join_by_position(
        input_df, ["name"], spark.range(4), [F.desc("id")]
    )
    assert to_sorted_tuples(joined_df.select("name", "id")) == list(
        zip("abcd", [3, 2, 1, 0])
    )
    with pytest.raises(ValueError, match="4 rows with 5"):
        rows.join_by_position(input_df, ["name"], spark.range(5), ["id"])


def test_smote_skips_single_row_class_and_oversamples_two_row_class(spark):
    labels = ["many"] * 9 + [None] * 2 + ["single"]
    df = spark.createDataFrame(
        [(i, label, float(i)) for i, label in enumerate(labels)], ["id", "y", "x"]
    )
    result = frame(balancing.smote(df, "id", "y", ["x"], seed=1)).fillna({"y": "pair"})
    assert result.y.value_counts().to_dict() == {"many": 9, "pair": 9, "single": 1}
    assert result.features[result.y == "pair"].str[0].between(9, 10).all()


def test_document_vectors_with_salted_join_on_frequent_word(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "OCCURRENCES_PER_COPY", 10)
    documents_df = spark.range(100).selectExpr(
        "id", "array('hot', 'hot', if(id = 0, 'x', '')) words"
    )
    lexicon_df = spark.createDataFrame(
        [("hot", [2.0, 0.0]), ("x", [0.0, 5.0])], ["word", "embedding"]
    )
    vectors_df = embeddings.document_vectors(
        documents_df, "id", lexicon_df, 2, max_broadcast_bytes=0
    )
    vectors = np.stack(frame(vectors_df, "id").vector)
    assert np.allclose(vectors, [[2 / 3, 1 / 3]] + [[1, 0]] * 99)
