"""Tests for text and basket jobs that can't be expressed in SQL or that take other inputs."""

import numpy as np
import pytest

from tabloom.jobs import groceries, ingest, messages
from tabloom.sources.runs import Run
from tabloom.models.word_vectors import positive_pmi
from tabloom.plans.ordering import number_rows
from tests.support import frame, to_sorted_tuples


def test_class_word_shares_count_stems(spark, built):
    # Synthetic messages.
    texts = [
        ("ham", "The ponies, RUNNING runs"),
        ("spam", "run 2 cafés"),
        ("SPAM", "x"),
        ("ham", None),
    ]
    rows = [
        {"message_id": i, "sms_type": label, "body": body}
        for i, (label, body) in enumerate(texts)
    ]
    built.write("sms_messages", rows + rows[:1])
    built.write(
        "lexicon", [{"word": "the", "is_stop": True}, {"word": "run", "is_stop": False}]
    )
    assert to_sorted_tuples(messages.sms_class_word_shares(spark, built.folder)) == [
        ("cafés", "ham", 0, None, None),
        ("cafés", "spam", 1, 0.5, 1),
        ("poni", "ham", 1, pytest.approx(1 / 3), 2),
        ("poni", "spam", 0, None, None),
        ("run", "ham", 2, pytest.approx(2 / 3), 1),
        ("run", "spam", 1, 0.5, 1),
    ]


def test_trained_embeddings_place_dishes_closest_to_their_meal(spark, large, built):
    single_word_rows = [{"message_id": i, "body": "hermit"} for i in range(5)]
    built.write("sms_messages", [*large.rows("sms_messages"), *single_word_rows])
    built.write("lexicon", [row | {"embedding": None} for row in large.rows("lexicon")])
    result = frame(messages.sms_word_embedding_training(spark, built.folder), "word")
    vectors = np.stack(result.embedding)
    assert result.n.min() == result.n["hermit"] == 5
    assert vectors.shape[1] == 300 and np.allclose(np.linalg.norm(vectors, axis=1), 1)
    dishes = {
        "breakfast": ["cereal", "bacon", "eggs"],
        "lunch": ["sandwich", "salad"],
        "dinner": ["steak", "spaghetti"],
    }
    for meal in dishes:
        for dish in dishes[meal]:
            assert (
                max(dishes, key=lambda m: result.embedding[m] @ result.embedding[dish])
                == meal
            )


def test_words_without_common_neighbors_have_distinct_ppmi_contexts(spark):
    pairs_df = spark.range(3000).selectExpr(
        "array(concat('a', id), concat('b', id)) AS words"
    )
    words_df = pairs_df.selectExpr("explode(words) AS word", "1 AS n")
    entries = frame(
        positive_pmi(pairs_df, number_rows(words_df, ["word"], "id")[0], 5, min_count=1)
    )
    assert len(entries) == entries["column"].nunique() == 6000
    assert np.allclose(entries.value, np.log(6000))


def test_rules_from_text_file_allow_empty_antecedent(spark, tmp_path):
    (path := tmp_path / "baskets.txt").write_text(
        "milk,berries\nmilk, berries,milk\nmilk\n\n"
    )
    rules_df = groceries.grocery_association_rules(
        spark,
        "unused",
        text_path=str(path),
        min_support=0.5,
        min_confidence=0.7,
        min_length=1,
    )
    assert to_sorted_tuples(rules_df) == [
        ("", "milk", 3, 0.75, 0.75, 1.0, 2, False),
        ("berries", "milk", 2, 0.5, 1.0, pytest.approx(4 / 3), 1, True),
    ]


def test_basket_sample_contains_distinct_complete_baskets(spark, odd):
    result = frame(groceries.grocery_basket_sample(spark, odd.folder), "basket_id")
    item_lists = {
        row["basket_id"]: row["item_list"] or "" for row in odd.rows("grocery_baskets")
    }
    assert sorted(result.sample_no) == list(range(1, 101))
    for basket_id, items in result["items"].items():
        assert list(items) == sorted(
            {item.strip(" ") for item in item_lists[basket_id].split(",")} - {""}
        )


def test_rerun_replaces_patients_and_quarantine_tables(spark, built, output):
    # Synthetic patients; the last line of each file is deliberately malformed.
    for lines in (
        ["Al,98,T,MALE,A,MILD", "Bo,99,F,MALE,A,MILD", "Cy"],
        ["Di,97,F,,,", "Ed,?,F,,,"],
    ):
        built.write_lines("patients", ["header", *lines])
        ingest.patients_csv_ingest(spark, built.folder, output_dir=output)
    run = Run.latest(spark, "patients_csv_ingest", output)
    assert to_sorted_tuples(run.read("patients").select("subject_name")) == [("Di",)]
    assert to_sorted_tuples(run.read("quarantine")) == [
        (3, "patients", "built.csv", 3, "bad_value", "Ed,?,F,,,")
    ]
