"""Test jobs on small synthetic inputs against hand-computed results."""

import math
from datetime import date

import pytest
from pytest import approx

from tabloom.jobs import cars, filters, groceries, ingest, messages
from tabloom.jobs.filters.outside_scores import merge_score_file
from tabloom.sources.runs import Run
from tabloom.sources.tables import read_table
from tests.support import frame, to_sorted_tuples


def write_messages(tables, *labeled_messages):
    rows = [
        {"message_id": i, "sms_type": label, "body": body}
        for i, (label, body) in enumerate(labeled_messages)
    ]
    tables.write("sms_messages", [*rows, rows[0]])
    tables.write("lexicon", [{"word": "the", "is_stop": True}])


def write_scores(tables, **scores_by_model):
    tables.write(
        "filter_scores",
        [
            {
                "case_id": case_id,
                "model": model,
                "actual_type": actual,
                "prob_spam": score,
            }
            for model, cases in scores_by_model.items()
            for case_id, (actual, score) in cases.items()
        ]
        * 2,
    )


def test_naive_bayes_with_and_without_smoothing(spark, built):
    training = [
        ("spam", "Win cash"),
        ("spam", "win"),
        ("ham", "the lunch"),
        ("ham", "lunch cash"),
    ]
    training += [("ham", "win lunch"), ("ham", "cash")]
    write_messages(
        built, *training, ("spam", "WIN, win cash"), ("spam", "win cash lunch")
    )

    # Smoothed likelihoods of win, cash, lunch: 3/4, 1/2, 1/4 in spam and 1/3, 1/2, 2/3 in ham.
    # Joint probabilities, spam vs. ham (priors 1/3 and 2/3): 3/32 vs. 1/27, then 1/32 vs. 2/27.
    assert to_sorted_tuples(messages.sms_spam_filter(spark, built.folder)) == [
        (6, "spam", approx(81 / 113), "spam"),
        (7, "spam", approx(27 / 91), "ham"),
    ]

    # In training, "prize" occurs only in spam. Without smoothing, that outweighs the prior;
    # with smoothing, spam (1/9) scores below ham (5/42).
    write_messages(
        built, ("spam", "prize"), *[("ham", "")] * 5, ("ham", "prize"), ("ham", "")
    )
    assert to_sorted_tuples(messages.sms_smoothing_comparison(spark, built.folder)) == [
        (0, 0, 1, 0, 1, 0.5),
        (1, 0, 0, 0, 2, 1.0),
    ]


def test_tf_idf(spark, built):
    write_messages(
        built, ("ham", "Tea, tea & the cake"), (None, "tea4two"), ("ham", "the 42")
    )
    rare_idf = math.log(2)
    assert to_sorted_tuples(messages.sms_tfidf(spark, built.folder)) == [
        (0, "cake", 1, approx(1 / 3), approx(rare_idf), approx(rare_idf / 3)),
        (0, "tea", 2, approx(2 / 3), 0, 0),
        (1, "tea", 1, 0.5, 0, 0),
        (1, "two", 1, 0.5, approx(rare_idf), approx(rare_idf / 2)),
    ]


def test_roc_curve_and_auc_with_ties(spark, built):
    bayes = {
        1: ("spam", 0.9),
        2: ("spam", 0.5),
        3: ("ham", 0.5),
        4: ("ham", 0.1),
        5: ("ham", -1),
    }
    write_scores(built, bayes=bayes, knn={2: ("spam", 0.2), 3: ("ham", 0.8)})
    assert to_sorted_tuples(filters.filter_roc_curve(spark, built.folder))[:4] == [
        ("bayes", 0, None, 0, 0, 0, 1),
        ("bayes", 1, 0.9, 1, 0, 0.5, 1),
        ("bayes", 2, 0.5, 2, 1, 1, 0.5),
        ("bayes", 3, 0.1, 2, 2, 1, 0),
    ]
    assert to_sorted_tuples(filters.filter_auc_comparison(spark, built.folder)) == [
        ("bayes", 2, 2, 3.5 / 4, 2, 0.5),
        ("knn", 1, 1, 0, 2, 0),
    ]


def test_association_rule_thresholds_are_inclusive(spark, built):
    # Across 1,000 baskets, a => b exactly meets the minimum support (0.006) and confidence (0.25).
    # c => d is just below the minimum confidence; e => f is one basket below the minimum support.
    baskets = (
        ["a,b"] * 6 + ["a"] * 18 + ["c,d"] * 6 + ["c"] * 19 + ["e,f"] * 5 + [""] * 946
    )
    rows = [
        {"basket_id": i, "store_id": 1, "item_list": items}
        for i, items in enumerate(baskets)
    ]
    built.write("grocery_baskets", [*rows, rows[50]])
    ab_lift, cd_lift = approx(1000 / 24), approx(40)
    assert to_sorted_tuples(
        groceries.grocery_association_rules(spark, built.folder)
    ) == [
        ("a", "b", 6, 0.006, 0.25, ab_lift, 1, False),
        ("b", "a", 6, 0.006, 1, ab_lift, 1, False),
        ("d", "c", 6, 0.006, 1, cd_lift, 3, False),
    ]
    assert to_sorted_tuples(groceries.grocery_store_rules(spark, built.folder)) == [
        (1, "a", "b", 6, 0.006, 0.25, ab_lift, ab_lift),
        (1, "b", "a", 6, 0.006, 1, ab_lift, ab_lift),
        (1, "d", "c", 6, 0.006, 1, cd_lift, cd_lift),
    ]


def test_schema_inference_skips_malformed_lines(spark, built):
    # The last three lines written are deliberately malformed.
    lines = ['Unit  Price," Sold",Note', "1e3,T,12..5", ' -2.5 ,NA,"7,5"\r', ",false,3"]
    built.write_lines("shop", [*lines, "1,T", '1,T,"open', '"1"x,T,3'])
    assert to_sorted_tuples(ingest.csv_schema_inference(spark, built.folder)) == [
        ("shop", 1, "unit_price", "double", 1, 0, 2, 0),
        ("shop", 2, "sold", "boolean", 1, 2, 0, 0),
        ("shop", 3, "note", "string", 0, 0, 1, 2),
    ]


def test_stock_by_age_as_of_fixed_and_current_date(spark, built, output):
    rows = [("2020-07-05", 100, 10), ("6 July 2019", 201, None), ("someday", None, 30)]
    built.write(
        "used_cars",
        [dict(zip(["first_registered", "price", "mileage"], r)) for r in rows],
    )
    start_date = date.today()
    stock_df = cars.used_cars_stock_by_age(spark, built.folder, output_dir=output)
    assert to_sorted_tuples(stock_df) == [
        (None, None, 1, None, 30),
        (None, 3, 2, 150.5, 10),
    ]
    current = frame(
        Run.latest(spark, "used_cars_stock_by_age", output).read("current_stock")
    )
    assert (
        current.as_of.between(start_date, date.today()).all()
        and current.whole_years.min() > 3
    )


def test_score_file_is_joined_by_row_position(spark, built, output, tmp_path):
    bayes = {
        10: ("ham", 0.25),
        20: ("spam", 1.0),
        30: ("spam", -1),
        40: ("ham", 0),
        50: ("ham", 0),
    }
    write_scores(
        built, bayes=bayes, knn=dict.fromkeys([10, 20, 30, 50, 60], (None, None))
    )
    (scores_dir := tmp_path / "scores").mkdir()
    (scores_dir / "a.csv").write_text("p_spam\n0.5\n")
    (scores_dir / "b.csv").write_text("p_spam\nNA\n0.75\nNaN\n")
    (mask_path := tmp_path / "mask.csv").write_text("wanted\nTRUE\nFALSE\nTRUE\nNA\n")
    scores_df = read_table(spark, built.folder, "filter_scores")

    def run_merge(table_name, **options):
        merge_score_file(scores_df, str(scores_dir), output_dir=output, **options)
        run = Run.latest(spark, "filter_score_file_merge", output)
        return [
            [row[0] for row in to_sorted_tuples(run.read(name))]
            for name in (table_name, "picked")
        ], run

    case_ids, run = run_merge("extract", positions=range(2, 4))
    assert case_ids == [[20, 30], [20, 50]]
    assert to_sorted_tuples(run.read("merged")) == [
        (10, 1, "ham", 0.75, 0.5),
        (20, 2, "spam", 0, None),
        (30, 3, "spam", None, 0.25),
        (50, 4, "ham", 1, None),
    ]
    assert [row[-1] for row in to_sorted_tuples(run.read("auc"))] == [1, 1]
    options = {"positions": [1, 3], "drop_positions": True, "mask_path": str(mask_path)}
    assert run_merge("extract", **options)[0] == [[20, 50], [10, 30]]
    with pytest.raises(ValueError, match="can't pair 4 rows with 1"):
        merge_score_file(scores_df, str(scores_dir / "a.csv"))
