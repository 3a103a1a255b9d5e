"""Test scalar helpers against published values and column expressions on edge cases."""

import math
from datetime import date
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabloom.functions import categories, dates, distributions, numbers
from tabloom.functions.columns import sql_string_literal
from tabloom.functions.randomness import bootstrap_counts
from tabloom.functions.stemming import porter_stem

# Words from Porter's paper and their final stems, as word:stem pairs.
EXPECTED_STEMS = """
caresses:caress ponies:poni ties:ti cats:cat feed:feed agreed:agre plastered:plaster bled:bled
motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop tanned:tan
falling:fall hissing:hiss fizzed:fizz failing:fail filing:file happy:happi sky:sky
relational:relat conditional:condit rational:ration digitizer:digit conformabli:conform
vietnamization:vietnam decisiveness:decis hopefulness:hope sensibiliti:sensibl triplicate:triplic
formative:form electrical:electr goodness:good revival:reviv allowance:allow airliner:airlin
replacement:replac adoption:adopt communism:commun homologous:homolog bowdlerize:bowdler
probate:probat rate:rate cease:ceas controll:control roll:roll generalizations:gener
oscillators:oscil is:is cafés:cafés
"""


def test_porter_stems():
    expected = dict(pair.split(":") for pair in EXPECTED_STEMS.split())
    assert {word: porter_stem(word) for word in expected} == expected


@pytest.mark.parametrize(
    ("tail", "arguments", "probability"),
    [
        (distributions.normal_p_value, [1.959964], 0.05),
        (distributions.student_p_value, [12.706205, 1], 0.05),
        (distributions.student_p_value, [-2.228139, 10], 0.05),
        (distributions.student_p_value, [0.682756, 30], 0.5),
        (distributions.student_p_value, [2.575834, 10**6], 0.01),
        (distributions.student_p_value, [0, 5], 1),
        (distributions.student_p_value, [9, 1000], 0),
        (distributions.chi_square_p_value, [3.841459, 1], 0.05),
        (distributions.chi_square_p_value, [0.153956, 2], 0.925910),
        (distributions.chi_square_p_value, [27.587112, 17], 0.05),
        (distributions.chi_square_p_value, [1074.679449, 1000], 0.05),
        (distributions.coin_tail, [9, 10], 11 / 1024),
    ],
)
def test_tail_probabilities_match_published_values(tail, arguments, probability):
    assert tail(*arguments) == pytest.approx(probability, rel=1e-5)


def test_bootstrap_counts_are_independent_poisson_draws():
    draws = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
    first, second = bootstrap_counts(draws, np.array([[1], [2]]))
    assert (first.mean(), first.var(), (first == 0).mean()) == pytest.approx(
        (1, 1, 1 / math.e), abs=0.02
    )
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_age_at_anniversary_boundaries(spark):
    start_date = dates.parse_date(F.lit("July 4 1776"))
    ages = [dates.whole_years(start_date, date(2023, 7, day)) for day in (3, 4)]
    leap_day_ages = [dates.calendar_years(F.lit(date(2020, 2, 29)), date(2021, 2, 28))]
    assert evaluate(spark, *ages, *leap_day_ages) == [246, 247, 1.0]


def test_category_expressions_handle_nulls(spark):
    null_col = F.lit(None).cast("string")
    levels = ["low", "high"]
    assert evaluate(
        spark,
        categories.is_in_levels(null_col, levels),
        categories.is_above_level(null_col, "low", levels),
        categories.is_above_level(F.lit("high"), "low", levels),
        categories.recode(null_col, {"a": "b"}, other="other", missing="none"),
        categories.recode(F.lit("z"), {"a": "b"}, other=F.lit("z")),
    ) == [False, None, True, "none", "z"]


@pytest.mark.parametrize(
    ("rows", "expected"), [(7, [1, 1, 1, 2, 2, 3, 3]), (2, [1, 2])]
)
def test_ntile_puts_larger_buckets_first(spark, rows, expected):
    buckets = (
        spark.range(1, rows + 2).select(numbers.ntile_bucket("id", rows, 3)).collect()
    )
    assert [bucket for (bucket,) in buckets] == [*expected, None]


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    big = 10**12
    fractions = [
        (big - 1, big * (big - 2)),
        (big, (big + 1) * (big - 2)),
        (2, 6),
        (1, 3),
        (5, 2),
    ]
    assert fractions[0][0] / fractions[0][1] == fractions[1][0] / fractions[1][1]
    keys = evaluate(
        spark,
        *[numbers.fraction_sort_key(F.lit(n), F.lit(str(d))) for n, d in fractions],
    )
    exact = [Fraction(*pair) for pair in fractions]
    assert [sorted(keys).index(key) for key in keys] == [
        sorted(exact).index(x) for x in exact
    ]


def test_sql_string_literal_round_trips_special_characters(spark):
    text = "it's \\' -- ${spark.app.name} é 🙂\n"
    assert evaluate(spark, F.expr(sql_string_literal(text))) == [text]


@pytest.mark.parametrize("n_levels", [0, 5, 2000])
def test_level_index_and_ordinal_rank_match_list_position(spark, n_levels):
    levels = [*(f'é "{n}" 漢' for n in range(n_levels)), "", "twice", "twice"]
    texts = F.array(
        F.format_string('é "%d" 漢', "id"), *map(F.lit, ["", "twice", None])
    )
    df = spark.range(n_levels + 9).select(F.explode(texts).alias("text"))
    index_cols = categories.level_index("text", levels), categories.ordinal_rank(
        "text", levels
    )
    for text, index, rank in set(df.select("text", *index_cols).collect()):
        expected = levels.index(text) + 1 if text in levels else 0
        assert (index, rank) == (None if text is None else expected, expected or None)
