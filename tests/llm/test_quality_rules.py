"""Compare text statistics and robust estimates with reference values. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabloom.llm.jobs import reports
from tabloom.llm.quality_rules import QualityRules, drop_low_quality, evaluate_quality
from tabloom.llm.robust_scatter import (
    QUANTIZATION_STEP,
    chi_square_critical_value,
    fit_robust_scatter,
)
from tabloom.llm.text_statistics import text_statistics
from tabloom.plans.materialize import create_small_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    plan_uses_python,
    table,
)
from tests.support import frame

SCHEMA = "doc_id bigint, text string, lang string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_text_stats(text):
    words = WORD_PATTERN.findall(text or "")
    lines = list(filter(WORD_PATTERN.search, (text or "").split("\n")))
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def estimates(spark, groups, floors, **options):
    rows = [
        (name, vector)
        for name, vectors in groups.items()
        for vector in vectors.tolist()
    ]
    points_df = create_small_df(
        spark, rows, "group string, vector array<double>"
    ).repartition(3)
    return frame(fit_robust_scatter(points_df, floors, **options), "group")


def test_text_statistics_match_reference_implementation(spark):
    rng = random.Random(3)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\n",
        "\n",
        "\r\n",
        " \t",
        "#é| ",
        "😀\xa0",
        "\x00 ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    texts += [
        "x " * 8,
        "x " * 9,
        (random_text(rng, 60_000) + "\n") * 2 + "end",
        random_text(rng, 100_000),
    ]
    # Cover n-grams that match only on alternating words, and each kind of whitespace.
    texts += [
        " ".join(f"same {n}" for n in range(40)),
        "a\vb\fc\rd\te\x1cf\x85g\u2003h " * 4,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    result_df = documents(spark, rows).select("text", text_statistics(F.col("text")))
    assert all(
        counts[:5] == reference_text_stats(text) for text, counts in result_df.collect()
    )
    assert not plan_uses_python(result_df)


def test_raw_estimate_matches_brute_force_minimum_covariance_determinant(spark):
    rng = np.random.default_rng(4)
    points = np.vstack(
        [rng.normal(size=(9, 2)) @ [[1, 0.8], [0, 0.3]], [[4, -4], [5, -3], [-3, 4]]]
    )
    points = np.rint(points / QUANTIZATION_STEP) * QUANTIZATION_STEP
    subsets = [points[list(indices)] for indices in combinations(range(12), 9)]
    best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    actual = estimates(spark, {"all": points}, [1e-6] * 2, reweight=False).loc["all"]
    assert actual.centre == pytest.approx(best_subset.mean(axis=0))
    scatter = np.linalg.inv(actual.precision.reshape(2, 2))
    assert scatter / scatter[0, 0] == pytest.approx(
        np.cov(best_subset.T) / np.cov(best_subset.T)[0, 0]
    )
    assert actual.log_det == pytest.approx(np.linalg.slogdet(scatter)[1])


def test_recovers_scatter_per_group_despite_clustered_outliers(spark):
    rng = np.random.default_rng(5)
    scatter = np.array([[1.0, 0.6, 0], [0.6, 1, -0.3], [0, -0.3, 0.5]])
    inliers = rng.multivariate_normal(np.zeros(3), scatter, 8000)
    groups = {
        "masked": np.vstack([inliers, rng.normal(6, 0.1, (2000, 3))]),
        "wide": 3 * inliers + 10,
    }
    actual = estimates(spark, groups | {"equal": np.ones((50, 3))}, [0.01] * 3)
    for name, centre, scale in (("masked", 0, 1), ("wide", 10, 9)):
        assert actual.centre[name] == pytest.approx([centre] * 3, abs=0.1)
        fitted_scatter = np.linalg.inv(actual.precision[name].reshape(3, 3))
        assert fitted_scatter / scale == pytest.approx(scatter, abs=0.1)
    assert actual.precision["equal"] == pytest.approx(1e4 * np.eye(3).ravel())


def test_chi_square_critical_value_matches_published_tables():
    assert chi_square_critical_value(0.025, 6) == pytest.approx(14.449, abs=1e-3)


def test_outliers_are_detected_per_peer_group(spark):
    rng = random.Random(6)

    def make_pipe_delimited_text():
        return " | ".join(random_text(rng, 60).split())

    rows = [(n, random_text(rng, 120), "en", "news") for n in range(200)]
    rows += [(200 + n, make_pipe_delimited_text(), None, None) for n in range(60)]
    rows += [(300 + n, random_text(rng, 120), "de", f"tiny {n}") for n in range(40)]
    bad_rows = [
        (-1, make_pipe_delimited_text(), "en", "news"),
        (-2, make_pipe_delimited_text(), "de", "lone"),
    ]
    bad_rows += [
        (-3, random_text(rng, 120), None, None),
        (-4, "too short", "en", "news"),
    ]
    bad_rows += [
        (-5, "over and over " * 50, "en", "news"),
        (-6, None, "en", None),
        (-7, "", "", ""),
    ]
    unscored_rows = [(None, make_pipe_delimited_text(), "fr", "only")] * 2
    conflicting_columns = dict.fromkeys(
        ["row", "peers", "counts", "vector", "group", "distance"], F.lit("x")
    )
    docs = table(spark, rows + bad_rows + unscored_rows, SCHEMA).withColumns(
        conflicting_columns
    )

    results = evaluate_quality(docs).collect()
    assert sorted(row.doc_id for row in results if not row.kept) == list(range(-7, 0))
    assert sorted(row.doc_id for row in results if row.base_failed) == [-7, -6, -5, -4]
    assert [row.distance for row in results if row.doc_id is None] == [None, None]
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row[:4] for row in filtered_df.collect()) == Counter(
        rows + unscored_rows
    )


def test_empty_table_returns_no_rows(spark):
    assert (
        evaluate_quality(
            table(spark, [], SCHEMA), QualityRules(min_words=0), peers=[]
        ).collect()
        == []
    )


def test_report_keeps_good_documents_and_rejects_low_quality(spark, sample):
    report_df = reports.quality_rules(spark, sample.folder)
    assert "Python" not in report_df._jdf.queryExecution().executedPlan().toString()
    result = frame(report_df, "doc_id")
    for doc_id, text in sample.frame("documents")[["doc_id", "text"]].to_numpy():
        n_words, *_, n_repeated = counts = reference_text_stats(text)
        base_failed = n_words < 20 or 100 * n_repeated > 30 * n_words
        assert tuple(result.loc[doc_id])[:6] == (*counts, base_failed)
    labeled = result.join(sample.frame("labels").set_index("doc_id"), how="inner")
    pass_rates = labeled[~labeled.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.1
