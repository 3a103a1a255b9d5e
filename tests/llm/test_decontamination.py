"""Test benchmark decontamination against a brute-force n-gram comparison."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tabloom.llm.decontamination import decontaminate, find_contamination
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    plan_uses_python,
    table,
)

RNG = random.Random(1)
BENCHMARK_ITEMS = [
    (item_id, random_text(RNG, size))
    for item_id, size in [(2, 30), (10, 10), (3, 4), (4, 1), (5, 14)]
]
BENCHMARK_ITEMS += [
    (6, None),
    (7, "?!"),
    (None, random_text(RNG, 12)),
    (11, BENCHMARK_ITEMS[0][1]),
    BENCHMARK_ITEMS[1],
    (12, "İΣ 漢字"),
]


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return table(spark, rows, "item_id bigint, text string")


def words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(doc_id, text):
    doc_words = words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in [
        (item_id, words(item)) for item_id, item in BENCHMARK_ITEMS if words(item)
    ]:
        n = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        }
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(doc_words),
        sorted(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("max_bytes", [2**20, 2000, 100])
def test_matches_brute_force(spark, max_bytes):
    texts = [random_text(RNG, 50) for _ in range(20)]
    for _, item in BENCHMARK_ITEMS[:5] + BENCHMARK_ITEMS[7:8]:
        tokens = item.split()
        uppercased = item.encode().upper().decode().replace(" ", ",\n")
        texts += [
            item,
            f"{random_text(RNG, 9)} ({uppercased}) {item}",
            item.upper(),
            " ".join(tokens[1:]),
        ]
        texts += [" ".join(tokens[:9] + ["x"] + tokens[9:])]
    texts += [
        f"{random_text(RNG, 100_000)} {BENCHMARK_ITEMS[0][1]}",
        f"{BENCHMARK_ITEMS[3][1]} x " * 20_000,
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_DOCUMENTS,
        (None, BENCHMARK_ITEMS[1][1]),
        (9005, BENCHMARK_ITEMS[2][1]),
    ] * 2

    result_df = find_contamination(
        documents(spark, rows), benchmark(spark), max_broadcast_bytes=max_bytes
    )

    assert not plan_uses_python(result_df)
    actual = [
        (
            r.doc_id,
            r.n_words,
            [pos for span in r.spans for pos in range(*span)],
            r.item_ids,
        )
        for r in result_df.collect()
    ]
    assert sorted(actual, key=str) == sorted((expected(*row) for row in rows), key=str)


def test_removes_documents_or_spans_and_keeps_all_columns(spark):
    rows = [(1, "Say: one, TWO three! Then one two three"), (2, " clean\n"), (3, None)]
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(spark, [(1, "One two three.")])

    filtered_df, redacted_df = (
        decontaminate(docs_df, benchmark_df, mode) for mode in ("documents", "spans")
    )

    assert filtered_df.columns == redacted_df.columns == docs_df.columns
    assert sorted(filtered_df.select("doc_id", "text").collect()) == rows[1:]
    assert sorted(redacted_df.select("doc_id", "text").collect()) == [
        (1, "Say: ! Then "),
        *rows[1:],
    ]


def test_empty_tables(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert result_df.collect() == [(1, 2, [], [])]


def test_scans_documents_once_when_many_items_share_long_ngrams(spark):
    instruction = " ".join(letter * 200 for letter in "abcdefghijkl")
    benchmark_df = benchmark(spark, [(item_id, instruction) for item_id in range(300)])
    read_count = spark.sparkContext.accumulator(0)

    def count_read(text):
        read_count.add(1)
        return text

    docs_df = documents(spark, [(1, f"{instruction} x " * 50), (2, "clean"), (3, None)])
    instrumented_df = docs_df.withColumn(
        "text", F.udf(count_read).asNondeterministic()("text")
    )

    actual = sorted(
        find_contamination(
            instrumented_df, benchmark_df, max_broadcast_bytes=1000
        ).collect()
    )

    assert read_count.value == 3
    spans = [(13 * i, 13 * i + 12) for i in range(50)]
    assert actual[0] == (1, 650, spans, sorted(map(str, range(300))))
    assert actual[1:] == [(2, 1, [], []), (3, 0, [], [])]


@pytest.mark.parametrize("max_bytes", [2**20, 16])
def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch, max_bytes):
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *columns: original_xxhash64(*columns) * 0)
    docs_df = documents(
        spark, [(1, "x one two y"), (2, "two one two"), (3, "one three")]
    )
    benchmark_df = benchmark(spark, [(7, "one two")])

    result_df = find_contamination(docs_df, benchmark_df, max_broadcast_bytes=max_bytes)

    assert sorted(result_df.collect()) == [
        (1, 4, [(1, 3)], ["7"]),
        (2, 3, [(1, 3)], ["7"]),
        (3, 2, [], []),
    ]
