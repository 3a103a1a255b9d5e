"""Compare word- and byte-level substring deduplication with a brute-force sliding-window scan."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tabloom.llm.jobs import reports
from tabloom.llm.substrings import WordWindows, remove_repeated_words
from tabloom.llm.suffix_sort import SuffixHashIndex
from tabloom.llm.suffixes import ByteWindows, remove_repeated_bytes
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    deduplicate_by_id,
    documents,
    apply_random_edits,
    random_text,
)


def corpus() -> list:
    rng = random.Random(1)
    passage = random_text(rng, 60)
    line = random_text(rng, 7)
    base_text = random_text(rng, 300)
    texts = [random_text(rng, rng.randrange(80)) for _ in range(60)]
    texts += [
        f"{random_text(rng, 12)}\n{passage}\t {random_text(rng, 9)}" for _ in range(150)
    ]
    texts += [
        f"{random_text(rng, 18)} {line} {random_text(rng, 18)}" for _ in range(300)
    ]
    texts += [apply_random_edits(rng, base_text, 4) for _ in range(20)] + [
        base_text
    ] * 40
    texts += [
        random_text(rng, 400, 2),
        "a" * 5000,
        "a" * 101,
        "ab " * 900,
        passage.replace(" ", "\n\n"),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_DOCUMENTS][::-1]


def reference_removal_masks(sequences: dict, size: int) -> dict[int, list[bool]]:
    seen, masks = set(), {}
    for doc_id, tokens in sequences.items():
        masks[doc_id] = mask = [False] * len(tokens)
        for start in range(len(tokens) - size + 1):
            if tokens[start : start + size] in seen:
                mask[start : start + size] = [True] * size
            seen.add(tokens[start : start + size])
    return masks


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(run)
        for removed, run in groupby(range(len(mask)), mask.__getitem__)
        if removed
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def check_words(spark, rows, window, **options):
    words = {
        doc_id: tuple(text.encode().split())
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    masks = reference_removal_masks(words, window)
    actual = remove_repeated_words(documents(spark, rows), window, **options).collect()
    assert sorted(row.doc_id for row in actual) == list(words)
    for row in actual:
        expected = [
            word
            for word, removed in zip(words[row.doc_id], masks[row.doc_id])
            if not removed
        ]
        assert row.text.encode().split() == expected
        assert row.n_words == len(words[row.doc_id])
        assert row.removed == mask_to_spans(masks[row.doc_id])


def check_bytes(spark, rows, size, **options):
    data = {doc_id: text.encode() for doc_id, text in deduplicate_by_id(rows).items()}
    masks = reference_removal_masks(data, size)
    actual = remove_repeated_bytes(documents(spark, rows), size, **options).collect()
    assert sorted(row.doc_id for row in actual) == list(data)
    for row in actual:
        expected = bytes(
            byte
            for byte, removed in zip(data[row.doc_id], masks[row.doc_id])
            if not removed
        )
        assert (row.kept, row.n_bytes) == (expected, len(data[row.doc_id]))
        assert row.removed == mask_to_spans(masks[row.doc_id])


@pytest.mark.parametrize(
    "check, size",
    [(check_words, 20), (check_words, 1), (check_bytes, 100), (check_bytes, 9)],
)
def test_matches_brute_force_scan(spark, check, size):
    check(spark, corpus(), size)


@pytest.mark.parametrize("check, size", [(check_words, 20), (check_bytes, 100)])
class TestEdges:
    def test_hot_minimisers_and_oversized_buckets_do_not_affect_results(
        self, spark, check, size
    ):
        check(spark, corpus(), size, bucket_bytes=6000)

    def test_text_longer_than_one_chunk_is_fully_processed(self, spark, check, size):
        rng = random.Random(2)
        passage = random_text(rng, 10_000)
        check(
            spark,
            [(1, " ".join([passage] * 50) + random_text(rng, 30)), (2, passage[-400:])],
            size,
        )

    def test_long_text_of_single_repeated_token(self, spark, check, size):
        check(spark, [(1, "a" * 300_000), (2, "a " * 100_000)], size)

    def test_empty_table(self, spark, check, size):
        check(spark, [], size)


def test_preserves_whitespace_around_remaining_words(spark):
    docs = documents(spark, [(1, "a b c"), (2, " x\n\ny a\tb  c\nz ")])
    actual = remove_repeated_words(docs, 3).orderBy("doc_id").collect()
    assert [row.text for row in actual] == ["a b c", " x\n\ny z "]


@pytest.mark.parametrize("kind, size", [(WordWindows, 20), (ByteWindows, 100)])
def test_total_run_size_matches_expansion_factor(kind, size):
    text = random_text(random.Random(3), 50_000)
    windows = kind(pa.array([text]), size)
    total_run_bytes = windows.byte_ranges(windows.runs())[1].sum()
    assert total_run_bytes / len(text.encode()) == pytest.approx(
        kind.expansion(size), rel=0.05
    )


@pytest.mark.parametrize("base", [0x9E3779B97F4A7C15, 1])
def test_suffix_sort_is_exact_even_when_hashes_collide(base):
    rng = np.random.default_rng(4)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    starts = np.arange(2980)
    depths = rng.integers(5, 12, len(starts))
    groups = rng.integers(0, 3, len(starts))
    keys = [(groups[i], data[i : i + depths[i]].tobytes()) for i in starts]

    order, equals_previous = SuffixHashIndex(data, base).sort(starts, depths, groups)

    assert order.tolist() == sorted(starts, key=keys.__getitem__)
    assert equals_previous[1:].tolist() == [
        keys[a] == keys[b] for a, b in zip(order, order[1:])
    ]


def test_hashed_extension_matches_plain_extension():
    rng = np.random.default_rng(5)
    index = SuffixHashIndex((rng.random(5000) < 0.02).astype(np.uint8))
    a, b = rng.integers(0, 4800, (2, 2000))
    limits = rng.integers(0, 200, 2000)
    assert (
        index.hashed_extension(a, b, limits) == index.plain_extension(a, b, limits)
    ).all()


def test_suffix_array_report_matches_brute_force_scan(spark, tiny):
    rows = deduplicate_by_id(
        (row["doc_id"], row["text"]) for row in tiny.rows("documents")
    )
    texts = {doc_id: text.encode() for doc_id, text in rows.items()}
    expected = []
    for doc_id, mask in reference_removal_masks(texts, 100).items():
        checksum = hashlib.sha256(
            bytes(byte for byte, removed in zip(texts[doc_id], mask) if not removed)
        )
        expected.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                len(mask_to_spans(mask)),
                checksum.hexdigest(),
            )
        )
    assert sorted(reports.suffix_array_dedup(spark, tiny.folder).collect()) == expected
