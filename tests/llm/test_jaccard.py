"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from tabloom.llm.components import connected_components
from tabloom.llm.jaccard import drop_near_duplicates, similar_groups
from tabloom.llm.jaccard.index import SetIndex
from tabloom.llm.jaccard.sets import Threshold
from tabloom.plans.materialize import create_small_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    deduplicate_by_id,
    documents,
    apply_random_edits,
    random_text,
)


def corpus() -> list:
    rng = random.Random(1)
    base, held_out_base, chain_text, footer = (
        random_text(rng, size) for size in (150, 120, 200, 60)
    )
    texts = [random_text(rng, rng.randrange(60)) for _ in range(40)] + [base] * 30
    texts += [apply_random_edits(rng, base, rng.randrange(5)) for _ in range(150)]
    texts += [
        apply_random_edits(rng, held_out_base, 1 + rng.randrange(2)) for _ in range(60)
    ]
    texts += [f"{random_text(rng, rng.randrange(12))} {footer}" for _ in range(60)]
    for _ in range(40):
        texts.append(chain_text := apply_random_edits(rng, chain_text, 2))
    long_text = random_text(rng, 60_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 300),
        "A b",
        "a\tB",
        "b a",
        "a b a b a b a",
        "É",
        "é",
    ]
    # Two words crafted so that their hashes collide unless the hash is keyed.
    texts += ["{[$1mkvs#<y$686!", "{[%*jjz/#<x+992e"]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_DOCUMENTS]


def brute_force_clusters(rows, shingle_size, similarity):
    shingles = {}
    for doc_id, text in deduplicate_by_id(rows).items():
        words = text.encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    threshold = Fraction(str(similarity))

    def is_similar(a, b):
        return (
            bool(overlap := len(a & b))
            and Fraction(overlap, len(a) + len(b) - overlap) >= threshold
        )

    neighbors = {
        i: [j for j in shingles if i != j and is_similar(shingles[i], shingles[j])]
        for i in shingles
    }
    components = {}
    for root_id in shingles:
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root_id
                stack += neighbors[doc_id]
    return [(i, len(shingles[i]), components[i], len(neighbors[i])) for i in shingles]


@pytest.mark.parametrize(
    "shingle, similarity, options",
    [
        (5, 0.8, {}),
        (3, 0.9, {"cell_shingles": 30_000, "bucket_bytes": 4000}),
        (3, 0.9, {"cell_shingles": 30_000, "count_links": True}),
    ],
)
def test_matches_brute_force(spark, monkeypatch, shingle, similarity, options):
    if options:
        monkeypatch.setattr("tabloom.llm.salting.ROWS_PER_SALT", 4)
        monkeypatch.setattr("tabloom.llm.jaccard.cells.VISITORS_PER_LANE", 15)
    result_df = similar_groups(
        documents(spark, corpus()), shingle, similarity, **options
    )
    expected = [
        row[: len(result_df.columns)]
        for row in brute_force_clusters(corpus(), shingle, similarity)
    ]
    assert sorted(result_df.collect()) == expected


def test_deduplicates_pair_at_threshold_and_keeps_lowest_id(spark):
    rows = [
        (3, "a b c d e"),
        (2, "a b c d"),
        (2, "a b c d"),
        (4, "a b x"),
        (5, None),
        (6, None),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df, shingle=1, similarity=0.8)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [2, 4, 5, 6]


def test_empty_table(spark):
    assert similar_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("similarity", [0.3, 0.75, 0.9, 1])
def test_index_pruning_and_result_reuse_miss_no_matches(similarity):
    rng = random.Random(2)
    sets = [set(range(40))]
    while len(sets) < 300:
        sets.append(
            rng.choice(sets[:60]) ^ set(rng.sample(range(70), rng.randrange(5)))
        )
    arrays = [np.array(sorted(s), np.uint64) for s in sets]
    index = SetIndex(arrays[:200], Threshold.of(similarity))
    threshold = Fraction(str(similarity))
    for probe, array in zip(sets, arrays):
        expected = [
            i
            for i, s in enumerate(sets[:150])
            if len(s & probe) >= threshold * len(s | probe)
        ]
        assert index.partners(array, among=150).tolist() == expected


def test_connected_components_on_long_path(spark):
    path = random.Random(3).sample(range(1, 200), 60)
    edges_df = create_small_df(
        spark, [*zip(path, path[1:]), (500, 400), (7000, 7000)], "a int, b int"
    )
    expected = {node: min(path) for node in path if node != min(path)} | {500: 400}
    assert dict(connected_components(edges_df).collect()) == expected
