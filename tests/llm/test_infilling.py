"""Test fill-in-the-middle samples against string slicing, and their round trip. All texts are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabloom.llm.infilling import InfillingConfig, fill_in_middle, restore_texts, rotate
from tabloom.llm.jobs import reports
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, random_text, table
from tests.support import to_sorted_tuples

TOKEN_PATTERN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
COLUMNS = [
    "doc_id",
    "n_tokens",
    "form",
    "prefix_chars",
    "middle_chars",
    "sample",
    "restored",
]


def reference_infill(doc_id, text):
    text = text or ""
    key = "" if doc_id is None else doc_id
    tokens = TOKEN_PATTERN.findall(text)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return doc_id, len(tokens), "plain", None, None, text, text
    start, end = sorted(draw % (len(tokens) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (tokens[:start], tokens[start:end], tokens[end:])
    )
    form = "spm" if draws[3] % 100 < 80 else "psm"
    context = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return (
        doc_id,
        len(tokens),
        form,
        len(prefix),
        len(middle),
        f"{context}<M>{middle}",
        text,
    )


def test_samples_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        " ",
        "\n",
        "\t\r",
        "\xa0",
        "\x1c",
        "é",
        "😀",
        "word",
        "<",
        "P>",
        "<M",
        "S",
        ">",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(1500)]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_DOCUMENTS,
        (8000, "a <S> b"),
        (8001, " " * 10**6),
    ]
    rows += [(doc_id, random_text(rng, 300_000)) for doc_id in range(8002, 8005)]
    result_df = restore_texts(fill_in_middle(documents(spark, rows)))
    actual = sorted(map(tuple, result_df.select(*COLUMNS).collect()), key=repr)
    assert actual == sorted((reference_infill(*row) for row in rows), key=repr)
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}


def test_report_hashes_every_document(spark, tiny):
    expected = [
        reference_infill(row["doc_id"], row["text"]) for row in tiny.rows("documents")
    ]
    hashed_rows = [
        (*row[:5], *[hashlib.sha256(text.encode()).hexdigest() for text in row[5:]])
        for row in expected
    ]
    assert to_sorted_tuples(reports.infilling_samples(spark, tiny.folder)) == sorted(
        hashed_rows
    )


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs_df = table(
        spark,
        [(1, "a b", "x", "y")],
        "id bigint, body string, made string, form string",
    )
    result = fill_in_middle(docs_df, InfillingConfig(percent=100), "id", "body").first()
    assert (result.made, result.key, result.body) == ("x", "extra", "a b")
    assert result.form in ("psm", "spm")
    assert restore_texts(fill_in_middle(documents(spark, []))).collect() == []


def test_malformed_sample_restores_to_null(spark):
    rows = [("<P>a<S>c<M>b", form) for form in ("psm", "spm", "other", None)]
    rows += [("<P>a<M>b", "psm"), (None, "plain")]
    restored_df = restore_texts(table(spark, rows, "sample string, form string"))
    assert to_sorted_tuples(restored_df.select("restored")) == [(None,)] * 5 + [
        ("abc",)
    ]


@given(st.text("<>PSM é\n"), st.integers(), st.sampled_from([0, 100]))
def test_samples_round_trip_exactly(text, key, spm_percent):
    config = InfillingConfig(
        percent=100, spm_percent=spm_percent, middle_mark="<|mïddle|>"
    )
    token_ends = np.cumsum(
        [len(token.encode()) for token in TOKEN_PATTERN.findall(text)], dtype=int
    )
    buffer = bytearray(text.encode())
    form, *_ = config.rearrange(str(key), buffer, token_ends)
    assert config.restore(buffer, form) and buffer.decode() == text


@given(st.binary(), st.binary(), st.binary(min_size=1))
def test_rotate_swaps_adjacent_blocks(prefix, left, right):
    buffer = bytearray(prefix + left + right)
    rotate(buffer, len(prefix), len(prefix + left))
    assert buffer == prefix + right + left


@pytest.mark.parametrize("mark", ["", "<P>", "<P>>", "aba", ">x"])
def test_rejects_ambiguous_sentinels(mark):
    with pytest.raises(ValueError):
        InfillingConfig(middle_mark=mark)
