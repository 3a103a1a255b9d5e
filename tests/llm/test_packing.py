"""Tests for sequence packing: token ID round trips and a sequential best-fit decreasing baseline."""

import bisect
import os
import random
import zlib
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabloom.llm.jobs import reports
from tabloom.llm.packing import assemble_sequences, pack_documents, place_pieces
from tabloom.llm.tokens import DEFAULT_TOKENIZER, Encoder
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    deduplicate_by_id,
    documents,
    random_text,
    table,
)


def read_tokenizer_file(name=DEFAULT_TOKENIZER):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def check_and_group_sequences(rows, capacity):
    """Group rows by sequence ID, asserting that each sequence is contiguous and within capacity."""
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = {
        key: list(group)
        for key, group in groupby(sorted_rows, lambda row: row.sequence_id)
    }
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return sequences


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        idx = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(idx) if idx < len(free_space) else capacity) - length,
        )
    return len(free_space)


def test_every_token_is_packed_exactly_once(spark):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    texts = [random_text(rng, rng.randrange(12)) for _ in range(80)] + [
        random_text(rng, 20_000)
    ]
    texts += [" a" * 15, " a" * 16, " a" * 31, "before  <|endoftext|> after"]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]

    packed_df = pack_documents(documents(spark, rows), capacity=16)

    packed_rows = sorted(packed_df.collect())
    for doc_id, text in deduplicate_by_id(rows).items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        pieces = [row for row in packed_rows if row.doc_id == doc_id]
        assert np.frombuffer(b"".join(row.ids for row in pieces), "<u4").tolist() == ids
        assert [row.piece for row in pieces] == list(range(-(-len(ids) // 16)))
        assert [row.start for row in pieces] == [
            0,
            *range(pieces[0].length, len(ids), 16),
        ]
    assembled = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    by_sequence = check_and_group_sequences(packed_rows, 16).items()
    assert assembled == {
        seq_id: b"".join(row.ids for row in group) for seq_id, group in by_sequence
    }


@pytest.mark.parametrize(
    "lengths",
    [
        np.random.default_rng(2).lognormal(6.4, 1, 3000).astype(int) % 1024 + 1,
        np.repeat([600, 300, 1], [40, 100, 9000]),
    ],
)
def test_sequence_count_is_close_to_best_fit_decreasing(spark, lengths):
    rows = [(n, 0, length) for n, length in enumerate(lengths.tolist())]
    pieces_df = table(spark, rows, "doc_id bigint, piece int, length bigint")
    placements = (
        place_pieces(pieces_df, 1024).join(pieces_df, ["doc_id", "piece"]).collect()
    )
    assert len(placements) == len(rows)
    assert len(
        check_and_group_sequences(placements, 1024)
    ) <= 1.003 * best_fit_decreasing(lengths, 1024)


def test_large_input_is_packed_efficiently(spark):
    lengths = (
        np.random.default_rng(3).lognormal(5.8, 1.1, 16_000).astype(int).clip(1, 1024)
    )
    rows = [(n, 0, length) for n, length in enumerate(lengths.tolist())]
    pieces_df = table(spark, rows, "doc_id bigint, piece int, length bigint")
    n_sequences = place_pieces(pieces_df, 1024).select("sequence_id").distinct().count()
    assert 5000 < n_sequences <= 1.001 * best_fit_decreasing(lengths, 1024)


def test_report_checksums_match_tokenizer_output(spark, tiny):
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    report_df = reports.sequence_packing(spark, tiny.folder)
    expected = []
    for row in tiny.rows("documents"):
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        pieces = np.split(ids, range((len(ids) - 1) % 1024 + 1, len(ids), 1024))
        expected += [
            (row["doc_id"], n, len(piece), zlib.crc32(piece))
            for n, piece in enumerate(pieces)
        ]
    assert sorted(
        report_df.select("doc_id", "piece", "length", "ids_crc32").collect()
    ) == sorted(expected)


def test_empty_table(spark):
    assert pack_documents(documents(spark, [])).collect() == []


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library(name):
    encoder = Encoder(read_tokenizer_file(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_file(name))

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.text(st.sampled_from(" \n\t\xa0'sd1a") | st.characters(codec="utf-8")))
    def check(text):
        assert (
            encoder.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    check()


def test_encoder_handles_very_long_run_of_spaces():
    assert (
        len(Encoder(read_tokenizer_file()).encode(" " * 1_100_000 + "x")) == 1_100_000
    )
