"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from contextlib import suppress
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tabloom.llm import arrays
from tabloom.llm.corpus import Corpus
from tabloom.llm.texts import split_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# The byte-level pre-tokenizer's split pattern, and the bytes that map to themselves in its
# vocabulary. The remaining bytes map, in order, to code points starting at U+0100.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def tokenize_pieces(
    docs_df: DataFrame,
    max_tokens: int,
    end_id: int,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the ids into pieces of `max_tokens`.

    Only a document's first piece may be shorter. Returns `doc_id`, the zero-based `piece` index,
    its token offset `start`, its `length`, and its `ids` as little-endian 32-bit integers.

    The tokenizer is loaded from a `tokenizers` library file, by default in the `TOKENIZER_DIR`
    directory. It is broadcast, so executors don't need access to the file.

    Null or empty text yields only `end_id`, and long texts are never truncated. Rows with a null id
    are dropped, and duplicate ids keep only their greatest text. Other columns are ignored. Empty
    input produces an empty result.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    definition = docs_df.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    end_token = np.array([end_id], "<u4")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _load_encoder(definition.value)
        for chunk in split_batches(batches):
            encoded = [encoder.encode(text) for text in chunk["text"].to_pylist()]
            token_counts = np.array([len(ids) + 1 for ids in encoded])
            piece_counts = -(-token_counts // max_tokens)
            piece_indices = arrays.concat_ranges(0, piece_counts)
            stops = (
                np.repeat(token_counts - (piece_counts - 1) * max_tokens, piece_counts)
                + piece_indices * max_tokens
            )
            lengths = np.minimum(stops, max_tokens)
            ids = np.concatenate(
                [part for ids in encoded for part in (ids, end_token)],
                dtype=end_token.dtype,
            )
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(chunk["doc_id"].to_numpy(), piece_counts),
                    "piece": piece_indices.astype(np.int32),
                    "start": stops - lengths,
                    "length": lengths,
                    "ids": arrays.to_arrow_strings(
                        ids, 4 * arrays.counts_to_offsets(lengths)
                    ).cast("binary"),
                }
            )

    return Corpus.of(docs_df, id_column, text_column).rows.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class Encoder:
    """Encodes text to the same ids as the `tokenizers` library, without adding special tokens.

    Standard byte-level BPE tokenizers run on `tiktoken`, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._ranked = _to_tiktoken_encoding(config)

    def encode(self, text: str) -> np.ndarray:
        if self._ranked and not any(token in text for token in self._added):
            # tiktoken's splitter fails on runs of about a million whitespace characters.
            with suppress(ValueError):
                return self._ranked.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a byte-level BPE with ids in merge order to `tiktoken`; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        model.get("type") == "BPE"
        and not (
            model["dropout"]
            or model["continuing_subword_prefix"]
            or config["normalizer"]
        )
        and not model["end_of_word_suffix"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_supported:
        return None
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(non_printable, start=0x100)
    )
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in zip(tokens, ids)
    }
    return tiktoken.Encoding(
        "ranked",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
