"""Deduplicate repeated word sequences using super-k-mer partitioning.

Consecutive windows that share a minimiser are shuffled to its bucket as one string of words joined
by single spaces. Each bucket dictionary-encodes its words and sorts its windows, so matching is
exact.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.llm import arrays
from tabloom.llm.corpus import Corpus
from tabloom.llm.minimisers import Runs, Windows
from tabloom.llm.parcels import BUCKET_BYTES
from tabloom.llm.repeats import remove_duplicate_spans
from tabloom.llm.texts import SPACE, WHITE_SPACE, Texts


def remove_repeated_words(
    docs_df: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start position. Words are split on ASCII
    whitespace and compared without normalization. Duplicates are detected on the original input.

    Returns `doc_id`, the remaining `text` (a word is removed with its trailing whitespace), the
    input's `n_words`, and `removed`: zero-based, end-exclusive spans of word indices.

    Null text is treated as empty, and text shorter than a window is unchanged. Long texts are never
    truncated. Rows with a null id are dropped, and duplicate ids keep only their greatest text.
    Other columns are ignored. Empty input produces an empty result.
    """
    corpus = Corpus.of(docs_df, id_column, text_column)
    return remove_duplicate_spans(corpus, WordWindows, window, bucket_bytes).select(
        "doc_id",
        F.col("kept").cast("string").alias("text"),
        F.col("length").alias("n_words"),
        "removed",
    )


class WordWindows(Windows):
    """Sliding windows over words. In `data`, each word is followed by exactly one space."""

    GRAM = 4

    def __init__(self, column: pa.Array, size: int) -> None:
        super().__init__(size)
        texts = Texts.of(column)
        is_space = texts.is_any_of(WHITE_SPACE)
        self.data = np.where(is_space, np.uint8(SPACE), texts.data)[
            ~(is_space & np.roll(is_space, 1))
        ]
        words = texts.words()
        self.firsts = words.offsets[:-1]
        self.lengths = words.counts
        self._offsets = arrays.counts_to_offsets(words.ends - words.starts + 1)

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        return arrays.hash_slices(
            self.data, self._offsets[:-1], np.diff(self._offsets) - 1
        )

    def gram_hashes(self, start: int, stop: int) -> np.ndarray:
        return arrays.gram_hashes(self._word_hashes[start:stop], self.gram)

    def byte_offsets(self, unit_indices: np.ndarray) -> np.ndarray:
        return self._offsets[unit_indices]

    def later_copies(self, runs: Runs) -> np.ndarray:
        is_duplicate = np.zeros(len(runs.start), bool)
        candidates = np.flatnonzero(arrays.is_duplicate(runs.key))
        for batch in arrays.slice_by_weight(
            self.byte_ranges(runs.take(candidates))[1], 2 * BUCKET_BYTES
        ):
            codes = (
                self.packed(runs.take(candidates[batch]))
                .dictionary_encode()
                .indices.to_numpy()
            )
            first_occurrences = np.unique(codes, return_index=True)[1]
            is_duplicate[np.delete(candidates[batch], first_occurrences)] = True
        return is_duplicate

    @classmethod
    def repeated_windows(
        cls, runs: pa.Table, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = runs["count"].to_numpy()
        run_ids = arrays.counts_to_group_ids(counts)
        positions = arrays.concat_ranges(0, counts)
        if not len(run_ids):
            return run_ids, positions
        word_ids = _encode_words(runs["packed"])
        starts = np.arange(len(run_ids)) + run_ids * (size - 1)
        # A window with a unique hash can't be a duplicate, so only the rest are sorted by content.
        hashes = arrays.gram_hashes(arrays.mix64(word_ids.astype(np.uint64)), size)[
            starts
        ]
        candidates = np.flatnonzero(arrays.is_duplicate(hashes))
        windows = sliding_window_view(word_ids, size)[starts[candidates]]
        windows = windows.view(f"S{windows.itemsize * size}").ravel()
        order = np.argsort(windows, kind="stable")
        duplicates = candidates[order[~arrays.mark_run_starts(windows[order])]]
        return run_ids[duplicates], positions[duplicates]

    @classmethod
    def locate(
        cls, texts: Texts, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = texts.words()
        word_starts = np.append(words.starts, len(texts.data))
        first_words = words.offsets[rows]
        text_ends = texts.offsets[rows + 1] - 1
        return (
            words.counts,
            word_starts[first_words + starts],
            np.minimum(word_starts[first_words + ends], text_ends),
        )


def _encode_words(packed: pa.ChunkedArray) -> np.ndarray:
    """Dictionary-encode the words of all strings into one flat array of integer ids."""
    data = np.frombuffer(b"".join(packed.to_numpy()), np.uint8)
    offsets = np.concatenate(([0], np.flatnonzero(data == SPACE) + 1))
    return arrays.to_arrow_strings(data, offsets).dictionary_encode().indices.to_numpy()
