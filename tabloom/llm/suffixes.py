"""Deduplicate repeated byte sequences using a partitioned suffix array with hash comparisons.

Two suffixes can share their first `min_bytes` bytes only if those bytes have the same minimiser at
the same offset. The suffix array therefore splits into independent groups, which are shuffled to
buckets and sorted to that depth. A suffix that equals its predecessor starts a duplicate span.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabloom.llm import arrays
from tabloom.llm.corpus import Corpus
from tabloom.llm.minimisers import Runs, Windows
from tabloom.llm.parcels import BUCKET_BYTES
from tabloom.llm.repeats import remove_duplicate_spans
from tabloom.llm.suffix_sort import SuffixHashIndex
from tabloom.llm.texts import Texts

# A text of one repeated character produces one run per byte, which is too many to sort at once.
_RUNS_PER_BATCH = 2**18


def remove_repeated_bytes(
    docs_df: DataFrame,
    min_bytes: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every sequence of `min_bytes` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start position. They may overlap but never
    cross document boundaries. Duplicates are detected on the original input.

    Returns `doc_id`, the `kept` bytes (binary, since a span may split a multi-byte character), the
    input's `n_bytes`, and `removed`: the maximal removed spans, zero-based and end-exclusive.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Long texts are
    never truncated. Rows with a null id are dropped, and duplicate ids keep only their greatest
    text. Other columns are ignored. Empty input produces an empty result.
    """
    corpus = Corpus.of(docs_df, id_column, text_column)
    deduplicated_df = remove_duplicate_spans(
        corpus, ByteWindows, min_bytes, bucket_bytes
    )
    return deduplicated_df.withColumnRenamed("length", "n_bytes")


class ByteWindows(Windows):
    """Sliding windows over bytes: the first `size` bytes of every suffix that is long enough."""

    GRAM = 24

    def __init__(self, column: pa.Array, size: int) -> None:
        super().__init__(size)
        texts = Texts.of(column)
        self.data = texts.data
        self.firsts = texts.offsets[:-1]
        self.lengths = texts.sizes

    @classmethod
    def gram_size(cls, size: int) -> int:
        gram = super().gram_size(size)
        return gram // 8 * 8 or gram

    def gram_hashes(self, start: int, stop: int) -> np.ndarray:
        data = self.data[start:stop]
        if self.gram < 8:
            return arrays.gram_hashes(data.astype(np.uint64), self.gram)
        return arrays.gram_hashes(
            arrays.mix64(arrays.sliding_uint64(data)[:-7].copy()), self.gram // 8, 8
        )

    def byte_offsets(self, unit_indices: np.ndarray) -> np.ndarray:
        return unit_indices

    def later_copies(self, runs: Runs) -> np.ndarray:
        suffix_index = SuffixHashIndex(self.data)
        is_duplicate = np.zeros(len(runs.start), bool)
        for offset in range(0, len(is_duplicate), _RUNS_PER_BATCH):
            batch = runs.take(rows := slice(offset, offset + _RUNS_PER_BATCH))
            is_duplicate[rows] = _flag_duplicate_suffixes(
                suffix_index, *self.byte_ranges(batch), batch.key
            )
        return is_duplicate

    @classmethod
    def repeated_windows(
        cls, runs: pa.Table, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        # Windows within a run are distinct, so a run with a unique minimiser has no duplicates.
        candidates = np.flatnonzero(arrays.is_duplicate(runs["tag"].to_numpy()))
        tags, leads, counts = (
            runs[name].to_numpy()[candidates].astype(np.int64)
            for name in ("tag", "lead", "count")
        )
        texts = Texts.of(runs["packed"].take(candidates))
        groups = tags << 31 | leads
        suffix_index = SuffixHashIndex(texts.data)
        starts = texts.offsets[:-1]

        # Compare whole runs first: every window of a duplicate run is also a duplicate.
        is_duplicate_run = _flag_duplicate_suffixes(
            suffix_index, starts, texts.sizes, groups
        )
        run_ids = arrays.counts_to_group_ids(counts)
        positions = arrays.concat_ranges(0, counts)
        is_duplicate_window = is_duplicate_run[run_ids]

        is_pending = ~is_duplicate_run
        is_pending[is_pending] = arrays.is_duplicate(tags[is_pending])
        pending_windows = np.flatnonzero(is_pending[run_ids])
        pending_runs = run_ids[pending_windows]
        pending_positions = positions[pending_windows]
        is_duplicate_window[pending_windows] = _flag_duplicate_suffixes(
            suffix_index,
            starts[pending_runs] + pending_positions,
            np.full(len(pending_runs), size),
            groups[pending_runs] - pending_positions,
        )
        return candidates[run_ids[is_duplicate_window]], positions[is_duplicate_window]

    @classmethod
    def locate(
        cls, texts: Texts, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return texts.sizes, texts.offsets[rows] + starts, texts.offsets[rows] + ends


def _flag_duplicate_suffixes(
    suffix_index: SuffixHashIndex,
    starts: np.ndarray,
    depths: np.ndarray,
    groups: np.ndarray,
) -> np.ndarray:
    order, equals_previous = suffix_index.sort(starts, depths, groups)
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[order] = equals_previous
    return is_duplicate
