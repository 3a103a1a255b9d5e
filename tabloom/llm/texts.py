"""A batch of texts as one array of UTF-8 bytes, and its words, for use inside tasks."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabloom.llm.arrays import hash_slices, slice_by_weight

CHUNK_BYTES = 2 * 2**20
SPACE = ord(" ")
# Bytes that part words: ASCII white space, or everything in ASCII but letters and digits.
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str | int = "text",
    limit: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a task works on `limit` bytes of text, or on one text, at a time."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
        for rows in slice_by_weight(sizes, limit):
            yield batch[rows]


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges in `data`; text i has the words from `offsets[i]` up to `offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, key: int | None = None) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends - self.starts, key)


@dataclass(frozen=True)
class Texts:
    """Text i starts at `data[offsets[i]]` and is followed by one space. Null is an empty text."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        filled = column.cast(pa.large_binary()).fill_null(empty)
        spaced = pc.binary_join_element_wise(filled, empty, space)
        if isinstance(spaced, pa.ChunkedArray):
            spaced = spaced.combine_chunks()
        _, offsets, data = spaced.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(spaced) + 1)
        return cls(np.frombuffer(data, np.uint8, offsets[-1]), offsets)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets) - 1

    def lowered(self) -> "Texts":
        """With A to Z in lower case; other letters stay as they are."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def is_any_of(self, members: bytes) -> np.ndarray:
        """Marks the bytes that are among `members`."""
        table = bytes(byte in members for byte in range(256))
        return np.frombuffer(self.data.tobytes().translate(table), bool)

    def words(self, separators: bytes = WHITE_SPACE) -> WordSpans:
        """The longest runs of bytes without a separator; space must be one of the separators."""
        edges = np.flatnonzero(np.diff(self.is_any_of(separators), prepend=True))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return WordSpans(self.data, starts, ends, np.searchsorted(starts, self.offsets))
