"""Hashed shingle sets for documents, and size and overlap bounds for a Jaccard threshold."""

import secrets
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tabloom.llm import arrays
from tabloom.llm.texts import Texts


@dataclass(frozen=True)
class Shingler:
    """Converts texts to 64-bit hashes of their `size`-word shingles.

    The hash `key` is randomly generated after the input is fixed, so texts cannot be crafted to
    collide. Retried tasks reuse the key, and it only affects results on a chance 64-bit collision.
    """

    size: int
    key: int = field(default_factory=lambda: secrets.randbits(64))

    def sets(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingles as one flat array, and the per-text counts."""
        words = Texts.of(column).lowered().words()
        # Zero-pad each text so that one with fewer than `size` words still yields a single shingle.
        offsets = words.offsets + (self.size - 1) * np.arange(len(words.offsets))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[arrays.concat_ranges(offsets[:-1], words.counts)] = words.hashes(
            self.key
        )
        counts = np.maximum(words.counts - self.size + 1, words.counts > 0)
        shingles = arrays.gram_hashes(padded, self.size)[
            arrays.concat_ranges(offsets[:-1], counts)
        ]
        for text_shingles in np.split(shingles, arrays.counts_to_offsets(counts)[1:-1]):
            text_shingles.sort()
        is_distinct = arrays.mark_run_starts(
            shingles, arrays.counts_to_group_ids(counts)
        )
        return shingles[is_distinct], arrays.group_sums(
            is_distinct, arrays.counts_to_offsets(counts)
        )


@dataclass(frozen=True)
class Threshold:
    """A minimum Jaccard similarity of `parts / whole`. All bounds use exact integer arithmetic."""

    parts: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def least_overlap(self, size, other_size):
        """Return the minimum intersection size for sets of these sizes to meet the threshold."""
        return -(-self.parts * (size + other_size) // (self.parts + self.whole))

    def smallest_partner(self, size):
        return -(-self.parts * size // self.whole)

    def largest_partner(self, size, position):
        """Return the maximum size of a matching set if the first shared token is at `position`."""
        return (size - position) * (self.parts + self.whole) // self.parts - size

    def prefix_length(self, size):
        """Return the prefix filter length.

        Under any fixed token order, matching sets share at least one token in their prefixes.
        """
        return size - self.smallest_partner(size) + 1

    def reach(self, size):
        """Return the maximum number of tokens by which a match can differ from a set this size."""
        return self.largest_partner(size, 0) - size
