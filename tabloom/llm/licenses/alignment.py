"""Banded local alignment of two word sequences."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """A local alignment's score, number of matched words, and word span in the text."""

    score: int
    matched: int
    start: int
    end: int


def align(template: np.ndarray, text: np.ndarray, low: int, high: int) -> Alignment:
    """Return the best Smith-Waterman alignment on the diagonals from `low` to `high`.

    A cell's diagonal is its text position minus its template position. Each cell tracks its path's
    match count and start position, so no traceback is needed and only one row of the band is stored.
    """
    offset = max(low, 0)
    words = text[offset : len(template) + high].tolist()
    empty_cell = (0, 0, 0)
    best = Alignment(0, 0, 0, 0)
    row = [empty_cell] * (high - low + 2)
    for template_pos, template_word in enumerate(template.tolist()):
        left = empty_cell
        for band_idx in range(
            max(-template_pos - low, 0),
            min(high - low + 1, len(text) - template_pos - low),
        ):
            text_pos = template_pos + low + band_idx
            score, matched, start = row[band_idx]
            if words[text_pos - offset] == template_word:
                left = (score + MATCH, matched + 1, start if score else text_pos)
                if left[0] > best.score:
                    best = Alignment(*left, text_pos + 1)
            else:
                gap_source = max(left, row[band_idx + 1])
                left = max(
                    (score + MISMATCH, matched, start),
                    (gap_source[0] + GAP, *gap_source[1:]),
                )
                left = left if left[0] > 0 else empty_cell
            row[band_idx] = left
    return best
