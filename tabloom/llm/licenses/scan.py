"""Scan documents against a broadcast inverted index of template fingerprints, without a shuffle."""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import quoted
from tabloom.llm import arrays
from tabloom.llm.licenses.alignment import Alignment, align
from tabloom.llm.texts import NOT_ALPHANUMERIC, Texts, WordSpans, split_batches
from tabloom.plans.shipping import ship_package

MAX_TEMPLATE_WORDS = 2_000_000
_MATCHES = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


@dataclass
class _HitCluster:
    """Fingerprint hits for one template in one text, on the diagonals from `low` to `high`."""

    row: int
    template: int
    low: int
    high: int
    hits: int = 1


class _Match(NamedTuple):
    alignment: Alignment
    coverage: float
    template: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]],
    min_coverage: float = 0.85,
    band: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id` and its `matches` against (license, text) templates, in text order.

    Each match has a `license`, a `coverage` (the fraction of template words matched in order), and
    zero-based `start` and exclusive `end` offsets in code points. Matching ignores case and
    punctuation, and allows up to `band` inserted or deleted words between two fingerprints. Only
    template phrases in braces, such as a name and version, must match exactly, so a license with
    no template is not misreported as a similar one. When matches overlap, the highest alignment
    score wins, with ties broken by higher coverage and then template order.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty texts
    have no matches, and long texts are not truncated. Other columns are ignored, and empty input
    returns an empty result.
    """
    ship_package(docs.sparkSession)
    index = docs.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, min_coverage, band)
    )

    @F.arrow_udf(
        "array<struct<license:string,coverage:double,start:bigint,end:bigint>>"
    )
    def find_matches(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        return pa.array(
            [row for batch in batches for row in index.value.scan(batch["text"])],
            _MATCHES,
        )

    matches = find_matches(F.col(quoted(text_column))).alias("matches")
    return docs.select(F.col(quoted(id_column)).alias("doc_id"), matches)


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum hash in each sliding window."""
    reversed_windows = sliding_window_view(hashes, min(window, len(hashes)))[:, ::-1]
    return np.unique(
        np.arange(len(reversed_windows))
        + reversed_windows.shape[1]
        - 1
        - reversed_windows.argmin(axis=1)
    )


class TemplateIndex:
    """An inverted index from winnowed fingerprints to their templates and positions.

    Every n-gram of a text is looked up, so any `ngram_size + window - 1` consecutive template words
    produce a hit. A template's longest required phrase (in braces) adds one more fingerprint, the
    key. Every match must contain the key, so a text without it is skipped regardless of how many
    common words it shares with the template.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_coverage: float,
        band: int,
        ngram_size: int = 2,
        window: int = 3,
    ) -> None:
        self._min_coverage = min_coverage
        self._band = band
        self._gram = ngram_size
        self._licenses = [name for name, _ in templates]
        words = _tokenize(
            Texts.of(pa.array([text for _, text in templates], pa.string()))
        )
        if (
            not templates
            or words.counts.min() < ngram_size
            or words.offsets[-1] > MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"templates need {ngram_size} words each and {MAX_TEMPLATE_WORDS} at most"
            )
        self._templates = np.split(words.hashes(), words.offsets[1:-1])
        self._phrases = [_hash_required_phrases(text) for _, text in templates]
        entries = []
        for template_id, (template, phrases) in enumerate(
            zip(self._templates, self._phrases)
        ):
            ngrams = arrays.gram_hashes(template, ngram_size)
            required_ngrams = arrays.gram_hashes(
                max(phrases, key=len, default=template[:0]), ngram_size
            )
            positions, is_key = winnow(ngrams, window), np.ones(len(ngrams), bool)
            if len(required_ngrams):
                is_key = ngrams == required_ngrams.min()
                positions = np.union1d(positions, np.flatnonzero(is_key))
            entries.append(
                (
                    ngrams[positions],
                    np.full(len(positions), template_id),
                    positions,
                    is_key[positions],
                )
            )
        fingerprints, template_ids, positions, is_key = map(
            np.concatenate, zip(*entries)
        )
        order = np.argsort(fingerprints)
        self._fingerprints, self._numbers, self._places, self._is_key = (
            column[order] for column in (fingerprints, template_ids, positions, is_key)
        )
        # Each word missing from a match removes at most `ngram_size` fingerprints.
        max_missing = np.floor(words.counts * (1 - min_coverage) + 1e-9)
        self._least_hits = np.maximum(
            (np.bincount(template_ids) - ngram_size * max_missing) // 2, 1
        )
        self._is_known = np.zeros(2**20, bool)
        self._is_known[fingerprints >> np.uint64(44)] = True

    def scan(self, column: pa.Array) -> list[list[dict]]:
        """Return the license matches for each text."""
        texts = Texts.of(column)
        words = _tokenize(texts)
        hashes = words.hashes()
        matches_by_row = defaultdict(list)
        for cluster in self._candidates(words, hashes):
            template = self._templates[cluster.template]
            band = self._reach(cluster.template)
            start, end = words.offsets[cluster.row : cluster.row + 2]
            low = cluster.low - band
            high = cluster.high + band
            has_phrases = partial(
                _has_phrases, words, hashes, self._phrases[cluster.template]
            )
            if has_phrases(start + max(low, 0), min(start + high + len(template), end)):
                alignment = align(template, hashes[start:end], low, high)
                coverage = alignment.matched / len(template)
                span = start + alignment.start, start + alignment.end
                if coverage >= self._min_coverage and has_phrases(*span):
                    matches_by_row[cluster.row].append(
                        _Match(alignment, coverage, cluster.template)
                    )
        return [
            self._describe(texts, words, row, matches_by_row.get(row))
            for row in range(len(column))
        ]

    def _reach(self, template_id: int) -> int:
        """Return a template's band width, capped so it cannot span a second copy of the template."""
        return min(self._band, len(self._templates[template_id]) // 2)

    def _candidates(self, words: WordSpans, hashes: np.ndarray) -> list[_HitCluster]:
        ngrams = arrays.gram_hashes(hashes, self._gram)
        hits = np.flatnonzero(self._is_known[(ngrams >> np.uint64(44)).view(np.int64)])
        starts = np.searchsorted(self._fingerprints, ngrams[hits])
        counts = np.searchsorted(self._fingerprints, ngrams[hits], "right") - starts
        entries = arrays.concat_ranges(starts, counts)
        hits = np.repeat(hits, counts)
        rows = np.searchsorted(words.offsets, hits, "right") - 1
        diagonals = hits - words.offsets[rows] - self._places[entries]
        clusters = [_HitCluster(-1, 0, 0, 0, hits=0)]
        pair_ids = rows * len(self._templates) + self._numbers[entries]
        has_key = np.isin(pair_ids, pair_ids[self._is_key[entries]])
        candidate_hits = np.column_stack((rows, self._numbers[entries], diagonals))[
            has_key
        ]
        for row, template_id, diagonal in sorted(candidate_hits.tolist()):
            last = clusters[-1]
            length = len(self._templates[template_id])
            is_near = (
                diagonal - last.high <= self._band
                and 2 * (diagonal - last.low) < length
            )
            if (last.row, last.template) == (row, template_id) and is_near:
                last.high, last.hits = diagonal, last.hits + 1
            else:
                clusters.append(_HitCluster(row, template_id, diagonal, diagonal))
        return [
            cluster
            for cluster in clusters
            if cluster.hits >= self._least_hits[cluster.template]
        ]

    def _describe(
        self, texts: Texts, words: WordSpans, row: int, matches: list[_Match] | None
    ) -> list[dict]:
        if not matches:
            return []
        is_covered = np.zeros(words.offsets[row + 1] - words.offsets[row], bool)
        selected = []
        for match in sorted(
            matches, key=lambda m: (-m.alignment.score, -m.coverage, m.template)
        ):
            if not is_covered[match.alignment.start : match.alignment.end].any():
                is_covered[match.alignment.start : match.alignment.end] = True
                selected.append(match)
        first_byte = texts.offsets[row]
        first_word = words.offsets[row]
        char_offsets = arrays.counts_to_offsets(
            texts.data[first_byte : texts.offsets[row + 1]] & 0xC0 != 0x80
        )
        return [
            {
                "license": self._licenses[template_id],
                "coverage": coverage,
                "start": char_offsets[
                    words.starts[first_word + alignment.start] - first_byte
                ],
                "end": char_offsets[
                    words.ends[first_word + alignment.end - 1] - first_byte
                ],
            }
            for alignment, coverage, template_id in sorted(
                selected, key=lambda m: m.alignment.start
            )
        ]


def _tokenize(texts: Texts) -> WordSpans:
    """Split texts into alphanumeric words, keeping version numbers such as 2.1 as one word."""
    data = texts.lowered().data.copy()
    dots = np.flatnonzero(data == ord("."))
    data[dots[(data[dots - 1] - ord("0") < 10) & (data[dots + 1] - ord("0") < 10)]] = (
        ord("P")
    )
    return Texts(data, texts.offsets).words(NOT_ALPHANUMERIC)


def _hash_required_phrases(template: str) -> list[np.ndarray]:
    tokenized = (
        _tokenize(Texts.of(pa.array([phrase])))
        for phrase in re.findall(r"{(.*?)}", template)
    )
    return [words.hashes() for words in tokenized if len(words.starts)]


def _has_phrases(
    words: WordSpans, hashes: np.ndarray, phrases: list, start: int, end: int
) -> bool:
    """Check that every phrase occurs in the word range, other than as a hyphenated name's prefix."""
    for phrase in phrases:
        ends = np.arange(start + len(phrase), end + 1)
        for offset, word in enumerate(phrase[::-1], start=1):
            ends = ends[hashes[ends - offset] == word]
        next_starts = words.starts.take(ends, mode="clip")
        is_hyphenated = (next_starts == words.ends[ends - 1] + 1) & (
            words.data[next_starts - 1] == ord("-")
        )
        if is_hyphenated.all():
            return False
    return True
