"""Tests for license detection on injected notices and for banded local alignment."""

import random
import re

import numpy as np

from tabloom.llm.licenses import TEMPLATES, scan_licenses
from tabloom.llm.licenses.alignment import GAP, MATCH, MISMATCH, align
from tabloom.llm.licenses.scan import winnow
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    apply_random_edits,
    random_text,
)

LICENSE_TEXTS = [(name, re.sub("[{}]", "", template)) for name, template in TEMPLATES]


def scan(spark, texts):
    rows = sorted(
        scan_licenses(documents(spark, enumerate(texts)), TEMPLATES).collect()
    )
    return [
        [
            (m.license, round(m.coverage, 2), texts[row.doc_id][m.start : m.end])
            for m in row.matches
        ]
        for row in rows
    ]


def test_finds_every_template_with_its_span(spark):
    rng = random.Random(1)
    notices = [
        text.rstrip(".").upper().replace(" ", "\n * ") for _, text in LICENSE_TEXTS
    ]
    actual = scan(
        spark,
        [
            f"😀 {random_text(rng, 40)} {notice} {random_text(rng, 9)}"
            for notice in notices
        ],
    )
    assert actual == [
        [(name, 1.0, notice)] for (name, _), notice in zip(TEMPLATES, notices)
    ]


def test_coverage_of_edited_truncated_and_repeated_notices(spark):
    (isc_text,) = [
        text.rstrip(".") for _, text in LICENSE_TEXTS if text.endswith("in all copies.")
    ]
    short_notice = "All rights reserved"
    edited_notice = isc_text.replace("software", "fine old library").replace(
        "hereby ", ""
    )
    long_text = f"{random_text(random.Random(2), 300_000)} {short_notice}"
    texts = [
        edited_notice,
        isc_text[:100],
        f"{short_notice}. " * 3,
        long_text,
        "Released under the sun",
    ]
    assert scan(spark, texts) == [
        [("ISC", round(32 / 34, 2), edited_notice)],
        [],
        [("All-Rights-Reserved", 1.0, short_notice)] * 3,
        [("All-Rights-Reserved", 1.0, short_notice)],
        [],
    ]


def test_distinguishes_licenses_that_differ_by_one_word(spark):
    notices = {
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-SA 3.0": "CC-BY-SA-3.0",
        "Licensed under the Creative Commons Attribution-NoDerivs 3.0 Unported License": (
            "CC-BY-ND-3.0"
        ),
        "It is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "It is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "It is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
    }
    actual = [
        [name for name, _, _ in matches] for matches in scan(spark, list(notices))
    ]
    assert actual == [[name] for name in notices.values()]


def test_notice_matches_correct_license_or_none(spark):
    full_bsd_text = max(
        (text for name, text in LICENSE_TEXTS if name == "BSD-3-Clause"), key=len
    )
    numbered_bsd = full_bsd_text.replace(" Redistributions", " 1. Redistributions")
    notices = {
        "Licensed under the Mozilla Public License, Version 2.0": ["MPL-2.0"],
        "Licensed under the Eclipse Public License, Version 2.0": ["EPL-2.0"],
        "Licensed under the Elastic License, Version 2.0": ["Elastic-2.0"],
        "Licensed under the GNU General Public License, Version 2.0": ["GPL-2.0"],
        "Licensed under the GNU General Public License, version 1.": ["GPL-1.0"],
        "Distributed under the GNU General Public License v3": ["GPL-3.0"],
        "Licensed under the GNU General Public License, version 2.1": [],
        "Licensed under the Imaginary License, Version 2.0": [],
        "Licensed under the Apache License, Version 3.0": [],
        "// SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        "# SPDX-License-Identifier: MIT\n- a list": ["MIT"],
        "SPDX-License-Identifier: MIT-CMU": [],
        "SPDX-License-Identifier: BSD-3-Clause-Clear": [],
        numbered_bsd.replace("of the copyright holder", "of Example Inc."): [
            "BSD-3-Clause"
        ],
        numbered_bsd.partition(" THIS SOFTWARE")[0]: ["BSD-3-Clause"],
    }
    actual = [
        [name for name, _, _ in matches] for matches in scan(spark, list(notices))
    ]
    assert actual == list(notices.values())


def test_ties_are_broken_by_template_order(spark):
    templates = [("first", "free for all to use"), ("second", "free for all to use")]
    result_df = scan_licenses(
        documents(spark, [(1, "It is free for all to use.")]), templates
    )
    assert [match.license for match in result_df.first().matches] == ["first"]


def test_indexed_scan_matches_brute_force_alignment(spark):
    def tokenize(text):
        return re.findall(r"(?:[^\W_]|(?<=\d)\.(?=\d))+", text.lower())

    def brute_force_best_match(text):
        tokens, matches = tokenize(text), []
        for name, template_text in TEMPLATES:
            phrases = [
                f" {' '.join(tokenize(phrase))} "
                for phrase in re.findall("{(.*?)}", template_text)
            ]
            if all(phrase in f" {' '.join(tokens)} " for phrase in phrases):
                template = np.array(tokenize(template_text))
                score, matched, start, end = align(
                    template, np.array(tokens), -len(template), len(tokens)
                )
                has_all_phrases = all(
                    phrase in f" {' '.join(tokens[start:end])} " for phrase in phrases
                )
                if has_all_phrases and (coverage := matched / len(template)) >= 0.85:
                    matches.append((-score, -coverage, len(matches), name))
        return [
            (name, round(-coverage, 2)) for _, coverage, _, name in sorted(matches)[:1]
        ]

    rng = random.Random(5)
    notices = [
        apply_random_edits(rng, text, rng.randrange(2 + len(text) // 150))
        for _, text in LICENSE_TEXTS * 2
    ]
    texts = [
        f"{random_text(rng, 9)} {notice} {random_text(rng, 9)}" for notice in notices
    ]
    actual = [[match[:2] for match in matches] for matches in scan(spark, texts)]
    assert actual == list(map(brute_force_best_match, texts))
    assert sum(0 < coverage < 1 for matches in actual for _, coverage in matches) > 20


def test_edge_case_rows_and_empty_table(spark):
    rows = scan_licenses(documents(spark, EDGE_CASE_DOCUMENTS), TEMPLATES).collect()
    assert [row.matches for row in rows] == [[]] * len(EDGE_CASE_DOCUMENTS)
    assert scan(spark, []) == []


def test_winnowing_selects_a_fingerprint_in_every_window():
    hashes = np.random.default_rng(3).integers(0, 1000, 500)
    positions = winnow(hashes, 5)
    assert np.diff([-1, *positions, len(hashes)]).max() <= 5 and len(positions) < 200


def test_banded_alignment_matches_full_dp_matrix_within_band():
    rng = np.random.default_rng(4)
    for _ in range(200):
        template = rng.integers(0, 3, 10)
        text = rng.integers(0, 3, rng.integers(1, 25))
        low, high = sorted(rng.integers(-9, 25, 2).tolist())
        scores = np.zeros((len(template) + 1, len(text) + 1), int)
        for i, j in np.ndindex(len(template), len(text)):
            if low <= j - i <= high:
                pair_score = MATCH if template[i] == text[j] else MISMATCH
                gap_score = max(scores[i, j + 1], scores[i + 1, j]) + GAP
                scores[i + 1, j + 1] = max(0, scores[i, j] + pair_score, gap_score)
        assert align(template, text, low, high).score == scores.max()
