import random
import re

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    frame,
    split_normalized_words,
)
from thumbscale.llm.license_signatures import SIGNATURES, Signature
from thumbscale.llm.licenses import scan_licenses

LICENSE_STATEMENTS = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License. All rights reserved.": [
        "all-rights-reserved",
        "mit",
    ],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "CC-BY": ["cc-by"],
    "the GNU General Public License": ["gpl"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "GNU General Public License as published by the Free Software Foundation, either version 3 of the License, "
    "or (at your option) any later version": ["gpl-3.0-or-later"],
    "See https://creativecommons.org/licenses/by-nd/4.0/ and the 3-clause BSD terms": [
        "bsd-3-clause",
        "cc-by-nd",
    ],
    "Neither the name of Example Ltd nor the names of its contributors may be used to endorse": [
        "bsd-3-clause"
    ],
    "Tous droits réservés": ["all-rights-reserved"],
    "Er kam mit dem Apache, to submit licenses and cc bypass": [],
}


def brute_force_detections(text, signatures):
    """Match every pattern without the keyword prefilter, then resolve overlaps by comparing all detection pairs."""
    padded_text = " " + " ".join(split_normalized_words(text)) + " "
    detections = []
    for rule_index, signature in enumerate(signatures):
        for match in re.finditer(
            " (?:{})(?= )".format(signature.pattern.replace(r"\w", "[^ ]")), padded_text
        ):
            start = padded_text.count(" ", 0, match.start())
            detections.append((start, start + match[0].count(" "), rule_index))
    word_positions = {detection: set(range(*detection[:2])) for detection in detections}

    def suppresses(other, candidate):
        other_span = word_positions[other]
        span = word_positions[candidate]
        return other_span > span or (
            other[2] < candidate[2] and other_span & span and not other_span < span
        )

    return [
        (*candidate, any(suppresses(other, candidate) for other in detections))
        for candidate in sorted(detections)
    ]


def get_detection_intervals(row):
    return [
        (detection.start, detection.end, detection.rule, detection.suppressed)
        for detection in row.detections
    ]


def test_labels_statements_without_prefilter_false_negatives(spark):
    texts = [*LICENSE_STATEMENTS, "\n".join(LICENSE_STATEMENTS), *EDGE_CASE_TEXTS]
    rows = collect_sorted_by_id(scan_licenses(frame(spark, texts)))
    assert [row.licenses for row in rows[: len(LICENSE_STATEMENTS)]] == list(
        LICENSE_STATEMENTS.values()
    )
    assert [get_detection_intervals(row) for row in rows] == [
        brute_force_detections(text, SIGNATURES) for text in texts
    ]
    assert [row.n_words for row in rows] == [
        len(split_normalized_words(text)) for text in texts
    ]
    assert all(0 < row.score <= 1 if row.licenses else row.score == 0 for row in rows)


def test_overlaps_are_resolved_by_containment_and_then_priority(spark):
    patterns = ["a b", "b c a", "a b", "a( [bc]){2,5}", "a", "c a"]
    signatures = [
        Signature(f"rule{i}", "a", pattern, 0.5) for i, pattern in enumerate(patterns)
    ]
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(120))) for _ in range(30)]
    rows = collect_sorted_by_id(scan_licenses(frame(spark, texts), signatures))
    assert [get_detection_intervals(row) for row in rows] == [
        brute_force_detections(text, signatures) for text in texts
    ]


def test_patterns_contain_their_keyword_and_are_lowercase():
    assert len(SIGNATURES) > 200
    assert all(
        sig.keyword in sig.pattern and sig.pattern == sig.pattern.lower()
        for sig in SIGNATURES
    )


def test_handles_many_repeated_license_statements(spark):
    scanned_df = scan_licenses(frame(spark, ["CC BY-NC " * 10_000]))
    assert tuple(scanned_df.selectExpr("size(detections)", "licenses").first()) == (
        20_000,
        ["cc-by-nc"],
    )
