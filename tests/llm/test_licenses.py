"""The license notices in this module are synthetic test data and do not license anything."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest

from daybook.llm import queries
from daybook.llm.license_rules import SIGNATURES
from daybook.llm.licenses import EvidenceKind, LicenseScanner, Signature
from daybook.llm.recipe import WATCHED_LICENSES
from tests.llm.corpus import lower, read_texts

SCANNER = LicenseScanner(SIGNATURES)

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice in
the documentation and/or other materials provided with the distribution."""

NOTICES = {
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3-or-later"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "# Released under the\n# MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0, or else the ISC licence": [
        "apache-2",
        "isc",
    ],
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/.": ["cc-by-nc-sa"],
    "Photo: CC BY-NC-ND 2.0. Text: CC BY 4.0.": ["cc-by", "cc-by-nc-nd"],
    "Creative Commons Attribution-NonCommercial-ShareAlike": ["cc-by-nc-sa"],
    "licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3.0": ["agpl-3"],
    """the GNU General Public License as published by the Free Software Foundation; either version 2 of the License,
    or (at your option) any later version.""": [
        "gpl-2-or-later"
    ],
    f"{BSD} THIS SOFTWARE IS PROVIDED AS IS": ["bsd-2-clause"],
    f"{BSD} 3. Neither name may be used to endorse or promote products": [
        "bsd-3-clause"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "© 2020 Somebody. Tous droits réservés.": ["proprietary"],
    "This is not licensed under the MIT License, and is not in the public domain.": [],
    "Er kommt mit der Bahn. Please submit license plates, and cc Bob.": [],
}


def detections(scanner: LicenseScanner, text: str) -> list[tuple]:
    matches = scanner.scan(pa.array(["cc", text, "by"]))[1].to_pylist()
    assert matches[0] == matches[2] == []
    return [
        (match["label"], match["first_word"], match["last_word"])
        for match in matches[1]
    ]


def test_watched_phrases_match_brute_force(spark, corpus_dir):
    rows_by_id = {
        row.doc_id: row
        for row in queries.document_licenses(spark, corpus_dir).collect()
    }
    for doc_id, text in read_texts(corpus_dir).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        starts, labels = [], set()
        for phrase, label in (
            (phrase.split(), label) for phrase, label in WATCHED_LICENSES.items()
        ):
            for start in (
                start
                for start in range(len(words))
                if words[start : start + len(phrase)] == phrase
            ):
                starts.append(start)
                labels.add(label)
        row, start_bounds = rows_by_id[doc_id], (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row[1:6] == (
            len(words),
            len(starts),
            *start_bounds,
            ",".join(sorted(labels)),
        )
        assert (
            labels <= set(row.labels.split(","))
            and bool(row.labels) == (row.score > 0)
            and row.score <= 1
        )


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice[-30:])
def test_reports_only_most_specific_license(notice):
    assert (
        sorted({label for label, *_ in detections(SCANNER, notice)}) == NOTICES[notice]
    )


def test_overlapping_matches_resolve_by_priority_then_length_then_order():
    low = EvidenceKind("low", 1, 0.5)
    high = EvidenceKind("high", 2, 0.5)
    rules = [
        ("inner", low, "<b>"),
        ("outer", low, "a <b> c"),
        ("twin", low, "<a> b c"),
        ("beside", low, "<c> d"),
    ]
    signatures = [Signature(*rule) for rule in [*rules, ("strong", high, "<x> a")]]
    scanner = LicenseScanner([*signatures, Signature.watching("B, b", "watched")])
    assert detections(scanner, "a b c d") == [("outer", 0, 2), ("beside", 2, 3)]
    assert detections(scanner, "x a b c") == [("strong", 0, 1), ("inner", 2, 2)]
    assert [
        match[1:] for match in detections(scanner, "b b b") if match[0] == "watched"
    ] == [(0, 1), (1, 2)]


def test_every_signature_keyword_is_a_required_whole_word():
    assert len(SIGNATURES) > 200
    for signature in SIGNATURES:
        before, _, after = re.split("[<>]", signature.pattern)
        assert before.count("(") == before.count(")"), signature
        assert not before or re.search(r" [)?]*$", before), signature
        assert not after or re.match(r"\(* ", after), signature


def test_rejects_signature_without_keyword():
    with pytest.raises(ValueError, match="keyword"):
        LicenseScanner([Signature("any", EvidenceKind("any", 1, 1.0), "no gate")])
