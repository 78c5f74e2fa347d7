"""Scan texts for licenses with ordered signature rules.

Text is normalized to lowercase words, so layout, comment markers and punctuation are ignored.
A single keyword lookup over all words acts as a prefilter: only rules whose keyword occurs are run.
Overlapping detections are resolved by priority and containment.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import SPACE, RaggedArray, WordBatch
from daybook.llm.tasks import Columns, sanitize_text, with_computed_columns

_WORD_BYTES = bytes(
    b if b > 0x7F or chr(b) in ascii_letters + digits else SPACE for b in range(256)
).lower()
_KEYWORDS = re.compile(r"<([\w|©]+)>")

_DETECTIONS_SCHEMA = """
    n_words long,
    detections array<struct<label: string, kind: string, confidence: double, first_word: long, last_word: long>>
"""


@dataclass(frozen=True)
class EvidenceKind:
    """A type of evidence and its strength. Matches with no priority neither suppress others nor get suppressed."""

    name: str
    priority: int | None
    confidence: float


WATCHLIST_KIND = EvidenceKind("watched", None, 0.9)


@dataclass(frozen=True)
class Signature:
    """A regex over space-joined words. ``<word|or|other>`` marks a prefilter keyword that every match must contain.

    A signature without a label is never reported and only suppresses other matches.
    """

    label: str | None
    kind: EvidenceKind
    pattern: str

    @classmethod
    def watching(cls, phrase: str, label: str) -> Signature:
        """Build a watchlist signature that reports every occurrence of ``phrase``, regardless of other matches."""
        words = phrase.encode().translate(_WORD_BYTES).decode().split()
        keyword = max(words, key=len)
        return cls(
            label,
            WATCHLIST_KIND,
            " ".join(
                f"<{word}>" if word == keyword else re.escape(word) for word in words
            ),
        )

    def compiled(self) -> re.Pattern[bytes]:
        """Compile the pattern as a lookahead. Only the leading space is consumed, so matches can overlap."""
        pattern = _KEYWORDS.sub(r"(?:\1)", self.pattern)
        return re.compile(f" (?=({pattern}) )".encode())


class LicenseScanner:
    """Match texts against compiled signatures. Ties between detections go to the earlier signature."""

    def __init__(self, signatures: Sequence[Signature]) -> None:
        self._signatures = list(signatures)
        self._regexes = [signature.compiled() for signature in signatures]
        keyword_index = defaultdict(list)
        for sig_id, signature in enumerate(signatures):
            if not (keyword_match := _KEYWORDS.search(signature.pattern)):
                raise ValueError(f"no <keyword> in {signature.pattern!r}")
            for keyword in keyword_match[1].split("|"):
                keyword_index[f"{keyword} ".encode()].append(sig_id)
        self._keywords = pa.array(list(keyword_index), pa.large_binary())
        self._gated = list(keyword_index.values())

    def scan(self, texts: pa.Array) -> Columns:
        words = WordBatch(texts, _WORD_BYTES)
        keyword_ids = (
            pc.index_in(words.spelled.to_binary(), self._keywords)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(keyword_ids >= 0)
        candidates_by_text = defaultdict(set)
        for text_idx, keyword_id in set(
            zip(
                (np.searchsorted(words.by_text, hits, "right") - 1).tolist(),
                keyword_ids[hits],
            )
        ):
            candidates_by_text[text_idx].update(self._gated[keyword_id])

        detections = [[] for _ in range(len(texts))]
        for text_idx, sig_ids in candidates_by_text.items():
            offsets = words.spelled.offsets[
                words.by_text[text_idx] : words.by_text[text_idx + 1] + 1
            ]
            text_words = RaggedArray(
                words.spelled.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            for start, stop, sig_id in sorted(
                self._standing(self._matches(text_words, sig_ids), len(text_words))
            ):
                label = self._signatures[sig_id].label
                kind = self._signatures[sig_id].kind
                if label:
                    detections[text_idx].append(
                        (label, kind.name, kind.confidence, start, stop - 1)
                    )
        fields = {
            "label": "string",
            "kind": "string",
            "confidence": "double",
            "first_word": "i8",
            "last_word": "i8",
        }
        return words.counts, pa.array(detections, pa.list_(pa.struct(fields)))

    def _matches(
        self, words: RaggedArray, sig_ids: set[int]
    ) -> list[tuple[int, int, int]]:
        """Return (start word, exclusive stop word, signature index) for every match in one text."""
        text = b" " + words.values.tobytes()
        return [
            (
                *np.searchsorted(words.offsets, (match.start(), match.end(1))).tolist(),
                sig_id,
            )
            for sig_id in sig_ids
            for match in self._regexes[sig_id].finditer(text)
        ]

    def _standing(
        self, matches: list[tuple[int, int, int]], size: int
    ) -> Iterator[tuple[int, int, int]]:
        """Drop matches that overlap a higher-priority match or are fully covered by matches of equal priority."""
        priorities = {
            sig_id: self._signatures[sig_id].kind.priority for _, _, sig_id in matches
        }
        word_priorities = np.full(size, -np.inf)
        for start, stop, sig_id in sorted(
            matches, key=lambda m: (-(priorities[m[2]] or 0), m[0] - m[1], m[2], m[0])
        ):
            priority = priorities[sig_id]
            span_priorities = word_priorities[start:stop]
            if priority is None:
                yield start, stop, sig_id
            elif span_priorities.min() < priority and span_priorities.max() <= priority:
                span_priorities[:] = priority
                yield start, stop, sig_id


def distinct_labels(detections: Column) -> Column:
    """Return the sorted distinct labels in ``detections``."""
    return F.array_sort(F.array_distinct(detections["label"]))


def scan_licenses(
    rows: DataFrame, scanner: LicenseScanner, text: str = "text"
) -> DataFrame:
    """Add each full text's ``n_words``, its ``detections`` ordered by position, their ``labels`` and a ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
    detection has a ``label``, the ``kind`` and ``confidence`` of its rule, and zero-based ``first_word``
    and ``last_word`` indices. The score is the highest confidence.

    Null and empty texts get no words, no detections and score 0. Texts may be any length.
    Every row is scanned, including duplicates, and existing columns with the output names are
    replaced. Does not shuffle.
    """
    scanned_df = with_computed_columns(
        rows, sanitize_text(text), scanner.scan, _DETECTIONS_SCHEMA
    ).drop("labels", "score")
    score = F.coalesce(F.array_max("detections.confidence"), F.lit(0.0))
    return scanned_df.withColumns(
        {"labels": distinct_labels(F.col("detections")), "score": score}
    )
