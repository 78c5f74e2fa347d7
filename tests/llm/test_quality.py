"""Tests for document quality filtering. The low-quality samples are synthetic."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import queries
from daybook.llm.quality import QualityRules, judge_quality
from tests.comparing import collect_rows
from tests.llm.corpus import make_documents_df, generate_text, read_texts, split_words

# Expected (navigation, boilerplate, punctuation) failure counts for each line.
LINES = {
    "Home | News | Sport | Weather.": (1, 0, 0),
    "Shop > Garden tools > Spades": (1, 0, 0),
    "  « Previous page ": (1, 0, 0),
    "We use cookies to make this site work.": (0, 1, 0),
    "Copyright © 2020 Somebody.": (0, 1, 0),
    "The first line.": (0, 1, 0),
    "cheap shoes best shoes red shoes buy shoes": (0, 0, 1),
    "buy### now$$$ today%%%.": (0, 0, 1),
    "Wow!! Such!! Deals!!": (0, 0, 1),
    "THIS WHOLE LINE IS SHOUTED AT YOU.": (0, 0, 1),
    "She went home, and read more.": (0, 0, 0),
    "It cost $5 & came from NASA. Really": (0, 0, 0),
    "これは文です。": (0, 0, 0),
    "A sentence that was wrapped by hand goes\non in the next line.": (0, 0, 0),
    " \r\n\n": (0, 0, 0),
}


def measures(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark, corpus_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.document_quality(spark, corpus_dir).collect()
    }
    for doc_id, text in read_texts(corpus_dir).items():
        num_words, *_, num_repeated = expected = measures(text)
        assert rows_by_id[doc_id][1:7] == (
            *expected,
            num_words < 50 or 2 * num_repeated > num_words,
        )
        assert not (rows_by_id[doc_id].kept and rows_by_id[doc_id].base_failed)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("aé|  \n\n\r", max_size=40), min_size=1, max_size=6))
def test_texts_in_a_batch_are_measured_independently(texts):
    def measure_batch(batch: list[str]) -> list[tuple]:
        return list(
            zip(
                *(column.tolist() for column in QualityRules().measure(pa.array(batch)))
            )
        )

    assert [row[:5] for row in measure_batch(texts)] == list(map(measures, texts))
    assert measure_batch(texts) == [measure_batch([text])[0] for text in texts]


@pytest.mark.parametrize("line", LINES)
def test_line_rules(line):
    text = f"The first line.\n{line}\nThe last line."
    *failures, removed_chars, clean_text = (
        column.tolist()[0] for column in QualityRules().measure(pa.array([text]))[5:]
    )
    assert tuple(failures) == LINES[line]
    assert clean_text == ("The first line.\nThe last line." if any(failures) else text)
    assert removed_chars == (measures(line)[1] if any(failures) else 0)


def test_rejects_document_when_too_much_text_is_removed(spark):
    clean_text = " ".join(f"w{number:03}." for number in range(60))
    texts = [
        f"{clean_text}\n{'#' * 200}",
        f"{'#' * 201}\n{clean_text}",
        generate_text(1, 50),
        generate_text(1, 49),
    ]
    result_df = judge_quality(make_documents_df(spark, texts)).select(
        "base_failed", "kept", "clean_text"
    )
    expected = [
        (False, True, clean_text),
        (False, False, clean_text),
        (False, True, texts[2]),
        (True, False, texts[3]),
    ]
    assert collect_rows(result_df) == expected


def test_quality_filter_agrees_with_labels(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    }
    base_passed_rows = [
        row
        for row in queries.document_quality(spark, medium_dir).collect()
        if not row.base_failed
    ]
    assert (
        np.mean([row.kept for row in base_passed_rows if labels.get(row.doc_id) == 1])
        >= 0.99
    )
    assert (
        np.mean([row.kept for row in base_passed_rows if labels.get(row.doc_id) == 0])
        <= 0.1
    )
