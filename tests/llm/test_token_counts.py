from __future__ import annotations

import random
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import queries
from daybook.llm.arrays import WordCache, RaggedArray, code_points, lengths_to_offsets
from daybook.llm.pretokens import RegexPreTokenizer
from daybook.llm.token_counts import MergeTable, WordBpe, count_tokens
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    library_ids,
    read_texts,
    word_bpe,
)


def encode_texts(texts: list[str]) -> list[list[int]]:
    ids = word_bpe().encode(pa.array(texts, pa.string()))
    return [ids.values[start:stop].tolist() for start, stop in pairwise(ids.offsets)]


def test_token_counts_match_reference_tokenizer(spark, corpus_dir):
    counts = {
        doc_id: (len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in read_texts(corpus_dir).items()
    }
    expected = [
        (doc_id, num_bytes, num_tokens, num_tokens > 2048)
        for doc_id, (num_bytes, num_tokens) in counts.items()
    ]
    assert sorted(
        collect_rows(queries.document_token_counts(spark, corpus_dir))
    ) == sorted(expected)


def test_text_exactly_at_token_limit_is_not_flagged(spark):
    counts_df = count_tokens(make_documents_df(spark, ["a b", "a b c"]), word_bpe(), 2)
    assert collect_rows(counts_df.select("n_tokens", "over_limit")) == [
        (2, False),
        (3, True),
    ]


def test_token_ids_match_reference_for_edge_case_texts():
    assert encode_texts(EDGE_CASE_TEXTS[1:]) == list(
        map(library_ids, EDGE_CASE_TEXTS[1:])
    )


def test_unicode_normalisation_and_splitting_match_reference():
    codepoints = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 61),
    ]
    text = " ".join(f"a{chr(codepoint)}!" for codepoint in codepoints)
    assert encode_texts([text]) == [library_ids(text)]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text() | st.text("aeln's \n1<|>\u0301Σ"), min_size=1, max_size=5))
def test_token_ids_match_reference_for_arbitrary_texts(texts):
    assert encode_texts(texts) == list(map(library_ids, texts))


@pytest.mark.parametrize(
    "alphabet",
    [ascii_lowercase, "acgt", "!?-=*.", "日本語の", ["the", "ing", "a", "tion"]],
)
def test_token_ids_match_reference_for_very_long_pretoken(alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=200_000))
    assert encode_texts([text]) == [library_ids(text)]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text() | st.text("aés' \u20031!𝒜"), max_size=6))
def test_batched_pretokenization_matches_per_text_pretokenization(texts):
    pretokenizer = RegexPreTokenizer(r"'(s|t)|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    codepoints = RaggedArray(
        code_points("".join(texts)),
        lengths_to_offsets(np.array([len(text) for text in texts], np.int64)),
    )
    (batched_pretokens, batched_by_text), (pretokens, by_text) = (
        pretokenizer.in_one_sweep(codepoints),
        pretokenizer(texts),
    )
    assert [
        pretoken.decode() for pretoken in batched_pretokens.to_pylist()
    ] == pretokens
    assert batched_by_text.tolist() == by_text.tolist()


def test_each_sequence_merges_its_lowest_ranked_pair_left_to_right():
    merges = MergeTable(np.array([(1, 1, 3), (0, 1, 4), (3, 3, 5)]))
    merged = merges.apply(
        RaggedArray(
            np.array([0, 1, 1, 0, 1, 1, 1, 1, 1, 1, 2]), np.array([0, 3, 5, 10, 11])
        )
    )
    assert (merged.values.tolist(), merged.lengths.tolist()) == (
        [0, 3, 4, 5, 1, 2],
        [2, 1, 2, 1],
    )


def test_rejects_vocabularies_that_would_merge_incorrectly():
    with pytest.raises(ValueError, match="rank after"):
        MergeTable(np.array([(2, 0, 3), (0, 1, 2)]))
    with pytest.raises(ValueError, match="word ends"):
        WordBpe("byte_bpe_50k.json")


def test_word_cache_computes_each_word_once_until_full(monkeypatch):
    monkeypatch.setattr(WordCache, "CAPACITY", 3)
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words)
        or [word.upper().encode() for word in words]
    )
    results = [
        b"".join(cache(pa.array(list(batch))).to_pylist())
        for batch in ("aba", "bc", "ad", "a")
    ]
    assert results == [b"ABA", b"BC", b"AD", b"A"] and cache_misses == list("abcda")
