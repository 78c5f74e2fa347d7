from __future__ import annotations

import base64
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from daybook.llm import queries
from daybook.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode, encode, token_to_piece
from daybook.llm.pretokens import resolve_vocabulary_path
from daybook.llm.recipe import BYTE_VOCABULARY
from tests.comparing import collect_rows
from tests.llm.corpus import make_documents_df, read_texts


def make_reference_encoding(
    vocabulary, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    lines = map(
        bytes.split, resolve_vocabulary_path(vocabulary).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assert_matches_reference(
    bpe: ByteBpe, reference: tiktoken.Encoding, texts: list[str]
) -> None:
    _, ids, decoded = bpe.round_trip(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        pack_token_ids(reference.encode_ordinary(text)) for text in texts
    ]
    assert decoded.to_pylist() == [text.encode() for text in texts]


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return ByteBpe(BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    return make_reference_encoding(BYTE_VOCABULARY)


def test_digests_match_tiktoken_ids_and_source_texts(spark, corpus_dir, library):
    expected = []
    for doc_id, text in read_texts(corpus_dir).items():
        ids = library.encode_ordinary(text or "")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(pack_token_ids(ids)).hexdigest(),
                sha256((text or "").encode()).hexdigest(),
            )
        )
    assert sorted(collect_rows(queries.byte_bpe_digests(spark, corpus_dir))) == sorted(
        expected
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text() | st.text("as' \n\t1!\u00a0\u3000\x85\x1c"), min_size=1, max_size=5
    )
)
def test_arbitrary_texts_round_trip_and_match_tiktoken(bpe, library, texts):
    assert_matches_reference(bpe, library, texts)


def test_unicode_splitting_matches_tiktoken(bpe, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 61),
    ]
    assert_matches_reference(
        bpe,
        library,
        [
            " ".join(
                f"a{chr(code_point)}'s  {chr(code_point)}" for code_point in code_points
            )
        ],
    )


def test_custom_split_pattern_matches_tiktoken(library):
    pattern = (
        r"[^\r\n\p{L}\p{N}]?\p{L}+|\p{N}{1,3}| ?[^\s\p{L}\p{N}]+[\r\n]*|\s*[\r\n]+|\s+"
    )
    assert_matches_reference(
        ByteBpe(BYTE_VOCABULARY, pattern),
        make_reference_encoding(BYTE_VOCABULARY, pattern),
        ["Über 12345.\n\nNext  one"],
    )


def test_in_vocabulary_pretoken_is_single_token_without_merge_path(tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"xyz"]
    path = tmp_path / "small.tiktoken"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    assert_matches_reference(
        ByteBpe(path), make_reference_encoding(path), ["xyz", "xyzz"]
    )


def test_model_scores_pieces_by_negative_rank(bpe, library):
    processor = SentencePieceProcessor(model_proto=bpe.model)
    rank = library.encode_single_token(b" the")
    assert processor.get_score(processor.piece_to_id(token_to_piece(b" the"))) == -rank


def test_decodes_stored_ids_without_source_text(spark, bpe):
    ids_df = (
        encode(make_documents_df(spark, ["Grüße 🙂", None]), bpe)
        .select("ids")
        .union(spark.sql("SELECT NULL"))
    )
    assert collect_rows(decode(ids_df, bpe).select("decoded")) == [
        ("Grüße 🙂".encode(),),
        (b"",),
        (b"",),
    ]
