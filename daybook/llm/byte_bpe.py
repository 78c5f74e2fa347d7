"""Byte-level BPE from a rank file, backed by SentencePiece.

SentencePiece merges the adjacent pair whose combined piece scores highest, breaking ties leftmost
first. Mapping each byte to a character and scoring each piece by its negative rank makes this
equivalent to rank-based BPE, so the vocabulary is serialised as a SentencePiece model without training.
"""

from __future__ import annotations

import base64
import os
import struct
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from daybook.llm.arrays import (
    WHITE_SPACE,
    WordCache,
    RaggedArray,
    as_list,
    code_points,
    lengths_to_offsets,
)
from daybook.llm.pretokens import RegexPreTokenizer, resolve_vocabulary_path
from daybook.llm.tasks import Columns, sanitize_text, with_computed_columns

# Pre-tokenizer pattern for the 50,000-token rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to U+0100 + b, a range with no special meaning to SentencePiece.
_FIRST_CHARACTER = 0x100
_CHARACTERS = "".join(chr(_FIRST_CHARACTER + byte) for byte in range(256))

# The model requires an unknown token even though it is never emitted. It comes first, before rank 0.
_UNKNOWN, _FIRST_PIECE = "<unk>", 1

# Lookup tables for ASCII whitespace bytes and for the possible leading bytes of Unicode whitespace.
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*WHITE_SPACE, 0xC2, 0xE1, 0xE2, 0xE3])


def token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_CHARACTERS)


def build_sentencepiece_model(tokens: list[bytes]) -> bytes:
    """Build a serialised ``ModelProto`` from tokens in rank order. Field numbers follow its protobuf schema."""
    unknown_piece = _encode_field(1, _UNKNOWN.encode()) + _encode_field(3, 2)
    pieces = [
        _encode_field(1, token_to_piece(token).encode())
        + _encode_field(2, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    bpe_trainer_spec = _encode_field(3, 2)
    # Disable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normalizer_spec = (
        _encode_field(1, b"identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    return (
        b"".join(_encode_field(1, piece) for piece in [unknown_piece, *pieces])
        + _encode_field(2, bpe_trainer_spec)
        + _encode_field(3, normalizer_spec)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


class ByteBpe:
    """A BPE tokenizer built from a ``.tiktoken`` rank file and its split pattern, with no special tokens."""

    def __init__(
        self, vocabulary: str | os.PathLike, pattern: str = SPLIT_PATTERN
    ) -> None:
        lines = map(
            bytes.split,
            resolve_vocabulary_path(vocabulary).read_bytes().strip().splitlines(),
        )
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        tokens = [tokens_by_rank.get(rank) for rank in range(len(tokens_by_rank))]
        if None in tokens or not set(tokens) >= {bytes([byte]) for byte in range(256)}:
            raise ValueError(
                f"{vocabulary} must have ranks from 0 without gaps, and a token for every byte"
            )
        self.model = build_sentencepiece_model(tokens)
        self._split = RegexPreTokenizer(pattern)
        self._cuts_at_words = pattern == SPLIT_PATTERN

    def encode(self, texts: pa.Array) -> Columns:
        text_bytes = RaggedArray.of_bytes(texts)
        chunk_offsets = self._cuts(text_bytes)
        ids_by_chunk = RaggedArray.of_bytes(
            self._memo(RaggedArray(text_bytes.values, chunk_offsets).to_strings()),
            "<u4",
        )
        ids = ids_by_chunk.joined(np.searchsorted(chunk_offsets, text_bytes.offsets))
        return ids.lengths, ids.to_binary()

    def decode(self, packed_ids: pa.Array) -> Columns:
        ids = RaggedArray.of_bytes(packed_ids, "<u4")
        return [
            RaggedArray.of_bytes(self._tokens.take(ids.values))
            .joined(ids.offsets)
            .to_binary()
        ]

    def round_trip(self, texts: pa.Array) -> Columns:
        lengths, ids = self.encode(texts)
        return lengths, ids, *self.decode(ids)

    def _cuts(self, text_bytes: RaggedArray) -> np.ndarray:
        """Return offsets of guaranteed pre-token boundaries: each text's start and the space before each word."""
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        if self._cuts_at_words:
            candidates = np.flatnonzero(text_bytes.values[:-1] <= max(WHITE_SPACE))
            is_boundary[candidates] = (
                _IS_SPACE[text_bytes.values[candidates]]
                & ~_MAY_BEGIN_SPACE[text_bytes.values[candidates + 1]]
            )
        is_boundary[text_bytes.offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        pretokens, chunk_offsets = self._split(chunks)
        pieces = [token_to_piece(pretoken.encode()) for pretoken in pretokens]
        # An in-vocabulary pre-token is encoded as a single token, even if BPE merges would not produce it.
        piece_ids = self._piece_ids
        merged_ids = iter(
            self._processor.encode(
                [piece for piece in pieces if piece not in piece_ids], num_threads=1
            )
        )
        ids = [piece_ids.get(piece) or next(merged_ids) for piece in pieces]
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
        ranks = np.fromiter(chain.from_iterable(ids), "<u4", offsets[-1]) - _FIRST_PIECE
        return as_list(RaggedArray(ranks, offsets).joined(chunk_offsets).to_binary())

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_chunks)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _piece_ids(self) -> dict[str, tuple[int]]:
        return {
            self._processor.id_to_piece(piece_id): (piece_id,)
            for piece_id in range(_FIRST_PIECE, len(self._processor))
        }

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by rank, recovered by mapping the model's pieces back to bytes."""
        token_bytes = (code_points("".join(self._piece_ids)) - _FIRST_CHARACTER).astype(
            np.uint8
        )
        return RaggedArray(
            token_bytes,
            lengths_to_offsets(np.array([len(piece) for piece in self._piece_ids])),
        ).to_binary()


def encode(rows: DataFrame, bpe: ByteBpe, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``ids``, the full text's token ranks packed as little-endian uint32 values.

    Null or empty text produces no ids, and there is no length limit. Rows are not deduplicated
    before encoding, and existing columns with the output names are replaced. Requires no shuffle.
    """
    return with_computed_columns(
        rows, sanitize_text(text), bpe.encode, "n_tokens long, ids binary"
    )


def decode(rows: DataFrame, bpe: ByteBpe, ids: str = "ids") -> DataFrame:
    """Decode token ids packed by ``encode``, adding or replacing the ``decoded`` column.

    The output is binary because a token sequence may end mid-character. Null ids decode to empty
    bytes, and an out-of-vocabulary id fails the job.
    """
    return with_computed_columns(
        rows, F.coalesce(F.col(ids), F.lit(b"")), bpe.decode, "decoded binary"
    )


def round_trip(rows: DataFrame, bpe: ByteBpe, text: str = "text") -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, for verifying that a vocabulary is lossless on a corpus."""
    return with_computed_columns(
        rows,
        sanitize_text(text),
        bpe.round_trip,
        "n_tokens long, ids binary, decoded binary",
    )
