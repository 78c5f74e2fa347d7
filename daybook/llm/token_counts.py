"""Count tokens using vectorized, rank-synchronous BPE merges.

Each task stores a batch's pre-tokens as a single ragged array of symbols. In each iteration, all
pre-tokens merge their own lowest-ranked pair simultaneously. The remaining symbols are the tokens.
"""

from __future__ import annotations

import json
import os
import re
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daybook.llm.arrays import (
    WordCache,
    RaggedArray,
    WordBatch,
    as_list,
    code_points,
    factorize,
    lengths_to_offsets,
)
from daybook.llm.pretokens import RegexPreTokenizer, resolve_vocabulary_path
from daybook.llm.tasks import Columns, sanitize_text, with_computed_columns

_NO_RANK = np.iinfo(np.int32).max

# First combining mark. Lower code points can be normalized independently of their context.
_FIRST_MARK = 0x300


class MergeTable:
    """Ranked BPE merge rules. Row ``r`` of ``table`` holds the left, right and merged token IDs for rank ``r``."""

    def __init__(self, table: np.ndarray) -> None:
        left, right, self._merged = table.T
        rank_by_token = np.full(table.max(initial=0) + 1, -1)
        rank_by_token[self._merged] = np.arange(len(table))
        if (
            np.maximum(rank_by_token[left], rank_by_token[right])
            >= np.arange(len(table))
        ).any():
            raise ValueError(
                "a pair must rank after the merges that make its two parts"
            )
        self._pairs = pd.Index(self._key(left, right))
        # _seams holds each merge's boundary pair: the left token's last base symbol and the right token's first.
        first_symbol, last_symbol = np.tile(np.arange(len(rank_by_token)), (2, 1))
        for left_id, right_id, merged_id in table.tolist():
            first_symbol[merged_id], last_symbol[merged_id] = (
                first_symbol[left_id],
                last_symbol[right_id],
            )
        self._seams = pd.Index(
            self._key(last_symbol[left], first_symbol[right])
        ).unique()

    def apply(self, sequences: RaggedArray) -> RaggedArray:
        """Apply merges to non-empty sequences of base symbols until no mergeable pair remains.

        A token can span two adjacent symbols only if they are the boundary pair of some merge.
        Splitting everywhere else therefore preserves the result, and a very long sequence needs
        only as many iterations as its longest segment.
        """
        can_merge = (
            self._seams.get_indexer(
                self._key(sequences.values[:-1], sequences.values[1:])
            )
            >= 0
        )
        split_offsets = np.union1d(sequences.offsets, np.flatnonzero(~can_merge) + 1)
        return self._in_steps(RaggedArray(sequences.values, split_offsets)).joined(
            np.searchsorted(split_offsets, sequences.offsets)
        )

    def _in_steps(self, sequences: RaggedArray) -> RaggedArray:
        symbols = sequences.values.copy()
        lengths = sequences.lengths
        row_ids = np.arange(len(sequences))
        # ranks[i] is the merge rank of symbols i and i + 1.
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        finished = [(symbols[:0], lengths[:0], row_ids[:0])]
        while len(row_ids):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_RANK
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            done = min_ranks == _NO_RANK
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != _NO_RANK
            finished.append((symbols[~keep_mask], lengths[done], row_ids[done]))

            merge_positions = _select_non_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            ranks[merge_positions] = -1
            keep_mask[merge_positions + 1] = False
            lengths = lengths - np.diff(np.searchsorted(merge_positions, offsets))
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[~done]
            row_ids = row_ids[~done]

            new_symbol_idx = np.flatnonzero(ranks < 0)
            stale_idx = np.concatenate([new_symbol_idx - 1, new_symbol_idx])
            ranks[stale_idx] = self._ranks(
                symbols[stale_idx], symbols.take(stale_idx + 1, mode="wrap")
            )
        symbols, lengths, row_ids = map(np.concatenate, zip(*finished))
        return RaggedArray(symbols, lengths_to_offsets(lengths)).take(
            np.argsort(row_ids)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(self._key(left, right)).astype(np.int32)
        return np.where(ranks < 0, _NO_RANK, ranks)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * 0x9E3779B1 + right


def _select_non_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in ``aaaa``), starting with the first."""
    overlaps = np.diff(positions, prepend=-2) == 1
    if not overlaps.any():
        return positions
    return positions[
        (positions - np.maximum.accumulate(np.where(overlaps, 0, positions))) % 2 == 0
    ]


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level BPE alphabet: visible characters map to themselves, other bytes to U+0100 and up."""
    unused_points = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(unused_points))
        for byte in range(256)
    ]


def _to_code_points(texts: list[str]) -> RaggedArray:
    return RaggedArray(
        code_points("".join(texts)),
        lengths_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts))),
    )


class WordBpe:
    """Byte-level BPE tokenizer that uses an end-of-word suffix and discards whitespace.

    Loads a ``tokenizers`` ``.json`` file and produces the same IDs as that library does without
    adding special tokens. As in the library, a special token's string in the input encodes to that token.
    """

    def __init__(self, vocabulary: str | os.PathLike) -> None:
        config_json = resolve_vocabulary_path(vocabulary).read_text(encoding="utf-8")
        config = json.loads(config_json)
        model = config["model"]
        steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        if not model.get("end_of_word_suffix") or [step["type"] for step in steps] != [
            "Split",
            "ByteLevel",
        ]:
            raise ValueError(f"{vocabulary} is no byte-level BPE with word ends")
        ids = model["vocab"]
        self._merges = MergeTable(
            np.array(
                [(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]], np.int32
            )
        )
        self._inner, self._final = (
            np.array(
                [ids[character + suffix] for character in _bytes_to_unicode()], np.int32
            )
            for suffix in ("", model["end_of_word_suffix"])
        )
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalizer = Tokenizer.from_str(config_json).normalizer
        self._normal_forms = _to_code_points(
            [self._normalizer.normalize_str(chr(point)) for point in range(_FIRST_MARK)]
        )
        self._split = RegexPreTokenizer(steps[0]["pattern"]["Regex"])
        self.id_type = (
            "<u2" if max(*ids.values(), *self._specials.values()) < 1 << 16 else "<u4"
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token IDs. Tokens never span whitespace, so each distinct word is encoded only once."""
        words = WordBatch(texts)
        return RaggedArray.of_bytes(
            self._memo(words.spelled.to_strings()), self.id_type
        ).joined(words.by_text)

    def count(self, texts: pa.Array) -> Columns:
        return RaggedArray.of_bytes(texts).lengths, self.encode(texts).lengths

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        if not self._special.search("".join(words)):
            return self._encode_ordinary(words)
        split_words = [self._special.split(word) for word in words]
        ordinary_parts = list({part for parts in split_words for part in parts[::2]})
        ids = dict(
            zip(ordinary_parts, self._encode_ordinary(ordinary_parts), strict=True)
        )
        ids |= {
            token: np.array(token_id, self.id_type).tobytes()
            for token, token_id in self._specials.items()
        }
        return [b"".join(map(ids.get, parts)) for parts in split_words]

    def _normalized(self, words: list[str]) -> RaggedArray:
        """Return each word's normalized code points, using a lookup table unless context may affect the result."""
        points = _to_code_points(words)
        from_lookup = self._normal_forms.take(
            np.minimum(points.values, _FIRST_MARK - 1)
        ).joined(points.offsets)
        needs_context = points.count(points.values >= _FIRST_MARK) > 0
        from_normalizer = _to_code_points(
            [
                self._normalizer.normalize_str(words[i])
                for i in np.flatnonzero(needs_context)
            ]
        )
        return RaggedArray.of_bytes(
            pc.replace_with_mask(
                from_lookup.to_binary(), needs_context, from_normalizer.to_binary()
            ),
            "<u4",
        )

    def _encode_ordinary(self, words: list[str]) -> list[bytes]:
        pretokens, word_offsets = self._split.in_one_sweep(self._normalized(words))
        inverse_idx, unique_pretokens = factorize(pretokens)
        pretoken_bytes = RaggedArray.of_bytes(unique_pretokens)
        symbols = self._inner[pretoken_bytes.values]
        last_byte_idx = pretoken_bytes.offsets[1:] - 1
        symbols[last_byte_idx] = self._final[pretoken_bytes.values[last_byte_idx]]
        ids = (
            self._merges.apply(RaggedArray(symbols, pretoken_bytes.offsets))
            .take(inverse_idx)
            .joined(word_offsets)
        )
        return as_list(
            RaggedArray(ids.values.astype(self.id_type), ids.offsets).to_binary()
        )


def count_tokens(
    rows: DataFrame, tokenizer: WordBpe, limit: int, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (``n_tokens > limit``) for each untruncated text.

    Both counts are 0 for null or empty text. All rows are counted, including duplicates, and existing
    columns with these three names are replaced. Texts can be any length; the iterations per pre-token
    are bounded by its number of distinct merges. No shuffle is required.
    """
    with_counts = with_computed_columns(
        rows, sanitize_text(text), tokenizer.count, "n_bytes long, n_tokens long"
    )
    return with_counts.drop("over_limit").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
