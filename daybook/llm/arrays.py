"""Flat array representations of text batches, for vectorised rather than word-by-word processing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"

# Translation tables for ``WordBatch``. Any byte mapped to a space is a word delimiter.
CASE_PRESERVING_TABLE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
LOWERCASE_TABLE = CASE_PRESERVING_TABLE.lower()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning the indices and the distinct values in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, array: pa.Array, dtype: str = "u1") -> RaggedArray:
        """View a string or binary array as rows of ``dtype`` values. The array must not contain nulls."""
        offset_dtype = (
            np.int64
            if array.type in (pa.large_string(), pa.large_binary())
            else np.int32
        )
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, offset_dtype)[
            array.offset : array.offset + len(array) + 1
        ].astype(np.int64)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        """Sum the integer or boolean values in each row."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each row. Faster than ``sums`` for sparse masks."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def take(self, indices: np.ndarray) -> RaggedArray:
        lengths = self.lengths[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def joined(self, group_offsets: np.ndarray) -> RaggedArray:
        """Concatenate the rows between consecutive ``group_offsets`` into one row per group."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_strings(self) -> pa.Array:
        return self.to_binary().view(pa.large_string())


def encode_with_terminator(texts: pa.Array, terminator: str) -> RaggedArray:
    """Return the bytes of each text with ``terminator`` appended."""
    return RaggedArray.of_bytes(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(terminator, texts.type)
        )
    )


def is_continuation(utf8: np.ndarray) -> np.ndarray:
    """Return a boolean mask of UTF-8 continuation bytes."""
    return (utf8 & 0xC0) == 0x80


class WordBatch:
    """A batch of texts split into words after applying the byte translation ``table``.

    ``spelled`` has one row per word, holding its bytes and a trailing space. ``by_text`` holds the
    word offsets of each text. ``ends`` holds each word's end offset in ``source``, the original
    bytes with a newline after each text.
    """

    def __init__(self, texts: pa.Array, table: bytes = CASE_PRESERVING_TABLE) -> None:
        self.source = encode_with_terminator(texts, "\n")
        translated = np.frombuffer(
            self.source.values.tobytes().translate(table), np.uint8
        )
        is_word_byte = translated != SPACE
        is_word_end = np.roll(is_word_byte, 1) & ~is_word_byte
        collapsed = translated[is_word_byte | is_word_end]
        self.ends = np.flatnonzero(is_word_end)
        self.by_text = np.searchsorted(self.ends, self.source.offsets)
        self.spelled = RaggedArray(
            collapsed, np.append(0, np.flatnonzero(collapsed == SPACE) + 1)
        )

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.by_text)


class WordCache:
    """Wraps a batch function that maps words to bytes, caching its results for recent short words."""

    CAPACITY = 500_000
    LONGEST = 32

    def __init__(self, compute: Callable[[list[str]], list[bytes]]) -> None:
        self._compute = compute
        self._known: dict[str, bytes] = {}

    def __call__(self, words: pa.Array) -> pa.Array:
        indices, distinct_words = factorize(words)
        distinct_words = as_list(distinct_words)
        results = list(map(self._known.get, distinct_words))
        if miss_indices := [
            index for index, result in enumerate(results) if result is None
        ]:
            if len(self._known) + len(miss_indices) > self.CAPACITY:
                self._known.clear()
            uncached_words = [distinct_words[index] for index in miss_indices]
            for index, word, result in zip(
                miss_indices, uncached_words, self._compute(uncached_words), strict=True
            ):
                results[index] = result
                if len(word) <= self.LONGEST:
                    self._known[word] = result
        return pa.array(results, pa.large_binary()).take(indices)
