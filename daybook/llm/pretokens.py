"""Resolve vocabulary file paths and pre-tokenize text with a tokenizer's regex."""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from daybook.llm.arrays import (
    SPACE,
    RaggedArray,
    code_points,
    is_continuation,
    lengths_to_offsets,
)

# Maps each supported Unicode class to an ASCII member that patterns don't treat specially.
_ASCII_PLACEHOLDERS = {r"\p{L}": "x", r"\p{N}": "0", r"\s": "\t"}


def resolve_vocabulary_path(name: str | os.PathLike) -> Path:
    """Resolve a bare file name against ``TOKENIZER_DIR``; return any other path unchanged."""
    return (
        Path(name)
        if os.path.dirname(name)
        else Path(os.environ.get("TOKENIZER_DIR", ""), name)
    )


class RegexPreTokenizer:
    r"""Pre-tokenizer for patterns made of ASCII characters and the classes ``\p{L}``, ``\p{N}`` and ``\s``.

    Python's regex engines use different Unicode versions than tokenizer libraries and would split
    rare characters differently. The pattern therefore runs on a copy of the text in which non-ASCII
    characters are replaced by ASCII placeholders for the class the tokenizers library assigns them.
    """

    def __init__(self, pattern: str) -> None:
        self._pattern = re.compile(_to_ascii_pattern(pattern).encode("ascii"))
        self._capturing = re.compile(b"(%s)" % self._pattern.pattern)
        self._shadows = _shadows()

    def __call__(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Return a flat list of all pre-tokens in order, and each text's offsets into that list."""
        joined = "".join(texts)
        ascii_text = self._shadows[code_points(joined)].tobytes()
        text_offsets = lengths_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts))
        )
        finditer = self._pattern.finditer
        spans = [
            match.span()
            for start, stop in pairwise(text_offsets.tolist())
            for match in finditer(ascii_text, start, stop)
        ]
        return [joined[start:stop] for start, stop in spans], np.searchsorted(
            [span[0] for span in spans], text_offsets
        )

    def in_one_sweep(self, texts: RaggedArray) -> tuple[pa.Array, np.ndarray]:
        """Split rows of code points in a single pass, returning UTF-8 pre-tokens and each text's offsets.

        The pattern must not match spaces.
        """
        codepoints = np.insert(texts.values, texts.offsets[1:], SPACE)
        parts = self._capturing.split(self._shadows[codepoints].tobytes())
        step = self._capturing.groups + 1
        gap_lengths, match_lengths = (
            np.fromiter(map(len, parts[start:-1:step]), np.int64) for start in (0, 1)
        )
        char_offsets = lengths_to_offsets(
            np.column_stack([gap_lengths, match_lengths]).ravel()
        )
        utf8 = np.frombuffer(
            codepoints.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        byte_offsets = np.append(np.flatnonzero(~is_continuation(utf8)), len(utf8))
        pretokens = (
            RaggedArray(utf8, byte_offsets[char_offsets])
            .to_binary()
            .take(2 * np.arange(len(match_lengths)) + 1)
        )
        return pretokens, np.searchsorted(
            char_offsets[1::2], texts.offsets + np.arange(len(texts) + 1)
        )


def _to_ascii_pattern(pattern: str) -> str:
    def replace_unicode_classes(match: re.Match) -> str:
        replacement = match[0].replace(r"\p{L}", "a-zA-Z").replace(r"\p{N}", "0-9")
        return f"[{replacement}]" if match["bare"] else replacement

    return re.sub(
        r"(?P<bare>\\p\{[LN]\})|\\.|\[(?:\\.|[^]\\])*\]",
        replace_unicode_classes,
        pattern,
    )


@cache
def _shadows() -> np.ndarray:
    """Build the lookup table from code point to ASCII placeholder."""
    lookup = np.full(0x110000, ord("~"), np.uint8)
    # All letters, numbers and whitespace are in the first four Unicode planes.
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    for char_class, placeholder in _ASCII_PLACEHOLDERS.items():
        for matched_chars, _ in Split(
            Regex(f"{char_class}+"), "removed", invert=True
        ).pre_tokenize_str(characters):
            lookup[code_points(matched_chars)] = ord(placeholder)
    lookup[:128] = np.arange(128)
    return lookup
