"""Quality filtering that removes failing lines first, then rejects documents that lose too much content."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import (
    RaggedArray,
    WordBatch,
    factorize,
    is_continuation,
    lengths_to_offsets,
)
from daybook.llm.tasks import Columns, sanitize_text, with_computed_columns

_SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = bytes(byte in _SYMBOLS for byte in range(256))

# Sentence or clause punctuation: a mark before a space, quote or line end, or a mark from an unspaced script.
_PUNCTUATION = r"""[.!?…,;:](\s|["'”’»)\]])|[。！？，、；।॥؟،۔።։။។]"""
_UNPUNCTUATED_SCRIPTS = r"[\p{Thai}\p{Lao}\p{Tibetan}]"
_MENU_SEPARATOR = r"\||\s[>»›•·/]\s"

# Link and button labels, matched against the whole line.
_NAVIGATION = (
    "home",
    "menu",
    "search",
    "sign (in|up|out)",
    "log ?(in|out)",
    "register",
    "contact us",
    "about us",
    "skip to (main )?content",
    "back to top",
    "(next|previous)( page| post| article)?",
    r"page \d+( of \d+)?",
    "(read|learn|show|load) more",
    r"share (this|on \w+)",
    "add to (cart|basket)",
    "startseite",
    "weiterlesen",
    "accueil",
    "lire la suite",
    "inicio",
    "leer más",
)

# Phrases that mark a short line as site boilerplate rather than content.
_BOILERPLATE = (
    "all rights reserved",
    "(privacy|cookie) (policy|settings|notice)",
    "terms (of (use|service)|and conditions)",
    "(we use|site uses|use of|accept( all)?) cookies",
    "enable javascript",
    "javascript is (disabled|required)",
    "(subscribe to|sign up for) our newsletter",
    "follow us on",
    "click here to",
    "lorem ipsum",
    "your browser (does not|doesn't) support",
    r"(©|copyright( ©| \(c\))?) ?\d{4}",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "tous droits réservés",
    "politique de confidentialité",
    "todos los derechos reservados",
    "política de privacidad",
)

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_navigation_lines long, n_boilerplate_lines long, n_punctuation_lines long, removed_chars long, clean_text string
"""


class _LineMetrics:
    """Per-line quality metrics for a batch of texts. Each line includes its trailing line feed."""

    def __init__(self, words: WordBatch) -> None:
        source = words.source
        self.spelled = RaggedArray(
            source.values, np.append(0, np.flatnonzero(source.values == ord("\n")) + 1)
        )
        self.by_text = np.searchsorted(self.spelled.offsets, source.offsets)
        line_word_offsets = np.searchsorted(words.ends, self.spelled.offsets)
        self.words = np.diff(line_word_offsets)
        word_bytes = words.spelled.joined(line_word_offsets).lengths - self.words
        self.chars = word_bytes - self.spelled.count(is_continuation(source.values))
        self.symbols = self.spelled.count(
            np.frombuffer(source.values.tobytes().translate(_IS_SYMBOL), bool)
        )
        self._strings = self.spelled.to_strings()

        line_ids = RaggedArray(factorize(self._strings)[0], self.by_text)
        self.is_repeat = self.words > 0
        self.is_repeat[
            np.unique(
                line_ids.values * len(line_ids) + line_ids.owners, return_index=True
            )[1]
        ] = False

    def match(self, pattern: str, among: np.ndarray) -> np.ndarray:
        is_match = among.copy()
        is_match[among] = pc.match_substring_regex(
            self._strings.filter(among), pattern
        ).to_numpy(zero_copy_only=False)
        return is_match

    def count(self, pattern: str) -> np.ndarray:
        return pc.count_substring_regex(self._strings, pattern).to_numpy()

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return RaggedArray(values, self.by_text).sums()

    def texts_without(self, is_removed: np.ndarray) -> pa.Array:
        cleaned = RaggedArray.of_bytes(self._strings.filter(~is_removed)).joined(
            lengths_to_offsets(self.per_text(~is_removed))
        )
        has_lines = cleaned.lengths > 0
        stripped_bytes = np.delete(cleaned.values, cleaned.offsets[1:][has_lines] - 1)
        return RaggedArray(
            stripped_bytes, lengths_to_offsets(cleaned.lengths - has_lines)
        ).to_strings()


@dataclass(frozen=True)
class QualityRules:
    """Thresholds used by ``judge_quality``.

    Lines without words are always kept. Any other line is removed under the first rule it matches:

    - navigation: it is a menu, with at least one separator per ``menu_item_words`` words, or only a link label;
    - boilerplate: it duplicates an earlier line, or is a site notice of at most ``notice_words`` words;
    - punctuation: it has more than ``max_noise`` symbols or repeated marks per word, is a long
      all-caps line, or has no punctuation and doesn't wrap onto the next line.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_loss_percent: int = 40
    menu_item_words: int = 4
    notice_words: int = 30
    max_noise: float = 0.5
    sentence_words: int = 6

    def measure(self, texts: pa.Array) -> Columns:
        words = WordBatch(texts)
        lines = _LineMetrics(words)
        is_navigation = self._is_navigation(lines)
        is_boilerplate = self._is_boilerplate(lines) & ~is_navigation
        has_bad_punctuation = (
            self._is_badly_punctuated(lines) & ~is_navigation & ~is_boilerplate
        )
        is_removed = is_navigation | is_boilerplate | has_bad_punctuation
        return (
            *map(
                lines.per_text,
                (lines.words, lines.chars, lines.symbols, lines.is_repeat),
            ),
            _count_repeated_trigram_words(words),
            *map(
                lines.per_text,
                (
                    is_navigation,
                    is_boilerplate,
                    has_bad_punctuation,
                    lines.chars * is_removed,
                ),
            ),
            lines.texts_without(is_removed),
        )

    def _is_navigation(self, lines: _LineMetrics) -> np.ndarray:
        n_separators = lines.count(_MENU_SEPARATOR)
        is_menu = (n_separators >= 2) & (
            lines.words <= self.menu_item_words * n_separators
        )
        label_pattern = rf"(?i)^[^\pL\pN]*({'|'.join(_NAVIGATION)})[^\pL\pN]*$"
        return is_menu | lines.match(
            label_pattern, among=lines.words <= self.sentence_words
        )

    def _is_boilerplate(self, lines: _LineMetrics) -> np.ndarray:
        return lines.is_repeat | lines.match(
            f"(?i){'|'.join(_BOILERPLATE)}", among=lines.words <= self.notice_words
        )

    def _is_badly_punctuated(self, lines: _LineMetrics) -> np.ndarray:
        has_words = lines.words > 0
        is_long = lines.words >= self.sentence_words
        is_noisy = (
            lines.symbols + lines.count("[!?]{2,}") > self.max_noise * lines.words
        )
        is_all_caps = lines.match(
            r"^[^\p{Ll}\p{Lo}]*\p{Lu}[^\p{Ll}\p{Lo}]*$", among=is_long
        )
        is_unpunctuated = has_words & ~lines.match(
            f"{_PUNCTUATION}|{_UNPUNCTUATED_SCRIPTS}", among=has_words
        )
        may_be_continuation = np.roll(is_unpunctuated & is_long, 1)
        may_be_continuation[lines.by_text[:-1]] = False
        is_wrapped = np.roll(lines.match(r"^\s*\p{Ll}", among=may_be_continuation), -1)
        return is_noisy | is_all_caps | (is_unpunctuated & ~is_wrapped)


def _count_repeated_trigram_words(words: WordBatch) -> np.ndarray:
    """Count the words in each text that belong to a trigram occurring more than once in that text."""
    word_ids = RaggedArray(factorize(words.spelled.to_binary())[0], words.by_text)
    starts = np.flatnonzero(word_ids.owners[:-2] == word_ids.owners[2:])
    # Factorize trigrams in two steps so that their keys are collision-free and still fit in 64 bits.
    n_words = len(word_ids.values)
    bigram_ids, _ = factorize(
        (word_ids.owners[starts] * n_words + word_ids.values[starts]) * n_words
        + word_ids.values[starts + 1]
    )
    is_repeated_bigram = np.bincount(bigram_ids)[bigram_ids] > 1
    trigram_ids, _ = factorize(
        bigram_ids[is_repeated_bigram] * n_words
        + word_ids.values[starts[is_repeated_bigram] + 2]
    )
    repeat_starts = starts[is_repeated_bigram][
        np.bincount(trigram_ids)[trigram_ids] > 1
    ]
    is_covered = np.zeros(n_words, bool)
    is_covered[repeat_starts] = is_covered[repeat_starts + 1] = is_covered[
        repeat_starts + 2
    ] = True
    return word_ids.count(is_covered)


def judge_quality(
    rows: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add document-level quality metrics, ``clean_text`` with failing lines removed, and a ``kept`` flag.

    Words are split on ASCII whitespace and lines on line feeds. The metrics computed on the original
    text are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words in
    trigrams that occur at least twice). ``base_failed`` flags texts that are too short or too
    repetitive by these metrics. ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines``
    count the removed lines, and ``removed_chars`` counts their word characters. A text is kept unless it
    fails the base check or loses more than ``max_loss_percent`` of its word characters.

    Null or empty texts have zero counts and are rejected as too short. Values exactly at a threshold
    pass, and there is no maximum length. Every row is evaluated, including duplicates, and input
    columns that share a name with an output column are replaced. No shuffle is required.
    """
    with_metrics = with_computed_columns(
        rows, sanitize_text(text), rules.measure, _METRICS_SCHEMA
    ).drop("base_failed", "kept")
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    exceeds_max_loss = 100 * F.col("removed_chars") > rules.max_loss_percent * F.col(
        "word_chars"
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~exceeds_max_loss}
    )
