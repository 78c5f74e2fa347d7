"""Language identification for mixed-language text.

A word's script determines its candidate languages, and its character n-grams score each
candidate. The Viterbi algorithm then finds the best label sequence for the words of a text, with a
penalty for each language switch. Consecutive words with the same label form a span.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import (
    RaggedArray,
    WordBatch,
    code_points,
    factorize,
    is_continuation,
    lengths_to_offsets,
    concat_ranges,
    encode_with_terminator,
)
from daybook.llm.tasks import (
    Columns,
    ship_library,
    slice_by_bytes,
    sanitize_text,
    with_computed_columns,
)
from daybook.storage.scratch import stage

UNDETERMINED = "und"

# Limits the broadcast size of the model, which takes about 1 MB per language.
MAX_LANGUAGES = 256

# Unicode ranges per script. Letters outside these ranges share one catch-all script.
SCRIPTS = {
    "Latin": [
        (0x41, 0x2AF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x8A0, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_SCRIPT_COUNT = len(SCRIPTS) + 1

# A language uses a script if at least this fraction of its words are written in it.
_MIN_SCRIPT_SHARE = 0.05
_EXCLUDED_SCORE = -1e6

# Caps the per-letter penalty against a language, so a name or loanword can't outweigh its sentence.
_EVIDENCE_PER_LETTER = 3

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
_UNSEEN_SHARE = 0.01

# Fit scores range from 0 to 18, so rounding bounds the number of distinct values per language.
_FIT_DECIMALS = 4

# Limit on a batch's text size in bytes multiplied by the number of languages.
_MAX_SCORES_PER_BATCH = 16 << 20

# Approximate number of Viterbi runs per batch (besides one per text), and their minimum spacing in words.
_RUNS, _SHORTEST_RUN = 512, 32

_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, stop: long, lang: string>>"


@cache
def _build_letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lowercase (0 for non-letters) and script lookup tables for code points up to the last letter."""
    lowercase = np.array(
        [ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, range(0x34000))],
        np.uint32,
    )
    scripts = np.full(len(lowercase), len(SCRIPTS), np.uint8)
    for script, blocks in enumerate(SCRIPTS.values()):
        for first, last in blocks:
            scripts[first : last + 1] = script
    return lowercase, scripts


class _WordLetters:
    """Lowercase code points of words that each end with one space. Non-letters are encoded as 0."""

    def __init__(self, words: RaggedArray) -> None:
        lowercase, scripts = _build_letter_tables()
        points = code_points(words.values.tobytes().decode())
        self.letters = RaggedArray(
            lowercase.take(points, mode="clip"),
            np.append(0, np.flatnonzero(points == ord(" ")) + 1),
        )
        self.is_letter = self.letters.values > 0
        self.sizes, self.scripts, max_counts = np.zeros((3, len(words)), np.int64)
        letter_scripts = scripts[self.letters.values]
        for script in np.flatnonzero(np.bincount(letter_scripts[self.is_letter])):
            counts = RaggedArray(
                self.is_letter & (letter_scripts == script), self.letters.offsets
            ).sums()
            self.scripts[counts > max_counts] = script
            self.sizes = self.sizes + counts
            max_counts = np.maximum(max_counts, counts)

    def grams(self) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the hash bucket of the n-gram ending at each character (0 if none).

        An n-gram may start or end with a non-letter boundary, but never crosses one.
        """
        hashes = self.letters.values * np.uint32(0x9E3779B1)
        is_ngram = self.is_letter
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            yield np.maximum(hashes >> (32 - _BUCKET_BITS), 1) * is_ngram
            hashes = (
                (hashes ^ hashes >> 15) + np.roll(self.letters.values, length) + length
            ) * np.uint32(0x85EBCA6B)
            is_inner_letter = np.roll(self.is_letter, max(length - 1, 1))
            is_ngram = (
                is_ngram | is_inner_letter
                if length == 1
                else is_ngram & is_inner_letter
            )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model over hashed character n-grams. The last axis of each array is the language."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    uses_script: np.ndarray

    def label(self, switch_penalty: float, texts: pa.Array) -> Columns:
        words = WordBatch(texts)
        word_ids, vocab = factorize(words.spelled.to_binary())
        vocab_letters = _WordLetters(RaggedArray.of_bytes(vocab))
        word_indices = np.flatnonzero(vocab_letters.sizes[word_ids] > 0)
        if not (len(word_indices) and self.languages):
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                pa.array([[]] * len(texts)),
            )
        word_ids = word_ids[word_indices]
        text_offsets = np.searchsorted(word_indices, words.by_text)
        text_starts = text_offsets[:-1][np.diff(text_offsets) > 0]
        scores = self._word_scores(vocab_letters).take(word_ids, axis=0)
        scores[text_starts] += self.log_priors
        path = viterbi_decode(scores, text_offsets, switch_penalty)

        span_starts = np.union1d(text_starts, np.flatnonzero(np.diff(path)) + 1)
        spans = RaggedArray(
            path[span_starts], np.searchsorted(span_starts, text_offsets)
        )
        span_scores = np.add.reduceat(scores, span_starts).astype(float)
        odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = odds[np.arange(len(span_starts)), spans.values] / odds.sum(axis=1)
        known_sizes = (
            vocab_letters.sizes * self.uses_script.any(axis=1)[vocab_letters.scripts]
        )
        letter_counts, weighted_counts = np.zeros((2, len(texts), len(self.languages)))
        np.add.at(
            letter_counts,
            (spans.owners, spans.values),
            np.add.reduceat(vocab_letters.sizes[word_ids], span_starts),
        )
        np.add.at(
            weighted_counts,
            (spans.owners, spans.values),
            np.add.reduceat(known_sizes[word_ids], span_starts) * confidence,
        )

        lang_names = pa.array([*self.languages, UNDETERMINED])
        primary_lang = letter_counts.argmax(axis=1)
        score = weighted_counts[np.arange(len(texts)), primary_lang] / np.maximum(
            letter_counts.sum(axis=1), 1
        )
        first = word_indices[span_starts]
        last = word_indices[np.append(span_starts[1:], len(word_indices)) - 1]
        fields = [
            *_get_span_offsets(words, spans.owners, first, last),
            lang_names.take(spans.values),
        ]
        span_lists = pa.ListArray.from_arrays(
            spans.offsets, pa.StructArray.from_arrays(fields, ["start", "stop", "lang"])
        )
        return (
            lang_names.take(
                np.where(spans.lengths > 0, primary_lang, len(self.languages))
            ),
            score,
            span_lists,
        )

    def fit(self, texts: pa.Array) -> Columns:
        """Return the mean log likelihood of each text's longest n-grams, relative to unseen n-grams.

        Each word is scored in its most likely language, so a mixed-language text fits as well as its
        parts. Words in a script that no language uses are ignored.
        """
        words = WordBatch(texts)
        word_ids, vocab = factorize(words.spelled.to_binary())
        if not (len(word_ids) and self.languages):
            return [np.zeros(len(texts))]
        vocab_letters = _WordLetters(RaggedArray.of_bytes(vocab))
        *_, buckets = vocab_letters.grams()
        starts = vocab_letters.letters.offsets[:-1]
        is_known_script = self.uses_script.any(axis=1)[vocab_letters.scripts]
        best_scores = np.add.reduceat(
            self.log_likelihoods.take(buckets, axis=0), starts
        ).max(axis=1)
        text_indices = RaggedArray(word_ids, words.by_text).owners
        log_likelihood, ngram_counts = (
            np.bincount(
                text_indices, (word_values * is_known_script)[word_ids], len(texts)
            )
            for word_values in (best_scores, np.add.reduceat(buckets > 0, starts))
        )
        return [log_likelihood / np.maximum(ngram_counts, 1)]

    def _word_scores(self, word_letters: _WordLetters) -> np.ndarray:
        """Return each word's log likelihood per language, relative to its most likely language."""
        letter_scores = sum(
            self.log_likelihoods.take(buckets, axis=0)
            for buckets in word_letters.grams()
        )
        # Each letter appears in n-grams of every length, so scale the sum to avoid overcounting it.
        scores = (
            np.add.reduceat(letter_scores, word_letters.letters.offsets[:-1])
            / _MAX_NGRAM_LENGTH
        )
        candidates = self.uses_script | ~self.uses_script.any(axis=1, keepdims=True)
        candidates = candidates[word_letters.scripts]
        scores -= scores.max(axis=1, keepdims=True, where=candidates, initial=-np.inf)
        scores = np.maximum(scores, -_EVIDENCE_PER_LETTER * word_letters.sizes[:, None])
        return np.where(candidates, scores, _EXCLUDED_SCORE).astype(np.float32)


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi label for each row of ``scores``, decoding all sequences delimited by ``offsets`` at once.

    Ties keep the current label if possible, and otherwise take the first label.
    """
    scores, is_boundary = np.ascontiguousarray(scores.T), np.zeros(
        len(scores) + 1, bool
    )
    is_boundary[offsets] = True

    def forward_step(prev_scores: np.ndarray, positions: np.ndarray) -> np.ndarray:
        path_scores = scores.take(positions, axis=1) + np.maximum(prev_scores, -penalty)
        return path_scores - path_scores.max(axis=0)

    reversed_scores = _solve_recurrence(
        scores - scores.max(axis=0), forward_step, is_boundary
    )[:, ::-1]
    best_labels = reversed_scores.argmax(axis=0, keepdims=True)

    def backtrack_step(next_labels: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return np.where(
            reversed_scores[next_labels, positions] >= -penalty,
            next_labels,
            best_labels[:, positions],
        )

    return _solve_recurrence(best_labels, backtrack_step, is_boundary[::-1])[0, ::-1]


def _solve_recurrence(
    initial_states: np.ndarray,
    step: Callable[[np.ndarray, np.ndarray], np.ndarray],
    is_boundary: np.ndarray,
) -> np.ndarray:
    """Compute each state column by applying ``step`` to the previous one. Sequences start from ``initial_states``.

    Many runs advance in parallel, some starting speculatively from the middle of a sequence. A run
    that reaches the next run's segment overwrites it until they converge, which is fast because the
    penalty limits the effect of earlier states. The result equals a sequential pass (Maleki et al., 2014).
    """
    states = initial_states.copy()
    is_visited = is_boundary[:-1].copy()
    is_visited[:: max(len(is_visited) // _RUNS, _SHORTEST_RUN)] = True
    positions = np.flatnonzero(is_visited)
    while len(positions := positions[~is_boundary[positions + 1]] + 1):
        new_states = step(states.take(positions - 1, axis=1), positions)
        is_active = ~is_visited[positions] | (
            new_states != states.take(positions, axis=1)
        ).any(axis=0)
        states[:, positions], is_visited[positions] = new_states, True
        positions = positions[is_active]
    return states


def _get_span_offsets(
    words: WordBatch, texts: np.ndarray, first: np.ndarray, last: np.ndarray
) -> list[np.ndarray]:
    """Convert each span's first and last word indices to start and stop code point offsets in its text."""
    continuations = np.flatnonzero(is_continuation(words.source.values))
    byte_offsets = (
        words.source.offsets[texts],
        words.ends[first] - words.spelled.lengths[first] + 1,
        words.ends[last],
    )
    text_starts, starts, stops = (
        offsets - np.searchsorted(continuations, offsets) for offsets in byte_offsets
    )
    return [starts - text_starts, stops - text_starts]


def train_language_model(
    examples: DataFrame,
    texts_per_language: int = 3000,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Train a model on about ``texts_per_language`` full texts per language, or all if there are fewer.

    Texts are sampled by hash and deduplicated. Priors are computed before sampling. Rows with a
    null label are ignored, texts without letters add no features, and a label with only such texts
    is left out of the model. With no examples, the model predicts ``und`` for every text.
    """
    examples = _select_labelled(examples, text, label)
    lang_sizes = _get_language_sizes(examples)
    sample_rate = _lookup_by_language(
        {
            lang: min(texts_per_language / size, 1.0)
            for lang, size in lang_sizes.items()
        },
        "lang",
    )
    sampled_df = examples.filter(
        F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < sample_rate * (1 << 40)
    )
    return _train_from_word_counts(_count_words(sampled_df), lang_sizes)


def train_with_fit_thresholds(
    examples: DataFrame, text: str = "text", label: str = "lang"
) -> tuple[LanguageModel, dict[str, float]]:
    """Train a model like ``train_language_model`` but on every labelled text, and compute its fit thresholds.

    Fit scores are inflated on training data, so a second model is trained on 75% of the texts and
    passed to ``compute_fit_thresholds`` with the held-out rest. Words are counted once for both models.
    """
    examples = _select_labelled(examples, text, label)
    lang_sizes = _get_language_sizes(examples)
    word_counts_df = stage(_count_words(examples))
    calibration_model = _train_from_word_counts(
        word_counts_df.withColumn("count", F.expr("count - held_out")).filter(
            "count > 0"
        ),
        lang_sizes,
    )
    return _train_from_word_counts(word_counts_df, lang_sizes), compute_fit_thresholds(
        examples.filter(_is_held_out()), calibration_model
    )


def _select_labelled(examples: DataFrame, text: str, label: str) -> DataFrame:
    examples = examples.select(
        F.col(label).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    return examples.filter("lang IS NOT NULL")


def _get_language_sizes(examples: DataFrame) -> dict[str, int]:
    lang_sizes = dict(examples.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(lang_sizes) > MAX_LANGUAGES:
        raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")
    return lang_sizes


def _is_held_out() -> Column:
    return F.pmod(F.hash("text"), F.lit(4)) == 0


def _count_words(examples: DataFrame) -> DataFrame:
    """Count words in each language's distinct texts, in total (``count``) and in the holdout set (``held_out``)."""
    return (
        examples.distinct()
        .withColumn("is_held_out", _is_held_out())
        .select(
            "lang",
            "is_held_out",
            F.explode(F.split("text", r"[ \t-\r]+")).alias("word"),
        )
        .groupBy("lang", "word")
        .agg(F.count("*").alias("count"), F.count_if("is_held_out").alias("held_out"))
    )


def _train_from_word_counts(
    word_counts_df: DataFrame, lang_sizes: dict[str, int]
) -> LanguageModel:
    """Train a model, collecting only per-bucket totals to the driver regardless of vocabulary size."""
    ship_library(word_counts_df.sparkSession)
    features_df = word_counts_df.select("lang", "word", "count").mapInArrow(
        _count_features, "lang string, slot long, weight double"
    )
    totals = (
        features_df.groupBy("lang", "slot")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    feature_counts = {
        lang: np.zeros(_SCRIPT_COUNT + (1 << _BUCKET_BITS))
        for lang in totals["lang"].unique().to_pylist()
    }
    for lang, counts in feature_counts.items():
        lang_totals = totals.filter(pc.equal(totals["lang"], lang))
        counts[lang_totals["slot"].to_numpy()] = lang_totals["weight"].to_numpy()
    return _build_model(
        {lang: feature_counts[lang] for lang in sorted(feature_counts)}, lang_sizes
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each language's non-zero feature counts (scripts, then n-gram buckets) for a partition of word counts."""
    feature_counts = defaultdict(partial(np.zeros, _SCRIPT_COUNT + (1 << _BUCKET_BITS)))
    for batch in (
        batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["word"])
    ):
        for lang in batch["lang"].unique().to_pylist():
            words = batch.filter(pc.equal(batch["lang"], lang))
            script_counts, ngram_counts = np.split(
                feature_counts[lang], [_SCRIPT_COUNT]
            )
            word_letters = _WordLetters(encode_with_terminator(words["word"], " "))
            # Take the square root so that heavily repeated words in junk text don't dominate.
            weights = np.ceil(np.sqrt(words["count"].to_numpy())) * (
                word_letters.sizes > 0
            )
            np.add.at(script_counts, word_letters.scripts, weights)
            for buckets in word_letters.grams():
                np.add.at(
                    ngram_counts,
                    buckets,
                    weights[word_letters.letters.owners] * (buckets > 0),
                )
    for lang, counts in feature_counts.items():
        slots = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(slots)),
                "slot": slots,
                "weight": counts[slots],
            }
        )


def _build_model(
    feature_counts: dict[str, np.ndarray], lang_sizes: dict[str, int]
) -> LanguageModel:
    log_likelihoods = np.zeros((1 << _BUCKET_BITS, len(feature_counts)), np.float32)
    uses_script = np.zeros((_SCRIPT_COUNT, len(feature_counts)), bool)
    for lang_idx, counts in enumerate(feature_counts.values()):
        script_counts, ngram_counts = np.split(counts, [_SCRIPT_COUNT])
        uses_script[:, lang_idx] = (
            script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum()
        )
        # Values are relative to an unseen n-gram, so unseen n-grams and bucket 0 favour no language.
        log_likelihoods[:, lang_idx] = np.log1p(
            ngram_counts / ngram_counts.sum() * len(ngram_counts) / _UNSEEN_SHARE
        )
    return LanguageModel(
        list(feature_counts),
        np.log([lang_sizes[lang] for lang in feature_counts]),
        log_likelihoods,
        uses_script,
    )


def identify_languages(
    rows: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 20.0,
    text: str = "text",
) -> DataFrame:
    """Add each full text's language ``spans``, its primary language ``lang_pred`` and a ``score`` from 0 to 1.

    A span has ``start`` and ``stop`` code point offsets and a ``lang``. A language switch must improve the
    log likelihood by more than ``switch_penalty``. The primary language has the most letters, with ties
    broken by name. The score is its fraction of the letters, weighted by span confidence; letters in
    a script that no language uses add nothing to the score.

    Null texts and texts without letters get ``und``, score 0 and no spans. Texts may be any length, and
    only the text column is read. Every row is labelled, including duplicates, and existing columns
    with the output names are replaced. Does not shuffle.
    """
    max_batch_bytes = _MAX_SCORES_PER_BATCH // max(len(model.languages), 4)
    return with_computed_columns(
        rows,
        sanitize_text(text),
        partial(model.label, switch_penalty),
        _PREDICTION_SCHEMA,
        max_batch_bytes,
    )


def compute_fit_thresholds(
    examples: DataFrame, model: LanguageModel, text: str = "text", label: str = "lang"
) -> dict[str, float]:
    """Return the 10th percentile fit score per language. ``model`` should not have been trained on ``examples``.

    Every distinct labelled text is scored. Languages with no texts to score are omitted.
    """
    max_batch_bytes = _MAX_SCORES_PER_BATCH // max(len(model.languages), 4)
    distinct_df = _select_labelled(examples, text, label).distinct()
    scored_df = with_computed_columns(
        distinct_df, F.col("text"), model.fit, "fit double", max_batch_bytes
    )
    return dict(
        scored_df.groupBy("lang")
        .agg(F.percentile(F.round("fit", _FIT_DECIMALS), 0.1))
        .collect()
    )


def recognise_languages(
    rows: DataFrame,
    model: LanguageModel,
    fit_thresholds: Mapping[str, float],
    switch_penalty: float = 20.0,
    text: str = "text",
) -> DataFrame:
    """Add the ``identify_languages`` columns, each full text's ``fit`` and an ``is_known`` flag.

    The score only compares the trained languages with each other, so gibberish can score high. A text is
    known if its score is positive and its fit meets the ``fit_thresholds`` entry for its primary language, if any.
    """
    predict = partial(_label_and_fit, model, switch_penalty)
    max_batch_bytes = _MAX_SCORES_PER_BATCH // max(len(model.languages), 4)
    scored_df = with_computed_columns(
        rows,
        sanitize_text(text),
        predict,
        f"{_PREDICTION_SCHEMA}, fit double",
        max_batch_bytes,
    )
    threshold = F.coalesce(_lookup_by_language(fit_thresholds, "lang_pred"), F.lit(0.0))
    return scored_df.withColumn(
        "is_known", (F.col("score") > 0) & (F.col("fit") >= threshold)
    )


def _label_and_fit(
    model: LanguageModel, switch_penalty: float, texts: pa.Array
) -> Columns:
    return *model.label(switch_penalty, texts), *model.fit(texts)


def _lookup_by_language(values: Mapping[str, float], lang_col: str) -> Column:
    map_values = F.lit([float(value) for value in values.values()]).cast(
        "array<double>"
    )
    return F.map_from_arrays(F.lit(list(values)).cast("array<string>"), map_values)[
        F.col(lang_col)
    ]
