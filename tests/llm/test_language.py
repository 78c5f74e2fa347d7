from __future__ import annotations

import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daybook.llm import queries
from daybook.llm.arrays import lengths_to_offsets
from daybook.llm.language import (
    viterbi_decode,
    identify_languages,
    train_language_model,
    train_with_fit_thresholds,
)
from tests.comparing import collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    make_documents_table,
    read_texts,
)


@pytest.fixture(scope="module")
def model(spark):
    languages = [*SYLLABLES] * 20
    texts = [
        generate_text(seed, 100, language) for seed, language in enumerate(languages)
    ]
    return train_language_model(
        make_documents_df(
            spark, [*texts, "123", "words"], lang=[*languages, "digits", None]
        ),
        10,
    )


def predict_language(
    model, text: str, penalty: float = 20.0
) -> tuple[str, float, list[tuple[str, str]]]:
    languages, scores, spans = model.label(penalty, pa.array(["", text, "x"]))
    segments = [
        (span["lang"], text[span["start"] : span["stop"]]) for span in spans[1].as_py()
    ]
    return languages[1].as_py(), scores[1], segments


def test_held_out_accuracy(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }
    predictions = queries.document_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = [
        "secret" if zlib.crc32(str(doc_id).encode()) % 3 == 1 else "aa"
        for doc_id in range(12)
    ]
    texts = [
        generate_text(doc_id, 30, "aa" if label == "aa" else "bb")
        for doc_id, label in enumerate(labels)
    ]
    pq.write_table(
        make_documents_table(texts, lang=labels), tmp_path / "documents.parquet"
    )
    assert "secret" in labels
    assert {
        row.lang_pred
        for row in queries.document_languages(spark, str(tmp_path)).collect()
    } == {"aa"}


def test_only_texts_without_letters_are_undetermined(spark, corpus_dir):
    predictions = queries.document_languages(spark, corpus_dir).collect()
    expected = {
        doc_id: not any(map(str.isalpha, text or ""))
        for doc_id, text in read_texts(corpus_dir).items()
    }
    assert {row.doc_id: row.lang_pred == "und" for row in predictions} == expected
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)


def test_detects_spans_in_mixed_language_text(model):
    segments = [("bb", generate_text(101, 20, "bb")), ("aa", generate_text(102, 90))]
    segments += [
        ("cc", generate_text(103, 10, "cc")),
        ("bb", generate_text(104, 9, "bb")),
    ]
    language, score, spans = predict_language(
        model, " 42 — ".join(text for _, text in segments)
    )
    assert spans == segments and language == "aa" and 0.5 < score < 0.8
    assert model.languages == ["aa", "bb", "cc"]


def test_switch_penalty_suppresses_loanword_span_but_not_script_change(model):
    def predict_span_languages(word: str, penalty: float) -> list[str]:
        return [
            lang
            for lang, _ in predict_language(
                model, f"{generate_text(1, 9)} {word} {generate_text(2, 9)}", penalty
            )[2]
        ]

    assert predict_span_languages("berg", 20) == ["aa"]
    assert predict_span_languages("berg", 1) == ["aa", "bb", "aa"]
    assert predict_span_languages("я", 100) == ["aa", "cc", "aa"]


def test_unknown_script_scores_zero(model):
    language, score, _ = predict_language(model, "καλημέρα κόσμε")
    assert language in model.languages and score == 0


def test_language_is_undetermined_without_labeled_examples(spark):
    documents = make_documents_df(spark, ["words"], lang=[None])
    predictions = identify_languages(documents, train_language_model(documents))
    assert collect_rows(predictions.select("lang_pred", "score", "spans")) == [
        ("und", 0.0, [])
    ]


def test_model_and_fit_thresholds_use_all_texts(spark):
    texts = [generate_text(seed, 6) for seed in range(7000)]
    documents = make_documents_df(spark, texts, lang=["aa"] * len(texts))
    model, thresholds = train_with_fit_thresholds(documents)

    calibration_model = train_language_model(
        documents.filter("pmod(hash(text), 4) > 0"), len(texts)
    )
    (held_out_scores,) = calibration_model.fit(
        pa.array(
            {row.text for row in documents.filter("pmod(hash(text), 4) = 0").collect()}
        )
    )
    assert thresholds == {
        "aa": pytest.approx(np.quantile(held_out_scores, 0.1), abs=1e-4)
    }
    assert np.array_equal(
        model.log_likelihoods,
        train_language_model(documents, len(texts)).log_likelihoods,
    )


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_path_scores_match_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    offsets = lengths_to_offsets(rng.integers(0, 7, 12))
    scores = rng.integers(-4, 1, (offsets[-1], 3)).astype(np.float32)
    paths = viterbi_decode(scores, offsets, 2.0)

    def score_path(start: int, path) -> float:
        return sum(
            scores[start + i, label] for i, label in enumerate(path)
        ) - 2 * np.count_nonzero(np.diff(path))

    for start, stop in pairwise(offsets):
        assert score_path(start, paths[start:stop]) == max(
            score_path(start, p) for p in product(range(3), repeat=stop - start)
        )


def reference_viterbi(scores: np.ndarray, penalty: float) -> list[int]:
    trellis = [np.zeros(scores.shape[1])]
    for row in scores:
        trellis.append(row + np.maximum(trellis[-1], trellis[-1].max() - penalty))
    path = [trellis[-1].argmax()]
    for path_scores in trellis[:0:-1]:
        path.append(
            path[-1]
            if path_scores[path[-1]] >= path_scores.max() - penalty
            else path_scores.argmax()
        )
    return path[:0:-1]


@pytest.mark.parametrize("penalty", [0, 3, 40, 10_000])
@pytest.mark.parametrize("telling_words", [1, 0.01])
def test_viterbi_matches_sequential_reference_on_long_texts(penalty, telling_words):
    rng = np.random.default_rng(penalty)
    offsets = lengths_to_offsets(np.array([0, 31, 1, 3000, 0, 33, 500, 0]))
    scores = rng.integers(-4, 1, (offsets[-1], 3)) * (
        rng.random((offsets[-1], 1)) < telling_words
    )
    expected = [
        label
        for doc_scores in np.split(scores, offsets)
        for label in reference_viterbi(doc_scores, penalty)
    ]
    assert (
        viterbi_decode(scores.astype(np.float32), offsets, penalty).tolist() == expected
    )
