"""Tests for the corpus pipeline. All documents are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from daybook.storage.scratch import stage
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    library_ids,
    generate_text,
    make_documents_table,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = [generate_text(seed, 200) for seed in range(3)]
    low_quality = [None, "Too short.", generate_text(9, 80).replace(" ", " | ")]
    unknown_language = [
        " ".join(f"{number}." for number in range(80)),
        " ".join(f"λόγος{number}." for number in range(80)),
    ]
    texts = [
        clean[0],
        f"Home | News | Help\n{clean[1]}",
        clean[2],
        *low_quality,
        *unknown_language,
        clean[1],
        f"{clean[2]}\nBack to top",
    ]
    labels = [None if text in unknown_language else "aa" for text in texts]
    pq.write_table(
        make_documents_table(texts, lang=labels), tmp_path / "documents.parquet"
    )
    packed_counts = Counter()
    for piece in corpus_pipeline.run(spark, str(tmp_path)).collect():
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in enumerate(clean)
    }


@pytest.mark.parametrize(
    ("name", "apply"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_case_rows_colliding_columns_and_empty_input(
    spark, name, apply
):
    texts = [*EDGE_CASE_TEXTS[:-1], generate_text(5, 90), generate_text(5, 90), None]
    nullable_columns = dict.fromkeys(
        ["lang", "source"], [*["aa"] * (len(texts) - 1), None]
    )
    documents = make_documents_df(
        spark, texts, doc_id=[*range(len(texts) - 3), 99, 99, None], **nullable_columns
    )
    documents = documents.withColumns(
        dict.fromkeys(["row", "kept", "score", "clean_text", "ids"], F.lit("mine"))
    )
    result = stage(apply(spark, documents, ""))
    assert (
        stage(apply(spark, documents.limit(0), "")).count()
        == 0
        < result.filter("doc_id = 99").count()
    )
    if name != "packing":
        assert result.dtypes == documents.dtypes
        assert set(collect_rows(result)) <= set(collect_rows(documents))


def test_language_filter_without_labels_drops_only_texts_without_letters(spark):
    documents = make_documents_df(spark, ["words", "123", None], lang=[None] * 3)
    assert collect_rows(
        corpus_pipeline.keep_known_languages(spark, documents, "").select("text")
    ) == [("words",)]


def test_drops_gibberish_and_unknown_language_but_keeps_unseen_and_mixed_texts(spark):
    # Generate synthetic gibberish from random letters.
    rng = random.Random(1)
    gibberish = " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(80))
    labels = ["aa", "cc"] * 20
    training_texts = [
        generate_text(seed, 100, language) for seed, language in enumerate(labels)
    ]
    unseen_texts = [
        generate_text(50, 80),
        f"{generate_text(51, 40)} {generate_text(52, 60, 'cc')}",
        gibberish,
        generate_text(53, 80, "bb"),
    ]
    documents = make_documents_df(
        spark, training_texts + unseen_texts, lang=labels + [None] * len(unseen_texts)
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, documents, "")
    assert sorted(collect_rows(filtered_df.select("doc_id", "lang"))) == list(
        enumerate([*labels, "aa", "cc"])
    )


def test_language_stage_trains_on_every_labelled_text(spark):
    # Synthetic data: many duplicates of one text, plus a few texts whose letters appear nowhere else.
    rare_texts = [" ".join([letter * 6] * 20) for letter in "àáâãäåæçèéêëìíîïðñòó"]
    texts = (
        [generate_text(seed, 30) for seed in range(400)]
        + rare_texts
        + [generate_text(0, 5)] * 12_000
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, make_documents_df(spark, texts, lang=["aa"] * len(texts)), ""
    )
    assert filtered_df.filter(F.col("text").isin(rare_texts)).count() == len(rare_texts)
