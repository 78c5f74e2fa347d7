"""Test that operators that add columns handle empty input, duplicate rows and column name collisions consistently."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from daybook.llm import byte_bpe, language, licenses, quality, simhash, token_counts
from daybook.llm.license_rules import SIGNATURES
from daybook.llm.recipe import BYTE_VOCABULARY
from tests.llm.corpus import make_documents_df, generate_text, word_bpe

OPERATORS = {
    "round_trip": lambda spark: partial(
        byte_bpe.round_trip, bpe=byte_bpe.ByteBpe(BYTE_VOCABULARY)
    ),
    "count_tokens": lambda spark: partial(
        token_counts.count_tokens, tokenizer=word_bpe(), limit=5
    ),
    "identify_languages": lambda spark: partial(
        language.identify_languages,
        model=language.train_language_model(
            make_documents_df(spark, [generate_text(1, 50)])
        ),
    ),
    "with_fingerprint": lambda spark: partial(
        simhash.with_fingerprint, shingle_words=4
    ),
    "scan_licenses": lambda spark: partial(
        licenses.scan_licenses, scanner=licenses.LicenseScanner(SIGNATURES)
    ),
    "judge_quality": lambda spark: quality.judge_quality,
}


@pytest.fixture(scope="module", params=OPERATORS)
def operator(request, spark):
    return OPERATORS[request.param](spark)


def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []


def test_null_rows_are_treated_as_empty_text(spark, operator):
    nulls_df = make_documents_df(
        spark, [None, None], doc_id=[None] * 2, lang=[None] * 2, source=[None] * 2
    )
    empty_text_df = make_documents_df(spark, [""])
    assert (
        operator(nulls_df).drop(*nulls_df.columns).collect()
        == operator(empty_text_df).drop(*empty_text_df.columns).collect() * 2
    )


def test_preserves_duplicate_rows_and_overwrites_colliding_columns(spark, operator):
    documents = make_documents_df(
        spark, [generate_text(1, 60)] * 2, doc_id=[7, 7], source=["web"] * 2
    )
    baseline_df = operator(documents)
    added_columns = baseline_df.columns[len(documents.columns) :]
    colliding_df = documents.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in [*map(str.upper, added_columns), "_result", "a.b"]
        ),
    )
    first, second = operator(colliding_df).collect()
    assert first == second and first.asDict() == baseline_df.first().asDict() | {
        "_result": "mine",
        "a.b": "mine",
    }


def test_invalid_utf8_decodes_to_replacement_characters(spark, operator):
    # The first row intentionally contains invalid UTF-8.
    malformed_df = spark.sql(
        "SELECT CAST(X'6F6BFF20' AS string) AS text UNION ALL SELECT 'ok\ufffd '"
    )
    first, second = operator(malformed_df).drop("text").collect()
    assert first == second


def test_filtering_result_does_not_shuffle_or_evaluate_udf_twice(spark, operator):
    result = operator(make_documents_df(spark, ["a"]))
    plan = (
        result.filter(F.col(result.columns[-1]).cast("string") > "")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
