"""Queries that run each corpus operator on a full table in a Parquet directory, reducing large outputs to digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import (
    byte_bpe,
    language,
    licenses,
    packing,
    quality,
    simhash,
    token_counts,
    url_filter,
)
from daybook.llm.license_rules import SIGNATURES
from daybook.llm.neighbours import VectorIndex
from daybook.llm.recipe import (
    BYTE_VOCABULARY,
    EOS_TOKEN_ID,
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    TOKEN_LIMIT,
    URL_RULES,
    WATCHED_LICENSES,
    WINDOW,
    WORD_VOCABULARY,
)
from daybook.llm.tables import read_corpus


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into windows that match the corpus's source mixture and return each piece's position."""
    documents = read_corpus(spark, data_dir, "documents")
    pieces = packing.pack(
        documents, token_counts.WordBpe(WORD_VOCABULARY), WINDOW, EOS_TOKEN_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and the SHA-256 digests of its token ids and decoded text."""
    round_tripped = byte_bpe.round_trip(
        read_corpus(spark, data_dir, "documents"), byte_bpe.ByteBpe(BYTE_VOCABULARY)
    )
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return round_tripped.select("doc_id", "n_tokens", *digests)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.range(1).select(F.inline(rules)).toDF("action", "host", "path")
    return url_filter.apply_url_rules(read_corpus(spark, data_dir, "pages"), rules)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each vector whose id is divisible by 100, excluding self-matches."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return VectorIndex(vectors).search(vectors.filter("vec_id % 100 = 0"), 10)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    documents = read_corpus(spark, data_dir, "documents")
    with_counts = token_counts.count_tokens(
        documents, token_counts.WordBpe(WORD_VOCABULARY), TOKEN_LIMIT
    )
    return with_counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and span count, holding out a third of the corpus from training."""
    is_held_out = F.expr("crc32(CAST(doc_id AS string)) % 3 <=> 1")
    documents = read_corpus(spark, data_dir, "documents")
    predictions = language.identify_languages(
        documents, language.train_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its transitive near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(
        read_corpus(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of its watchlist matches."""
    watchlist_signatures = [
        licenses.Signature.watching(phrase, label)
        for phrase, label in WATCHED_LICENSES.items()
    ]
    scanner = licenses.LicenseScanner([*watchlist_signatures, *SIGNATURES])
    watchlist_matches = F.filter(
        "detections",
        lambda detection: detection["kind"] == licenses.WATCHLIST_KIND.name,
    )
    return licenses.scan_licenses(
        read_corpus(spark, data_dir, "documents"), scanner
    ).select(
        "doc_id",
        "n_words",
        F.size(watchlist_matches).cast("long").alias("n_base"),
        F.array_min(watchlist_matches["first_word"]).alias("first_word"),
        F.array_max(watchlist_matches["first_word"]).alias("last_word"),
        F.array_join(licenses.distinct_labels(watchlist_matches), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result and line removal counts."""
    quality_df = quality.judge_quality(read_corpus(spark, data_dir, "documents"))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    removal_columns = (
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "removed_chars",
    )
    return quality_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", *removal_columns
    )
