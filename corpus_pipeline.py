"""Build training windows from raw documents: quality filtering, language ID, near-deduplication and packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import recipe
from daybook.llm.language import train_with_fit_thresholds, recognise_languages
from daybook.llm.packing import pack
from daybook.llm.quality import judge_quality
from daybook.llm.simhash import drop_near_duplicates
from daybook.llm.tables import read_corpus
from daybook.llm.token_counts import WordBpe
from daybook.storage.scratch import stage


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules, remove failing lines and recompute ``n_chars`` if present.

    Null, empty and short texts are dropped. Duplicate rows get the same result.
    """
    passed = judge_quality(_pack_row_struct(docs)).filter("kept")
    row = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("clean_text").cast("long"))
    return passed.select(row.alias("row")).select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose main language was learned from the labelled ones, and fill null ``lang`` values.

    Texts with no letters or in an unknown script are dropped. Gibberish and unknown languages in a known script
    are dropped because their model fit is far below that of the labelled texts, though a closely related language
    can still pass. With no labelled documents to train on, every document containing a letter is kept.
    """
    model, baseline_fits = train_with_fit_thresholds(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    min_fits = {
        lang: recipe.MIN_LANGUAGE_FIT * fit for lang, fit in baseline_fits.items()
    }
    scored = recognise_languages(_pack_row_struct(docs), model, min_fits)
    valid = scored.filter(
        F.col("is_known") & (F.col("score") >= recipe.MIN_LANGUAGE_SCORE)
    )
    return valid.select(
        F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred")).alias("row")
    ).select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks, with their token ids and checksums, into windows that preserve the source mix."""
    chunks = pack(
        docs, WordBpe(recipe.WORD_VOCABULARY), recipe.WINDOW, recipe.EOS_TOKEN_ID
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", clean),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", deduplicate),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Nest all input columns in a ``row`` struct so that columns added by an operator can't overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))
