"""Small test corpora. All texts are synthetic, and any malformed text is intentional."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from functools import cache
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from daybook.llm.pretokens import resolve_vocabulary_path
from daybook.llm.recipe import WORD_VOCABULARY
from daybook.llm.token_counts import WordBpe

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

SYLLABLES = {
    "aa": "ka lo mi nu ta re si vo pe du".split(),
    "bb": "schw ürg tzx öch äpf berg ung zw".split(),
    "cc": "при вет мир до ска зал ник".split(),
}


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate sentences of synthetic words, with up to three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "a",
    "Two words",
    "It's THEY'RE we'll 'tis ''s !'s 1234 ½²٣ x_y",
    "  lead  and\n\n\ntrail \u00a0 \u3000\u2028x \x85 \x1c\x1f y  ",
    "e\u0301 \u0301alone ΟΔΟΣ İstanbul ǅ ẞ ﬁ Å \u1112\u1161\u11ab",
    "日本語のテキスト、한국어 🙂👩‍👩‍👧 \U0010ffff \u0558\U00011de0 ▁ <unk> \ufffd",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|",
    "nul\0inside \x7f",
    "same line\nsame line\n\n\nsame line\r\nsame line",
    "a" * 1001 + " " + "ab" * 500 + " " + "=" * 777,
    "1 2 3 ... !!!",
    "Released under the\nMIT-License; CC BY-NC cc by nc-SA, Apache License, Version 2.0 é cc by ncé",
    generate_text(1, 120),
    generate_text(1, 120),
    generate_text(2, 300_000),
]


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def make_documents_table(texts: Sequence[str | None], **columns: Sequence) -> pa.Table:
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["aa"] * len(texts),
        "source": [("web", "books", None)[index % 3] for index in range(len(texts))],
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return pa.table(
        {name: list(values) for name, values in (defaults | columns).items()},
        DOCUMENT_SCHEMA,
    )


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    return spark.createDataFrame(make_documents_table(texts, **columns))


def read_texts(data_dir: str) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@cache
def word_bpe() -> WordBpe:
    return WordBpe(WORD_VOCABULARY)


@cache
def _load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_vocabulary_path(WORD_VOCABULARY)))


@cache
def library_ids(text: str | None) -> list[int]:
    return _load_reference_tokenizer().encode(text or "", add_special_tokens=False).ids
