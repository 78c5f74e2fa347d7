"""Operator parameters used by the predefined queries and the corpus pipeline."""

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

WINDOW = 4096
EOS_TOKEN_ID = 2
TOKEN_LIMIT = 2048

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

# Text that mixes two or three languages still meets this threshold; text in an unknown script does not.
MIN_LANGUAGE_SCORE = 0.3

# Minimum fit as a fraction of the language's typical fit. Clean prose scores above 0.7, random letters about 0.1.
MIN_LANGUAGE_FIT = 0.6

# Each rule is (action, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# License phrases to report wherever they occur in a text, mapped to their labels.
WATCHED_LICENSES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
