"""Mirror postings: the same two accounts and amounts with the debit and credit sides swapped."""

from __future__ import annotations

from pyspark.sql import DataFrame

POSTING_MATCH_COLUMNS = (
    "credit_account_rk",
    "debet_account_rk",
    "credit_amount",
    "debet_amount",
)

# Canonical key shared by a posting and its mirror: the leg with the lower account key comes first.
MIRROR_KEY = ("low_account_rk", "high_account_rk", "low_amount", "high_amount")

# Aggregate predicate: true if a mirror key has postings in both directions.
HAS_BOTH_DIRECTIONS = "any(forward) AND any(NOT forward)"


def filter_reversible_postings(postings: DataFrame) -> DataFrame:
    """Keep postings that can have a mirror: the accounts differ and both amounts are non-null."""
    return postings.filter(
        "credit_account_rk <> debet_account_rk AND credit_amount IS NOT NULL AND debet_amount IS NOT NULL"
    )


def with_mirror_key(postings: DataFrame) -> DataFrame:
    """Add the ``MIRROR_KEY`` columns and a ``forward`` flag that distinguishes a posting from its mirror."""
    return postings.selectExpr(
        "*", "debet_account_rk < credit_account_rk AS forward"
    ).selectExpr(
        "*",
        "least(debet_account_rk, credit_account_rk) AS low_account_rk",
        "greatest(debet_account_rk, credit_account_rk) AS high_account_rk",
        "IF(forward, debet_amount, credit_amount) AS low_amount",
        "IF(forward, credit_amount, debet_amount) AS high_amount",
    )
