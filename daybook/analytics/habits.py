"""Credit account prediction and anomaly scoring based on historical posting patterns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.accounts import ledger_prefix
from daybook.operators.skew import join_lookup
from daybook.plans.legs import (
    account_exists_lookup,
    versions_lookup,
    with_account_facts,
)
from daybook.storage.scratch import checkpoint, stage

_LEDGER_PAIR_COLUMNS = ["debet_ledger", "credit_ledger"]

_FEATURES = {
    # Signed log-scale bands, half an order of magnitude wide. Null amounts get their own band.
    "amount_band": "int(sign(debet_amount) * ceil(2 * log10(1 + abs(double(debet_amount)))))",
    "timing": """concat_ws(', ',
        IF(weekday(oper_date) >= 5, 'weekend', 'weekday'),
        IF(hour(received_at) BETWEEN 7 AND 21, 'by day', 'at night'),
        CASE WHEN date(received_at) < oper_date THEN 'early'
             WHEN date(received_at) = oper_date THEN 'on time'
             WHEN date(received_at) <= oper_date + 7 THEN 'late'
             ELSE 'very late' END)""",
}

# Weight of the bank-wide prior, as a pseudo-count of postings added to each ledger account pair.
_PRIOR_POSTINGS = 10

# Number of map entries counted as one row when estimating a lookup's size.
_COUNTS_PER_ROW = 5


def predict_credit_accounts(
    postings: DataFrame, accounts: DataFrame, before: date, places: int
) -> DataFrame:
    """Return the top ``places`` known credit accounts per known debit account, by frequency and then recency."""
    pair_stats = checkpoint(
        postings.filter(
            (F.col("oper_date") < before)
            & F.expr("debet_account_rk <> credit_account_rk")
        )
        .groupBy("debet_account_rk", "credit_account_rk")
        .agg(F.count("*").alias("postings"), F.max("oper_date").alias("last_paid"))
    )
    rank_window = Window.partitionBy("debet_account_rk").orderBy(
        F.desc("postings"), F.desc("last_paid"), "credit_account_rk"
    )
    return (
        with_account_facts(pair_stats, account_exists_lookup(accounts, "left_semi"))
        .select(
            "debet_account_rk",
            F.row_number().over(rank_window).alias("place"),
            "credit_account_rk",
        )
        .filter(F.col("place") <= places)
    )


def compute_anomaly_scores(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Score each posting by its surprisal in bits, where each extra bit means half the probability.

    ``pair_score`` measures the rarity of its ledger account pair. ``amount_score`` and ``timing_score``
    compare its amount and timing with the pair's other postings, smoothed towards the bank-wide
    distribution for sparse pairs. ``score`` is the sum of the three.
    """
    ledger_lookup = versions_lookup(
        accounts.withColumn("ledger", ledger_prefix()), ["ledger"]
    )
    feature_cols = {name: F.expr(sql) for name, sql in _FEATURES.items()}
    enriched = stage(
        with_account_facts(postings, ledger_lookup).withColumns(feature_cols)
    )
    # Each feature has a few dozen possible values, including null, and their hashes don't collide.
    hashes = {name: f"hash({name})" for name in _FEATURES}
    stack_args = ", ".join(f"'{name}', {hash_sql}" for name, hash_sql in hashes.items())
    # All frequencies come from this table, which scales with the chart of accounts rather than posting volume.
    counts = stage(
        enriched.selectExpr(
            *_LEDGER_PAIR_COLUMNS,
            f"stack({len(hashes)}, {stack_args}) AS (trait, code)",
        )
        .groupBy(*_LEDGER_PAIR_COLUMNS, "trait", "code")
        .count()
    )
    count_maps = [
        F.expr(
            f"map_from_entries(collect_list(struct(code, count)) FILTER (WHERE trait = '{name}')) AS by_{name}"
        )
        for name in _FEATURES
    ]
    pairs = counts.groupBy(*_LEDGER_PAIR_COLUMNS).agg(
        F.expr(f"sum(count) DIV {len(hashes)} AS n_pair"), *count_maps
    )
    lookup_size = pairs.count() + counts.count() // _COUNTS_PER_ROW
    global_counts = counts.groupBy("trait", "code").agg(F.sum("count")).collect()
    n_postings = max(enriched.count(), 1)

    def surprisal_sql(name: str) -> str:
        prior = (
            ", ".join(
                f"int({code}), {n}L"
                for feature, code, n in global_counts
                if feature == name
            )
            or "0, 0L"
        )
        smoothed = f"by_{name}[{hashes[name]}] - 1 + {_PRIOR_POSTINGS} * map({prior})[{hashes[name]}] / {n_postings}"
        return f"log2((n_pair - 1 + {_PRIOR_POSTINGS}) / ({smoothed}))"

    return (
        join_lookup(
            enriched, pairs, _LEDGER_PAIR_COLUMNS, size=lookup_size, nulls_match=True
        )
        .selectExpr(
            "*",
            f"log2({n_postings} / n_pair) AS pair_score",
            f"{surprisal_sql('amount_band')} AS amount_score",
            f"{surprisal_sql('timing')} AS timing_score",
        )
        .selectExpr("*", "pair_score + amount_score + timing_score AS score")
        .drop("n_pair", *(f"by_{name}" for name in _FEATURES))
    )
