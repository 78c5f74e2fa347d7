"""Split postings into debit and credit legs and enrich them with account attributes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from daybook.functions.money import to_roubles
from daybook.ledger import Ledger
from daybook.operators.intervals import END, START, holds, resolve_overlaps
from daybook.operators.skew import HotKeys, Lookup, join_lookup, join_on
from daybook.periods import Period
from daybook.plans.rates import account_currencies, daily_rates

# Column prefixes for the two sides of a posting.
DEBIT, CREDIT = SIDES = ("debet", "credit")


def legs(postings: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each posting into two rows, with ``side`` set to 'D' or 'C'.

    The leg's amount appears in ``amount`` and in either ``debet_amount`` or ``credit_amount``;
    the opposite side is null. ``extra_columns`` are passed through.
    """
    exploded = postings.selectExpr("*", "explode(array(true, false)) AS is_debit")
    return exploded.selectExpr(
        "oper_date AS on_date",
        "IF(is_debit, debet_account_rk, credit_account_rk) AS account_rk",
        "IF(is_debit, credit_account_rk, debet_account_rk) AS counter_account_rk",
        "is_debit",
        "IF(is_debit, 'D', 'C') AS side",
        "IF(is_debit, debet_amount, credit_amount) AS amount",
        "IF(is_debit, debet_amount, NULL) AS debet_amount",
        "IF(is_debit, NULL, credit_amount) AS credit_amount",
        *extra_columns,
    )


def posted_accounts(postings: DataFrame) -> DataFrame:
    """Return the distinct ``account_rk`` values that are debited or credited."""
    return legs(postings).select("account_rk").distinct()


def with_account_version(
    account_days: DataFrame,
    accounts: DataFrame,
    columns: Sequence[str],
    period: Period | None = None,
    how: str = "left",
) -> DataFrame:
    """Add ``columns`` from the effective account version to rows that are unique by account and date."""
    intervals = resolve_overlaps(accounts, "account_rk", columns, period)
    return join_on(account_days, intervals, ["account_rk"], how, holds("on_date")).drop(
        START, END
    )


def versions_lookup(
    accounts: DataFrame, columns: Sequence[str], how: str = "left"
) -> Lookup:
    """Build a ``with_account_facts`` lookup of ``columns`` from the latest-starting version valid on each date."""
    return Lookup(
        resolve_overlaps(accounts, "account_rk", columns), 2 * accounts.count(), how
    )


def account_exists_lookup(accounts: DataFrame, how: str = "left") -> Lookup:
    """Build a ``with_account_facts`` lookup whose ``known`` flag is true if the account has any version."""
    return Lookup(
        accounts.selectExpr("account_rk", "true AS known").distinct(),
        accounts.count(),
        how,
    )


def with_account_facts(
    postings: DataFrame, *lookups: Lookup, sides: Sequence[str] = SIDES
) -> DataFrame:
    """Join lookups keyed by ``account_rk`` to individual postings, adding ``<side>_<name>`` columns.

    Unlike daily sums, postings are skewed towards high-volume accounts. Either the lookups are
    broadcast, or the postings are shuffled once per side with the hot keys split.
    """
    enriched = postings
    for side in sides:
        enriched = HotKeys(postings, [f"{side}_account_rk"]).join(
            enriched, *(_lookup_for_side(lookup, side) for lookup in lookups)
        )
        enriched = enriched.drop(f"{side}_{START}", f"{side}_{END}")
    return enriched


def with_rouble_amounts(
    postings: DataFrame, ledger: Ledger, *lookups: Lookup, sides: Sequence[str] = SIDES
) -> DataFrame:
    """Add ``<side>_amount_rub`` using the daily rate for each leg's account, and join any ``lookups``."""
    currencies = account_currencies(ledger.balances)
    enriched = with_account_facts(
        postings, Lookup(currencies, currencies.count()), *lookups, sides=sides
    )
    rates = daily_rates(ledger.rates, Period.covering(postings, "oper_date"))
    rate_count = rates.count()
    for side in sides:
        currency_column = f"{side}_currency_rk"
        side_rates = rates.selectExpr(
            f"currency_rk AS {currency_column}", "on_date AS oper_date", "rate"
        )
        enriched = (
            join_lookup(
                enriched, side_rates, [currency_column, "oper_date"], size=rate_count
            )
            .withColumn(f"{side}_amount_rub", to_roubles(f"{side}_amount", "rate"))
            .drop(currency_column, "rate")
        )
    return enriched


def _lookup_for_side(lookup: Lookup, side: str) -> Lookup:
    columns = lookup.table.columns
    validity_condition = (
        holds("oper_date", f"{side}_{START}", f"{side}_{END}")
        if START in columns
        else None
    )
    return replace(
        lookup,
        table=lookup.table.toDF(*(f"{side}_{name}" for name in columns)),
        where=validity_condition,
    )
