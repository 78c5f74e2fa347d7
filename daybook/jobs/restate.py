"""Incrementally refresh stored marts after corrections, recomputing only the affected days."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import to_money, to_roubles
from daybook.jobs.load import LoadResult, append_new_files, load, log_unclaimed
from daybook.jobs.marts import MartBuilder
from daybook.ledger import Ledger
from daybook.operators.intervals import START, overlaps
from daybook.operators.sets import changed_rows, union_by_name
from daybook.operators.skew import join_lookup
from daybook.parallel import run_concurrently
from daybook.periods import EMPTY_PERIOD, Period, days_in
from daybook.plans.balances import opening_balances
from daybook.plans.legs import CREDIT, DEBIT, posted_accounts
from daybook.plans.rates import RATE_KEY, account_currencies, changed_rates
from daybook.plans.turnover import ACCOUNT_DAY_KEY, valued
from daybook.schemas import BALANCE_AMOUNTS, POSTINGS
from daybook.sources.deliveries import FileSource
from daybook.sources.feeds import DETAIL_FEEDS
from daybook.storage.scratch import checkpoint
from daybook.storage.warehouse import Warehouse


def restate_late_postings(
    marts: MartBuilder, late_postings: DataFrame, period: Period
) -> DataFrame:
    """Restate a closed period for ``late_postings``, which must already be in the builder's ledger.

    Returns the account-days whose balance changed, with the ``old_`` and ``new_`` values.
    """
    late_postings = late_postings.filter(period.holds("oper_date"))
    affected_days = days_in(late_postings, "oper_date")
    stale_period = (
        Period(min(affected_days), period.last) if affected_days else EMPTY_PERIOD
    )

    def read_balances(prefix: str) -> DataFrame:
        df = marts.balances.read(stale_period.days).join(
            posted_accounts(late_postings), "account_rk", "left_semi"
        )
        return df.selectExpr(
            *ACCOUNT_DAY_KEY,
            *(f"{name} AS {prefix}_{name}" for name in BALANCE_AMOUNTS),
        )

    old_balances = read_balances("old")
    marts.fill_turnover_days(affected_days)
    marts.fill_balances(stale_period)
    return (
        old_balances.join(read_balances("new"), ACCOUNT_DAY_KEY)
        .filter(
            " OR ".join(
                f"old_{name} IS DISTINCT FROM new_{name}" for name in BALANCE_AMOUNTS
            )
        )
        .select(
            *ACCOUNT_DAY_KEY,
            *(
                f"{prefix}_{name}"
                for name in BALANCE_AMOUNTS
                for prefix in ("old", "new")
            ),
        )
    )


def revalue_turnover(
    marts: MartBuilder, old_rates: DataFrame, period: Period
) -> DataFrame:
    """Revalue stored turnover at the builder's rates, on the days where they differ from ``old_rates``.

    Uses the stored aggregates, so no postings are read. Returns the account-days whose rate
    changed, with the old and new rates and the delta of each rouble amount.
    """
    rate_changes = checkpoint(changed_rates(old_rates, marts.ledger.rates, period))
    affected_days = days_in(rate_changes, "on_date")
    old_turnover = marts.turnover.read(affected_days)
    with marts.warehouse.log.step(f"revaluing turnover for {period}"):
        marts.turnover.replace(
            valued(old_turnover, marts.ledger, period), affected_days
        )
    delta_cols = {
        f"{side}_change_rub": to_money(
            to_roubles(f"{side}_amount", "new_rate") - F.col(f"{side}_amount_rub")
        )
        for side in (CREDIT, DEBIT)
    }
    turnover_with_currency = old_turnover.join(
        account_currencies(marts.ledger.balances), "account_rk"
    )
    return (
        join_lookup(turnover_with_currency, rate_changes, RATE_KEY, "inner")
        .withColumns(delta_cols)
        .select(*ACCOUNT_DAY_KEY, "old_rate", "new_rate", *delta_cols)
    )


def apply_corrections(
    warehouse: Warehouse, source: FileSource
) -> dict[str, LoadResult]:
    """Append new postings, upsert the other feeds, and return the load results keyed by table name."""
    load_tasks = (
        partial(load if feed.table.key else append_new_files, warehouse, source, feed)
        for feed in DETAIL_FEEDS
    )
    *results, _ = run_concurrently(
        warehouse.spark,
        *load_tasks,
        partial(log_unclaimed, warehouse, source, DETAIL_FEEDS),
    )
    return {result.table_name: result for result in results}


def refresh_after_delivery(
    warehouse: Warehouse,
    source: FileSource,
    period: Period,
    report_dates: Sequence[date],
) -> list[LoadResult]:
    """Apply corrections, then refresh a previously built period so its marts match a full rebuild.

    The ledger state the marts were built from is checkpointed first. A retry after an interruption
    reuses it, so corrections that were loaded but not yet applied to the marts are not missed.
    """
    runs = warehouse.runs("refresh")
    run = runs.last()
    if run is None or run["finished"]:
        run = {"marts_reflect": warehouse.ledger_state(), "finished": False}
        runs.add(run)
    with warehouse.log.step(f"refreshing the marts for {period}"):
        load_results = apply_corrections(warehouse, source)
        refresh_marts(warehouse, run["marts_reflect"], period, report_dates)
    runs.add({"finished": True})
    return list(load_results.values())


def refresh_marts(
    warehouse: Warehouse,
    base_versions: Mapping[str, int],
    period: Period,
    report_dates: Sequence[date],
) -> None:
    """Recompute the mart partitions affected by detail table changes since an earlier ``ledger_state``."""
    marts = MartBuilder(warehouse.ledger(), warehouse)
    stale_days = _find_stale_days(marts, warehouse.ledger(base_versions), period)
    posting_days = warehouse.table(POSTINGS).days_changed_since(
        base_versions[POSTINGS.name]
    )
    turnover_days = [
        day
        for day in period.days
        if posting_days is None or day in posting_days or day in stale_days["valuation"]
    ]

    if stale_days["opening"]:
        marts.reopen_balances()
    with marts.sharing_shuffle(period):
        marts.fill_turnover_days(turnover_days)
        if (
            affected_days := stale_days["opening"]
            + turnover_days
            + stale_days["accounts"]
        ):
            marts.fill_balances(Period(min(affected_days), period.last))
        first_changed_day = min(affected_days + stale_days["chart"], default=date.max)
        marts.fill_form101([day for day in report_dates if day > first_changed_day])


def _find_stale_days(
    marts: MartBuilder, before: Ledger, period: Period
) -> dict[str, list[date]]:
    """Return the days in the period affected by changes other than postings, grouped by cause."""
    after = marts.ledger
    first_day = F.lit(period.first)
    currency_changes = changed_rows(
        account_currencies(before.balances), account_currencies(after.balances)
    )
    changed_accounts = checkpoint(currency_changes.select("account_rk").distinct())
    valuation_changes = [
        changed_rates(before.rates, after.rates, period),
        join_lookup(
            marts.turnover.read(period.days),
            changed_accounts,
            ["account_rk"],
            "left_semi",
        ),
    ]
    changed_versions = changed_rows(before.accounts, after.accounts).filter(
        overlaps(period)
    )
    causes = {
        "valuation": (union_by_name(valuation_changes), F.col("on_date")),
        "opening": (
            changed_rows(
                *(opening_balances(ledger, period.eve) for ledger in (before, after))
            ),
            first_day,
        ),
        "accounts": (changed_versions, F.greatest(START, first_day)),
        "chart": (changed_rows(before.chart, after.chart), first_day),
    }
    if marts.opened_on != period.eve:
        # Later months open from the stored balances, so ignore changes to that day's source snapshot.
        causes["opening"] = (after.balances.limit(0), first_day)
    queries = (
        partial(days_in, df.select(day_col.alias("day")), "day")
        for df, day_col in causes.values()
    )
    return dict(
        zip(causes, run_concurrently(marts.warehouse.spark, *queries), strict=True)
    )
