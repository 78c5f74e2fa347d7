"""Daily account balances.

Balances follow a recurrence: a day's balance is the previous day's plus the day's turnover, signed
by the account's type. An account has a balance only on days on which it is valid, an unknown
type makes the balance null, and a missing or null previous balance counts as 0. Rouble
balances accumulate rouble turnover and are never revalued.

A balance is therefore the cumulative sum of movements within its *run*: the contiguous date range in
which the account was valid and of a known type. Any period can be computed without looping over days.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.accounts import balance_change, has_known_type
from daybook.functions.dates import explode_date_range, explode_dates
from daybook.functions.money import to_money, to_roubles
from daybook.ledger import Ledger
from daybook.operators.dealing import deal, required_task_count
from daybook.operators.intervals import (
    END,
    START,
    holds,
    with_run_start,
    resolve_overlaps,
)
from daybook.operators.sets import union_by_name
from daybook.operators.skew import join_on
from daybook.periods import ONE_DAY, Period
from daybook.plans.rates import RATE_KEY, RateOverlapPolicy, daily_rates
from daybook.schemas import BALANCE_AMOUNTS, BALANCE_MART

_CURRENCY_SUFFIXES = ("", "_rub")


def opening_balances(
    ledger: Ledger, day: date, overlap: RateOverlapPolicy = RateOverlapPolicy.LATEST
) -> DataFrame:
    """Return the source system's balances for ``day``, with their rouble value at that day's rate."""
    period = Period.of_day(day)
    snapshot = ledger.balances.filter(period.holds("on_date"))
    with_rates = snapshot.join(
        daily_rates(ledger.rates, period, overlap), RATE_KEY, "left"
    )
    return BALANCE_MART.conform(
        with_rates.withColumn("balance_out_rub", to_roubles("balance_out", "rate"))
    )


def roll_forward(
    accounts: DataFrame, turnover: DataFrame, balances: DataFrame, day: date
) -> DataFrame:
    """Compute one day's balances directly from its turnover and the previous day's balances.

    There is a row for each combination of a valid version, a turnover row and a previous
    balance, so overlapping versions or rates produce duplicate rows for an account.
    """

    def filter_by_date(mart: DataFrame, on_date: date) -> DataFrame:
        return mart.filter(Period.of_day(on_date).holds("on_date")).drop("on_date")

    return BALANCE_MART.conform(
        accounts.filter(holds(day))
        .join(filter_by_date(turnover, day), "account_rk", "left")
        .join(filter_by_date(balances, day - ONE_DAY), "account_rk", "left")
        .withColumns({"on_date": F.lit(day), **_movements()})
    )


def balance_entries(
    turnover: DataFrame, balances: DataFrame, period: Period
) -> DataFrame:
    """Union the period's turnover with the closing balances of the day before it starts."""
    prior_balances = balances.filter(Period.of_day(period.eve).holds("on_date"))
    return union_by_name([turnover.filter(period.holds("on_date")), prior_balances])


def account_runs(
    accounts: DataFrame, period: Period, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the period's account versions with overlaps resolved, adding ``run_start`` and ``run_end``.

    Days with an unknown account type form separate runs, whose movements are all null.
    """
    attributes = list(dict.fromkeys(["char_type", *extra_cols]))
    intervals = resolve_overlaps(accounts, "account_rk", attributes, period)
    run_end = F.max(END).over(Window.partitionBy("account_rk", "run_start"))
    return with_run_start(intervals, "account_rk", alike=[has_known_type()]).withColumn(
        "run_end", run_end
    )


def entry_matches_version(period: Period) -> Column:
    """Return whether an entry falls within a version's dates. Opening balances use the period's first day."""
    return F.expr(f"greatest(on_date, DATE '{period.first}') BETWEEN {START} AND {END}")


def movement(suffix: str, net_debit: Column | None = None) -> Column:
    """Return the amount an entry adds to its balance, in account currency for '' or roubles for '_rub'."""
    net_debit = _net_debit(suffix) if net_debit is None else net_debit
    return F.expr(f"coalesce(balance_out{suffix}, 0)") + balance_change(
        "char_type", net_debit
    )


def balances_on(
    accounts: DataFrame, entries: DataFrame, period: Period, days: Collection[date]
) -> DataFrame:
    """Compute balance mart rows for a few days of the period, using a plain aggregation to avoid a sort."""
    return BALANCE_MART.conform(
        _to_booked_movements(
            _with_net_debit(entries, accounts), account_runs(accounts, period), period
        )
        .withColumn("on_date", explode_dates(days))
        .filter("on_date BETWEEN booked_on AND run_end")
        .groupBy("on_date", "account_rk")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in BALANCE_AMOUNTS))
    )


def balance_spans(
    accounts: DataFrame,
    entries: DataFrame,
    period: Period,
    extra_cols: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Compute balances for the whole period as running sums over at most three rows per account-day.

    A balance can change only when a version starts or the account is posted to. The result has
    one row per such event, valid from ``first_day`` to ``last_day``, so days without activity add
    no rows. Each row also includes the rouble turnover of ``first_day``, and the version's
    ``char_type`` and ``extra_cols``.

    By default, ``tasks`` is chosen so that each task processes a bounded number of account-days.
    """
    # Order within a day: version start, then opening balance, then turnover.
    sort_key = "3 * unix_date(booked_on) + CASE WHEN on_date IS NULL THEN 0 WHEN on_date < booked_on THEN 1 ELSE 2 END"
    run_window = Window.partitionBy("account_rk", "run_start").orderBy("tick")
    cumulative_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    duplicate_error = """raise_error(concat('account ', account_rk, ' has repeated mart rows at ', on_date,
                                     '; rebuild them with only the latest of overlapping rates'))"""
    tasks = tasks or required_task_count(
        accounts.sparkSession, accounts.count() * len(period.days)
    )
    repartition_by_account = partial(deal, keys=["account_rk"], tasks=tasks)
    entries = repartition_by_account(
        _with_net_debit(entries, repartition_by_account(accounts))
    )
    runs = repartition_by_account(account_runs(accounts, period, extra_cols))
    return (
        _to_booked_movements(entries, runs, period)
        .withColumn("tick", F.expr(sort_key))
        .withColumns(
            {
                **{
                    name: to_money(F.sum(name).over(cumulative_window))
                    for name in BALANCE_AMOUNTS
                },
                "next_day": F.lead("booked_on").over(run_window),
                "next_tick": F.lead("tick").over(run_window),
            }
        )
        .filter(
            f"IF(next_tick = tick, {duplicate_error}, next_day IS DISTINCT FROM booked_on)"
        )
        .selectExpr(
            "account_rk",
            "booked_on AS first_day",
            f"least(next_day - 1, {END}) AS last_day",
            *BALANCE_AMOUNTS,
            "debet_amount_rub",
            "credit_amount_rub",
            *dict.fromkeys(["char_type", *extra_cols]),
        )
    )


def daily_balances(spans: DataFrame) -> DataFrame:
    """Explode each span into one ``on_date`` row per day."""
    return spans.withColumn("on_date", explode_date_range("first_day", "last_day"))


def _with_net_debit(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``net_debit`` amounts to the entries to avoid shuffling both debit and credit columns.

    Each account also gets a placeholder entry with a null date. It matches all of the account's
    versions, so accounts without activity have balances too.
    """
    entries = union_by_name([accounts.select("account_rk").distinct(), entries])
    return entries.withColumns(
        {f"net_debit{suffix}": _net_debit(suffix) for suffix in _CURRENCY_SUFFIXES}
    )


def _to_booked_movements(
    net_entries: DataFrame, runs: DataFrame, period: Period
) -> DataFrame:
    """Join entries to their versions and convert them to movements dated ``booked_on``, dropping unmatched ones."""
    joined = join_on(
        net_entries,
        runs,
        ["account_rk"],
        "inner",
        F.isnull("on_date") | entry_matches_version(period),
    )
    movements = {
        f"balance_out{suffix}": movement(suffix, F.col(f"net_debit{suffix}"))
        for suffix in _CURRENCY_SUFFIXES
    }
    return joined.withColumns({"booked_on": F.greatest("on_date", START), **movements})


def _net_debit(suffix: str) -> Column:
    return F.expr(
        f"coalesce(debet_amount{suffix}, 0) - coalesce(credit_amount{suffix}, 0)"
    )


def _movements() -> dict[str, Column]:
    return {"balance_out": movement(""), "balance_out_rub": movement("_rub")}
