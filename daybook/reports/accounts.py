"""Account-level reports: the account register and statements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.accounts import balance_change, ledger_number
from daybook.functions.money import to_money, coalesce_zero
from daybook.ledger import Ledger
from daybook.operators.intervals import holds, latest
from daybook.operators.ordered import with_running_sum
from daybook.operators.skew import HotKeys, Lookup, join_lookup
from daybook.plans.form101 import latest_chart
from daybook.plans.legs import legs


def register(ledger: Ledger, as_of_date: date) -> DataFrame:
    """Return the account versions valid on a date, with ISO currency codes and chart of accounts attributes."""
    currencies = ledger.currencies.filter(holds(as_of_date, open_ended=True))
    chart = ledger.chart.filter(
        holds(as_of_date, "start_date", "end_date", open_ended=True)
    )
    accounts = ledger.accounts.filter(holds(as_of_date)).withColumn(
        "ledger_account", ledger_number()
    )
    accounts = join_lookup(
        accounts,
        latest(currencies, ["currency_rk"], ["code_iso_char"]),
        ["currency_rk"],
    )
    return join_lookup(
        accounts, latest_chart(chart, as_of_date), ["ledger_account"]
    ).drop("ledger_account")


def statements(ledger: Ledger, opening_day: date) -> DataFrame:
    """Return every posting leg after the opening day, with its counter-account and running balance.

    Legs are ordered by business date, then arrival time; ties share the same balance. The
    balance is in account currency, and is null if the account or its type is unknown.
    """
    posting_legs = legs(
        ledger.postings.filter(F.col("oper_date") > opening_day), "received_at"
    ).selectExpr(
        "account_rk",
        "on_date AS oper_date",
        "received_at",
        "side",
        "counter_account_rk",
        "amount",
    )
    hot_keys = HotKeys(posting_legs, ["account_rk"])
    net_debit = coalesce_zero(F.expr("IF(side = 'D', amount, -amount)"))
    running_totals = with_running_sum(
        posting_legs, hot_keys, ["oper_date", "received_at"], net_debit, "decimal(27,8)"
    )

    opening_balances = ledger.balances.filter(F.col("on_date") == opening_day).select(
        "account_rk", "balance_out"
    )
    account_attributes = latest(ledger.accounts, ["account_rk"], ["char_type"]).join(
        opening_balances, "account_rk", "left"
    )
    balance_after = to_money(
        coalesce_zero("balance_out") + balance_change("char_type", "running_sum")
    )
    enriched_legs = hot_keys.join(
        running_totals, Lookup(account_attributes, ledger.accounts.count())
    )
    return enriched_legs.select(
        *posting_legs.columns, balance_after.alias("balance_after")
    )
