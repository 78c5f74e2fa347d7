"""Compute a period's marts from the detail tables, for reports that don't need them materialized."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import totals
from daybook.ledger import Ledger
from daybook.operators.skew import join_on
from daybook.periods import Period
from daybook.plans import balances
from daybook.plans.form101 import (
    balance_snapshot_dates,
    form101,
    sum_figures_by_account,
    with_figures,
)
from daybook.plans.turnover import account_turnover


@dataclass(frozen=True)
class Marts:
    """A period's opening balances and turnover, with methods to derive balances and reports.

    Balances and reports are linear in both inputs. Given a turnover delta and no opening
    balances, the same methods therefore return the delta of each balance and figure.
    """

    period: Period
    accounts: DataFrame
    opening: DataFrame
    turnover: DataFrame

    @classmethod
    def of(cls, ledger: Ledger, period: Period) -> Marts:
        """Build the marts with opening balances from the day before the period.

        Overlapping rates or account versions are resolved by latest start date.
        """
        opening = balances.opening_balances(ledger, period.eve)
        return cls(period, ledger.accounts, opening, account_turnover(ledger, period))

    def spans(self, *attribute_columns: str) -> DataFrame:
        """Return the balances for the whole period in ``balance_spans`` format."""
        return balances.balance_spans(
            self.accounts, self._entries(), self.period, attribute_columns
        )

    def balances(self, days: Collection[date]) -> DataFrame:
        """Return the balance mart rows for a small set of dates in the period."""
        return balances.balances_on(self.accounts, self._entries(), self.period, days)

    def figures(self, periods: Sequence[Period]) -> DataFrame:
        """Compute the same result as ``account_figures`` on stored marts, in one pass over the turnover."""
        return sum_figures_by_account(self._figure_parts(periods))

    def form101(self, chart: DataFrame, periods: Sequence[Period]) -> DataFrame:
        return form101(self.accounts, chart, self._figure_parts(periods), periods)

    def _figure_parts(self, periods: Sequence[Period]) -> DataFrame:
        # Reports don't need daily granularity between snapshot dates, so pre-aggregate into date buckets.
        bucket_cases = " ".join(
            f"WHEN on_date <= DATE '{day}' THEN DATE '{day}'"
            for day in sorted(balance_snapshot_dates(periods))
        )
        runs = balances.account_runs(self.accounts, self.period)
        entries = (
            join_on(
                self._entries(),
                runs,
                ["account_rk"],
                "left",
                balances.entry_matches_version(self.period),
            )
            .groupBy(
                "account_rk",
                "char_type",
                "run_end",
                F.expr(f"CASE {bucket_cases} END AS up_to"),
            )
            .agg(
                F.expr("min(on_date) AS on_date"),
                F.expr("count(debet_amount_rub) AS active_days"),
                *totals("debet_amount_rub", "credit_amount_rub", "balance_out_rub"),
            )
        )
        return with_figures(entries, self.period.eve, periods)

    def _entries(self) -> DataFrame:
        return balances.balance_entries(self.turnover, self.opening, self.period)
