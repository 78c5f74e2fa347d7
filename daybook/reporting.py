"""Registry of reports, controls and analyses that run against a warehouse for any date range."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.analytics import activity, balances, flows, habits
from daybook.controls import integrity, postings
from daybook.ledger import Ledger
from daybook.periods import Period
from daybook.plans.marts import Marts
from daybook.reports import accounts, currency, form101_views, ledger_totals
from daybook.schemas import BALANCE_MART, BALANCES, POSTINGS
from daybook.storage.warehouse import Warehouse


@dataclass(frozen=True)
class ReportContext:
    """Warehouse data scoped to one reporting period."""

    warehouse: Warehouse
    period: Period

    @cached_property
    def ledger(self) -> Ledger:
        """The detail tables, with postings filtered to the period."""
        full_ledger = self.warehouse.ledger()
        return full_ledger.with_table(
            POSTINGS, full_ledger.postings.filter(self.period.holds("oper_date"))
        )

    @cached_property
    def marts(self) -> Marts:
        """The period's marts, with opening balances from the balance mart, falling back to the source snapshot."""
        marts = Marts.of(self.ledger, self.period)
        balance_mart = self.warehouse.table(BALANCE_MART)
        opening_day = self.period.eve
        if opening_day in balance_mart.days():
            return replace(marts, opening=balance_mart.read([opening_day]))
        if self.ledger.balances.filter(F.col("on_date") == opening_day).isEmpty():
            raise LookupError(
                f"neither the balance mart nor the source has the balances of {opening_day}"
            )
        return marts

    @property
    def opened_ledger(self) -> Ledger:
        """The ledger with the opening balances as its only snapshot, for reports in account currency."""
        return self.ledger.with_table(BALANCES, BALANCES.conform(self.marts.opening))


REPORTS: dict[str, Callable[[ReportContext], DataFrame]] = {
    "statements": lambda ctx: accounts.statements(ctx.opened_ledger, ctx.period.eve),
    "register": lambda ctx: accounts.register(ctx.ledger, ctx.period.last),
    "turnover-sheet": lambda ctx: form101_views.turnover_sheet(ctx.marts),
    "double-counts": lambda ctx: form101_views.double_counts(
        ctx.marts, ctx.ledger.chart
    ),
    "trial-balance": lambda ctx: ledger_totals.daily_trial_balance(ctx.marts),
    "correspondence": lambda ctx: ledger_totals.correspondence_matrix(ctx.ledger),
    "currency-position": lambda ctx: currency.position(ctx.marts),
    "default-rates": lambda ctx: currency.default_rate_exposure(ctx.ledger, ctx.period),
    "double-entry": lambda ctx: postings.double_entry(ctx.ledger),
    "outside-validity": lambda ctx: integrity.find_turnover_outside_validity(
        ctx.ledger.postings, ctx.ledger.accounts
    ),
    "repeats": lambda ctx: postings.repeated(ctx.ledger.postings),
    "lateness": lambda ctx: postings.lateness(ctx.ledger.postings),
    "ageing": lambda ctx: balances.ageing(ctx.opened_ledger, ctx.period),
    "negative-balances": lambda ctx: balances.find_negative_balance_periods(ctx.marts),
    "activity": lambda ctx: activity.count_daily_posted_accounts(
        ctx.warehouse.ledger().postings, ctx.period
    ),
    "circular-flows": lambda ctx: flows.circular_flows(ctx.ledger.postings),
    "anomalies": lambda ctx: habits.compute_anomaly_scores(
        ctx.ledger.postings, ctx.ledger.accounts
    ),
}
