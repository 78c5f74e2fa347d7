"""Build and persist the data marts. Each step overwrites only its own date or period partitions."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import is_in_dates
from daybook.functions.money import total
from daybook.ledger import Ledger
from daybook.operators.dealing import deal, required_task_count
from daybook.operators.intervals import END, START, find_superseded_intervals
from daybook.operators.sets import union_by_name
from daybook.parallel import run_concurrently
from daybook.periods import Period
from daybook.plans.balances import (
    balance_entries,
    balance_spans,
    daily_balances,
    opening_balances,
    roll_forward,
)
from daybook.plans.form101 import account_figures, balance_snapshot_dates, form101
from daybook.plans.marts import Marts
from daybook.plans.rates import RateOverlapPolicy
from daybook.plans.turnover import account_turnover, daily_sums_by_account
from daybook.schemas import (
    ACCOUNTS,
    BALANCE_MART,
    BALANCES,
    DATE,
    FIGURES,
    FORM101,
    LONG,
    MARTS,
    POSTINGS,
    RATES,
    TEXT,
    TURNOVER_MART,
    Field,
    TableSpec,
)
from daybook.settings import HOT_KEY_ROWS
from daybook.storage.buckets import BucketedTable
from daybook.storage.warehouse import Warehouse

# Rates and account versions superseded by a later-starting version, per processed date range.
SKIPPED_VERSIONS = TableSpec(
    "logs",
    "passed_over_versions",
    (
        Field("from_date", DATE),
        Field("to_date", DATE),
        Field("table_name", TEXT),
        Field("owner_rk", LONG),
        Field(START, DATE),
        Field(END, DATE),
        Field("used_actual_date", DATE),
        Field("first_day", DATE),
        Field("last_day", DATE),
    ),
    partition_by=("from_date", "to_date"),
)

# Log message template for a mart step; the log prefixes it with "Start" or "End".
MART_STEP = "calculating Data Mart: {mart}. For the period: {period}"

# Balance mart metadata keys: the opening date and the watermark (the last date populated without gaps).
_OPENED_ON = "opened_on"
_FILLED_THROUGH = "filled_through"


class MartBuilder:
    """Computes marts from a ledger and writes them to a warehouse.

    Each step runs as one Spark plan and one commit, regardless of how many days it covers.
    """

    def __init__(self, ledger: Ledger, warehouse: Warehouse) -> None:
        self.ledger = ledger
        self.warehouse = warehouse
        self.turnover = warehouse.table(TURNOVER_MART)
        self.balances = warehouse.table(BALANCE_MART)
        self.reports = warehouse.table(FORM101)
        self._buckets: BucketedTable | None = None
        self._bucketed_days: set[date] | None = None

    @property
    def opened_on(self) -> date | None:
        """The date of the source balance snapshot that the balance mart starts from."""
        day = self.balances.marks().get(_OPENED_ON)
        # An externally populated mart has no metadata, but must not be treated as empty.
        return (
            date.fromisoformat(day) if day else min(self.balances.days(), default=None)
        )

    def is_closed(self, month: Period) -> bool:
        """Return whether the month's report and closing balances are both stored."""
        has_balances = (
            str(self.opened_on)
            < str(month.last)
            <= self.balances.marks().get(_FILLED_THROUGH, "")
        )
        return has_balances and str(month) in self.reports.marks()

    @contextmanager
    def sharing_shuffle(self, period: Period) -> Iterator[None]:
        """Reuse one shuffle by account across the enclosed steps if the ledger has many accounts.

        The first turnover step writes a bucketed table, which balance and report steps read without reshuffling.
        """
        spark = self.warehouse.spark
        account_count = self.ledger.accounts.count()
        if account_count > HOT_KEY_ROWS.of(spark):
            tasks = (
                required_task_count(spark, account_count * len(period.days))
                or spark.sparkContext.defaultParallelism
            )
            self._buckets = BucketedTable(spark, "account_rk", tasks)
        try:
            yield
        finally:
            buckets, self._buckets, self._bucketed_days = self._buckets, None, None
            if buckets:
                buckets.close()

    def build(
        self, opening_day: date, period: Period, report_dates: Sequence[date]
    ) -> None:
        """Reset the balance mart, then build opening balances, turnover, daily balances and Form 101."""
        self.warehouse.create(MARTS)
        with self.sharing_shuffle(period):
            run_concurrently(
                self.warehouse.spark,
                partial(self.open_balances, opening_day),
                partial(self.fill_turnover, period),
            )
            self.fill_balances(period)
            self.fill_form101(report_dates)

    def extend(self, period: Period, report_dates: Sequence[date]) -> None:
        """Incrementally build turnover, daily balances and Form 101 from the preceding day's stored balances."""
        self.fill_turnover(period)
        self.fill_balances(period)
        self.fill_form101(report_dates)

    def open_balances(
        self, day: date, overlap: RateOverlapPolicy = RateOverlapPolicy.LATEST
    ) -> None:
        """Overwrite the entire balance mart with the source system's balances for ``day``."""
        with self.warehouse.log.step(f"opening account balances on {day}"):
            metadata = dict.fromkeys([_OPENED_ON, _FILLED_THROUGH], str(day))
            self.balances.overwrite(
                opening_balances(self.ledger, day, overlap), metadata
            )

    def reopen_balances(self) -> None:
        """Reload the opening day's balances from the source system, preserving later partitions."""
        day = self.opened_on
        with self.warehouse.log.step(f"opening account balances on {day}"):
            self.balances.replace(opening_balances(self.ledger, day), [day])

    def fill_turnover(
        self, period: Period, overlap: RateOverlapPolicy = RateOverlapPolicy.LATEST
    ) -> None:
        """Overwrite the period's turnover partitions, including days that no longer have postings."""
        self._store_turnover(self.ledger, period, period.days, overlap)

    def fill_turnover_days(
        self,
        days: Collection[date],
        overlap: RateOverlapPolicy = RateOverlapPolicy.LATEST,
    ) -> None:
        """Like ``fill_turnover``, but the days need not be consecutive."""
        if not days:
            return
        period = Period.spanning(days)
        ledger = self.ledger.with_table(
            POSTINGS, self.ledger.postings.filter(is_in_dates("oper_date", days))
        )
        self._store_turnover(ledger, period, days, overlap)

    def fill_balance_day(self, day: date) -> None:
        """Roll the previous day's stored balances forward using the stored turnover for ``day``."""
        period = Period.of_day(day)
        with self._step("account_balance_f", period):
            inputs = self.turnover.read([day]), self.balances.read([period.eve])
            self.balances.replace(
                roll_forward(self.ledger.accounts, *inputs, day),
                [day],
                self._filled(period),
            )

    def fill_balances(self, period: Period, metadata: dict | None = None) -> None:
        """Overwrite the period's balance partitions, starting from the preceding day's stored balances.

        Rates and account versions skipped because of overlaps are recorded in ``SKIPPED_VERSIONS``.
        """
        if not period.days:
            return
        with self._step("account_balance_f", period):
            previous_balances = self._like_buckets(self.balances.read([period.eve]))
            entries = balance_entries(
                self._stored_turnover(period.days), previous_balances, period
            )
            tasks = self._buckets.count if self._buckets else None
            balances_df = daily_balances(
                balance_spans(self.ledger.accounts, entries, period, tasks=tasks)
            )
            # Accounts are already evenly partitioned, so shuffle only to avoid writing many small files.
            is_small = self.ledger.accounts.count() <= HOT_KEY_ROWS.of(
                self.warehouse.spark
            )
            metadata = self._filled(period) | (metadata or {})
            run_concurrently(
                self.warehouse.spark,
                partial(
                    self.balances.replace,
                    balances_df,
                    period.days,
                    metadata,
                    shuffle=is_small,
                ),
                partial(self.list_passed_over, period),
            )

    def fill_form101(self, report_dates: Sequence[date]) -> None:
        """Overwrite the report for the month before each date, using the stored marts."""
        periods = _get_report_periods(report_dates)
        if not periods:
            return
        with self._step("f101_round_f", *periods):
            turnover = self._stored_turnover(
                {day for period in periods for day in period.days}
            )
            figures = account_figures(
                turnover, self.balances.read(balance_snapshot_dates(periods)), periods
            )
            self._store_reports(
                form101(self.ledger.accounts, self.ledger.chart, figures, periods),
                periods,
            )

    def backfill_form101(self, opening_day: date, report_dates: Sequence[date]) -> None:
        """Rebuild reports directly from the detail tables without persisting the daily marts."""
        periods = _get_report_periods(report_dates)
        if not periods:
            return
        marts = Marts.of(
            self.ledger,
            Period.after(opening_day, max(period.last for period in periods)),
        )
        with self._step("f101_round_f", *periods):
            self._store_reports(marts.form101(self.ledger.chart, periods), periods)

    def control_totals(self) -> DataFrame:
        """Return row counts and rouble totals per stored mart and day, for reconciling a run."""
        mart_dfs = [
            self.turnover.read().selectExpr(
                "'turnover' AS mart", "on_date", "debet_amount_rub AS amount"
            ),
            self.balances.read().selectExpr(
                "'balance' AS mart", "on_date", "balance_out_rub AS amount"
            ),
            self.reports.read().selectExpr(
                "'form101' AS mart", "to_date AS on_date", "balance_out_total AS amount"
            ),
        ]
        grouped = union_by_name(mart_dfs).groupBy("mart", "on_date")
        return grouped.agg(
            F.count("*").alias("row_count"), total("amount", "total_rub")
        )

    def stored_figures(self) -> DataFrame:
        """Return report rows with their four totals, unioned with the marts' daily row counts and rouble sums."""
        row_count = F.count("*").alias("row_count")
        turnover_aggs = (
            row_count,
            total("debet_amount_rub", "turn_deb"),
            total("credit_amount_rub", "turn_cre"),
        )
        reports = self.reports.read().selectExpr(
            "'form101' AS mart",
            "to_date AS on_date",
            *("chapter", "ledger_account", "characteristic", "1L AS row_count"),
            *(f"{figure}_total AS {figure}" for figure in FIGURES),
        )
        daily_totals = [
            table.read().groupBy(F.lit(name).alias("mart"), "on_date").agg(*aggs)
            for name, table, aggs in (
                ("turnover", self.turnover, turnover_aggs),
                (
                    "balance",
                    self.balances,
                    (row_count, total("balance_out_rub", "balance_out")),
                ),
            )
        ]
        return union_by_name([reports, *daily_totals])

    def list_passed_over(self, period: Period) -> None:
        """Record in ``SKIPPED_VERSIONS`` the versions skipped when building the period from the preceding day."""
        skipped_dfs = [
            find_superseded_intervals(
                self.ledger.table(spec), key, date_range
            ).selectExpr(
                f"DATE '{period.first}' AS from_date",
                f"DATE '{period.last}' AS to_date",
                f"'{spec.name}' AS table_name",
                f"{key} AS owner_rk",
                "*",
            )
            for spec, key, date_range in (
                (ACCOUNTS, "account_rk", period),
                (RATES, "currency_rk", Period(period.eve, period.last)),
            )
        ]
        self.warehouse.table(SKIPPED_VERSIONS).replace(
            union_by_name(skipped_dfs), [period]
        )

    def _store_turnover(
        self,
        ledger: Ledger,
        period: Period,
        days: Collection[date],
        overlap: RateOverlapPolicy,
    ) -> None:
        with self._step("account_turnover_f", period):
            if self._buckets and self._bucketed_days is None:
                ledger = ledger.with_table(
                    BALANCES, self._like_buckets(ledger.balances)
                )
                aggregate_daily = partial(
                    daily_sums_by_account, tasks=self._buckets.count
                )
                turnover_df = self._like_buckets(
                    account_turnover(ledger, period, overlap, aggregate_daily)
                )
                self.turnover.replace(
                    turnover_df, days, shuffle=False, buckets=self._buckets
                )
                self._bucketed_days = set(days)
            else:
                self.turnover.replace(account_turnover(ledger, period, overlap), days)
                if self._bucketed_days:
                    self._bucketed_days -= set(days)

    def _stored_turnover(self, days: Collection[date]) -> DataFrame:
        if not self._bucketed_days:
            return self.turnover.read(days)
        unbucketed_df = self._like_buckets(
            self.turnover.read(set(days) - self._bucketed_days)
        )
        return union_by_name(
            [
                unbucketed_df,
                self._buckets.read().filter(
                    is_in_dates("on_date", set(days) & self._bucketed_days)
                ),
            ]
        )

    def _like_buckets(self, df: DataFrame) -> DataFrame:
        return (
            deal(df, [self._buckets.key], self._buckets.count) if self._buckets else df
        )

    def _store_reports(self, df: DataFrame, periods: Sequence[Period]) -> None:
        self.reports.replace(
            df, periods, {str(period): "reported" for period in periods}
        )

    def _filled(self, period: Period) -> dict[str, str]:
        """Return the balance mart's watermark update for the period, or an empty dict if it does not advance."""
        watermark = self.balances.marks().get(_FILLED_THROUGH) or str(
            self.opened_on or ""
        )
        return (
            {_FILLED_THROUGH: str(period.last)}
            if str(period.eve) <= watermark < str(period.last)
            else {}
        )

    def _step(self, mart: str, *periods: Period) -> AbstractContextManager[None]:
        return self.warehouse.log.step(
            *(MART_STEP.format(mart=mart, period=period) for period in periods)
        )


def _get_report_periods(report_dates: Sequence[date]) -> list[Period]:
    return sorted(set(map(Period.reported_on, report_dates)))
