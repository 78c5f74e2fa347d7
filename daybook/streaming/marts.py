"""Incrementally update turnover, closing balances and Form 101 as postings arrive.

The other ledger tables are assumed to be static while a stream runs. Rouble amounts are always
based on the full account-day total, so rounding does not depend on micro-batch boundaries.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import needs_conversion, totals
from daybook.ledger import Ledger
from daybook.operators.sets import union_snapshots, union_by_name
from daybook.operators.skew import SemiJoinFilter
from daybook.periods import Period
from daybook.plans.balances import opening_balances
from daybook.plans.marts import Marts
from daybook.plans.rates import account_currencies
from daybook.plans.turnover import (
    ACCOUNT_DAY_KEY,
    POSTING_AMOUNT_COLUMNS,
    convert_at_daily_rates,
    daily_sums,
    rounding_adjustments,
)
from daybook.schemas import (
    BALANCE_MART,
    FORM101,
    REPORT_ROW_KEY,
    TURNOVER_MART,
    TableSpec,
)
from daybook.storage.scratch import checkpoint
from daybook.storage.warehouse import Warehouse
from daybook.streaming.consumer import MicroBatch, Consumer, stage_sorted_by_account

CLOSING_BALANCES = BALANCE_MART.like(
    "dm_closing_balance_f",
    key=tuple(ACCOUNT_DAY_KEY),
    partition_by=(),
    sort_by=("account_rk",),
)
RUNNING_FORM101 = FORM101.like("dm_f101_running_f", key=REPORT_ROW_KEY, partition_by=())


class TurnoverConsumer(Consumer):
    """Maintains a table with the turnover mart's schema, converting sums to roubles without rescanning snapshots."""

    def __init__(self, ledger: Ledger, warehouse: Warehouse, spec: TableSpec) -> None:
        super().__init__(
            warehouse, warehouse.table(replace(spec, sort_by=("account_rk",)))
        )
        self.ledger = ledger

    def valued(
        self, sums_df: DataFrame, account_filter: SemiJoinFilter, period: Period
    ) -> DataFrame:
        return convert_at_daily_rates(
            sums_df.join(account_filter(self._currencies), "account_rk", "left"),
            self.ledger.rates,
            period,
        )

    @cached_property
    def _currencies(self) -> DataFrame:
        return stage_sorted_by_account(account_currencies(self.ledger.balances))


class TurnoverStream(TurnoverConsumer):
    """Merges each batch into the turnover mart, upserting only the affected account-days."""

    name = "turnover"

    def __init__(self, ledger: Ledger, warehouse: Warehouse) -> None:
        super().__init__(ledger, warehouse, TURNOVER_MART)

    def apply(self, batch: MicroBatch) -> None:
        delta_df = checkpoint(daily_sums(batch.rows))
        sums_df = (
            union_snapshots(self.stored_like(delta_df), delta_df)
            .groupBy(*ACCOUNT_DAY_KEY)
            .agg(
                *totals(*POSTING_AMOUNT_COLUMNS),
                F.expr("any(is_new) AS is_posted"),
                F.expr("every(is_new) AS is_first"),
            )
            .filter("is_posted")
        )
        turnover_df = self.valued(
            sums_df,
            SemiJoinFilter(delta_df, "account_rk"),
            Period.covering(delta_df, "on_date"),
        )
        self.table.revise(
            turnover_df, ACCOUNT_DAY_KEY, batch.marks, added=F.col("is_first")
        )


class RunningTotalsConsumer(TurnoverConsumer):
    """Maintains an aggregate table, ``totals``, that ``compute`` derives from a period's marts.

    The aggregates are linear in turnover, so the table is initialized from the opening balances and
    each batch adds the result of ``compute`` on its own turnover. History is never recomputed.
    The only other state is the converted account-day sums so far, needed for rounding adjustments.
    """

    def __init__(
        self, ledger: Ledger, warehouse: Warehouse, spec: TableSpec, period: Period
    ) -> None:
        super().__init__(
            ledger,
            warehouse,
            TURNOVER_MART.like(f"{self.name}_converted", namespace="state"),
        )
        self.totals = warehouse.table(spec)
        self.period = period

    @abstractmethod
    def compute(self, marts: Marts) -> DataFrame: ...

    @abstractmethod
    def add(
        self, delta_df: DataFrame, account_filter: SemiJoinFilter, marks: dict
    ) -> None:
        """Add ``delta_df`` to the totals and commit. ``account_filter`` selects the batch's accounts."""

    def prepare(self) -> None:
        if not self.totals.exists():
            opening_df = opening_balances(self.ledger, self.period.eve)
            initial_marts = Marts(
                self.period,
                self.ledger.accounts,
                opening_df,
                TURNOVER_MART.empty(self.warehouse.spark),
            )
            self.totals.overwrite(self.compute(initial_marts))

    def apply(self, batch: MicroBatch) -> None:
        sums_df = checkpoint(
            daily_sums(batch.rows.filter(self.period.holds("oper_date")))
        )
        account_filter = SemiJoinFilter(sums_df, "account_rk")
        sums_df = checkpoint(self.valued(sums_df, account_filter, self.period))
        converted_df = sums_df.filter(needs_conversion())
        if not batch.is_in(self.totals):
            adjustments_df = rounding_adjustments(
                self.stored_like(converted_df), converted_df
            )
            turnover_df = TURNOVER_MART.conform(
                union_by_name([sums_df, adjustments_df])
            )
            delta_marts = Marts(
                self.period,
                account_filter(self._accounts),
                BALANCE_MART.empty(self.warehouse.spark),
                turnover_df,
            )
            self.add(self.compute(delta_marts), account_filter, batch.marks)
        self.table.append(converted_df, batch.marks)

    def summed(self, existing_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        # Do not coalesce to zero: a balance of unknown type must stay null.
        sum_exprs = (
            F.expr(f"sum({name}) AS {name}") for name in self.totals.spec.value_columns
        )
        return (
            existing_df.unionByName(delta_df)
            .groupBy(*self.totals.spec.key)
            .agg(*sum_exprs)
        )

    @cached_property
    def _accounts(self) -> DataFrame:
        return stage_sorted_by_account(self.ledger.accounts)


class BalanceStream(RunningTotalsConsumer):
    """Maintains the closing balance of every account that is valid on the period's last day."""

    name = "closing_balances"

    def __init__(self, ledger: Ledger, warehouse: Warehouse, period: Period) -> None:
        super().__init__(ledger, warehouse, CLOSING_BALANCES, period)

    def compute(self, marts: Marts) -> DataFrame:
        return marts.balances([self.period.last])

    def add(
        self, delta_df: DataFrame, account_filter: SemiJoinFilter, marks: dict
    ) -> None:
        self.totals.revise(
            self.summed(self.totals.read(narrow=account_filter), delta_df),
            ACCOUNT_DAY_KEY,
            marks,
        )
        self.totals.compact()


class Form101Stream(RunningTotalsConsumer):
    """Maintains Form 101 for the given months of the period. A late posting restates its month and later ones."""

    name = "form101"

    def __init__(
        self,
        ledger: Ledger,
        warehouse: Warehouse,
        period: Period,
        months: Sequence[Period],
    ) -> None:
        super().__init__(ledger, warehouse, RUNNING_FORM101, period)
        self.months = months

    def compute(self, marts: Marts) -> DataFrame:
        return marts.form101(self.ledger.chart, self.months)

    def add(
        self, delta_df: DataFrame, account_filter: SemiJoinFilter, marks: dict
    ) -> None:
        """Overwrite the full report, which stays small because it is aggregated by ledger account."""
        self.totals.overwrite(self.summed(self.totals.read(), delta_df), marks)
