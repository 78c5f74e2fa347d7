"""Attribute changes in restated Form 101 figures to the source lines that caused them.

The delivery is applied one table at a time: accounts, chart, balances, rates, postings. Each
step's delta is attributed to that table's lines, so the deltas sum exactly to the total
restatement. A change that depends on two corrections is attributed to the later step.

Account and chart corrections reclassify figures between report rows. The other tables change
*entries*: an account's daily rouble turnover or its opening balance.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.accounts import ledger_number
from daybook.functions.money import apply_rate, needs_conversion, to_money, total
from daybook.ledger import Ledger
from daybook.operators.intervals import START, overlaps
from daybook.operators.sets import (
    changed_rows,
    changed_sums,
    union_snapshots,
    union_by_name,
)
from daybook.operators.skew import join_lookup
from daybook.parallel import run_concurrently
from daybook.periods import Period
from daybook.plans.balances import account_runs, entry_matches_version, opening_balances
from daybook.plans.form101 import (
    PERIOD,
    join_chart_of_accounts,
    reported_versions,
    versions_by_period,
    with_figures,
)
from daybook.plans.legs import legs
from daybook.plans.marts import Marts
from daybook.plans.rates import RATE_KEY, account_currencies, changed_rates
from daybook.plans.turnover import (
    ACCOUNT_DAY_KEY,
    POSTING_AMOUNT_COLUMNS,
    account_turnover,
    convert_at_daily_rates,
    rounding_adjustments,
    valued,
)
from daybook.schemas import (
    ACCOUNTS,
    BALANCES,
    CHART,
    FIGURES,
    POSTINGS,
    RATES,
    REPORT_ROW_KEY,
    TableSpec,
)
from daybook.storage.scratch import checkpoint, stage

_CAUSE_KEY = ["table_name", "line", "account_rk"]
_ENTRY_AMOUNTS = {
    name: f"{name}_rub" for name in (*POSTING_AMOUNT_COLUMNS, "balance_out")
}


class Restatement:
    """Compare the ledger ``before`` and ``after`` a delivery, given its accepted ``source_lines`` by table name.

    Reports cover ``months``, with opening balances taken from the day before ``period``.
    """

    def __init__(
        self,
        before: Ledger,
        after: Ledger,
        source_lines: Mapping[str, DataFrame],
        period: Period,
        months: Sequence[Period],
    ) -> None:
        self.before = before
        self.after = after
        self.period = period
        self.months = months
        self._lines = {
            name: df.withColumns(
                {"table_name": F.lit(name), "line": F.struct("file_id", "line_no")}
            )
            for name, df in source_lines.items()
        }
        self._turnover = stage(account_turnover(before, period))

    def explain(self) -> DataFrame:
        """Return the change in each of the four figures per report row, source line and account.

        If several lines changed one account's versions, or one ledger account's chart rows,
        the change is attributed to the last of them.
        """
        steps = (
            self._by_accounts,
            self._by_chart,
            self._by_balances,
            self._by_rates,
            self._by_postings,
        )
        account_deltas, chart_deltas, *entry_deltas = run_concurrently(
            self._turnover.sparkSession, *steps
        )
        return (
            union_by_name(
                [
                    account_deltas,
                    chart_deltas,
                    self._in_reports(union_by_name(entry_deltas)),
                ]
            )
            .groupBy(
                *REPORT_ROW_KEY,
                "table_name",
                "line.file_id",
                "line.line_no",
                "account_rk",
            )
            .agg(*(total(figure, f"{figure}_change") for figure in FIGURES))
            .filter(" OR ".join(f"{figure}_change <> 0" for figure in FIGURES))
        )

    def _by_accounts(self) -> DataFrame:
        changed_versions = changed_rows(
            self.before.accounts, self.after.accounts
        ).filter(overlaps(self.period))
        causes = self._last_changing_line("account_rk", ACCOUNTS, changed_versions)
        turnover = self._turnover_of(causes)
        old, new = (
            join_chart_of_accounts(
                self._reported(ledger.accounts.join(causes, "account_rk"), turnover),
                self.before.chart,
            )
            for ledger in (self.before, self.after)
        )
        return checkpoint(
            _diff_amounts(old, new, [*REPORT_ROW_KEY, *_CAUSE_KEY], FIGURES)
        )

    def _by_chart(self) -> DataFrame:
        charts = self.before.chart, self.after.chart
        chapter_mappings = (
            chart.selectExpr(*CHART.key, "ledger_account AS ledger", "chapter")
            for chart in charts
        )
        causes = self._last_changing_line(
            "ledger", CHART, changed_rows(*chapter_mappings)
        )
        accounts = join_lookup(
            self.after.accounts.withColumn("ledger", ledger_number()),
            causes,
            ["ledger"],
        )
        affected_accounts = accounts.filter("line IS NOT NULL")
        versions = self._reported(
            accounts.join(affected_accounts, "account_rk", "left_semi"),
            self._turnover_of(affected_accounts),
        )
        versions = checkpoint(versions.filter("line IS NOT NULL"))
        old, new = (join_chart_of_accounts(versions, chart) for chart in charts)
        return _diff_amounts(old, new, [*REPORT_ROW_KEY, *_CAUSE_KEY], FIGURES)

    def _by_balances(self) -> DataFrame:
        """Compute deltas from snapshots: one can change the opening balance and, if it is the latest, the account currency."""
        ledgers = self.before, self.before.with_table(BALANCES, self.after.balances)
        turnover = self._turnover_of(
            changed_rows(*(account_currencies(ledger.balances) for ledger in ledgers))
        )
        old, new = (
            union_by_name(
                [
                    valued(turnover, ledger, self.period),
                    opening_balances(ledger, self.period.eve),
                ]
            )
            for ledger in ledgers
        )
        last_snapshots = self.after.balances.groupBy("account_rk").agg(
            F.max("on_date").alias("last_snapshot")
        )
        return checkpoint(
            _diff_amounts(old, new, ACCOUNT_DAY_KEY, list(_ENTRY_AMOUNTS.values()))
            .join(last_snapshots, "account_rk")
            .withColumn(
                "snapshot",
                F.expr(
                    f"IF(on_date = DATE '{self.period.eve}', on_date, last_snapshot)"
                ),
            )
            .join(
                self._last_lines(BALANCES).withColumnRenamed("on_date", "snapshot"),
                ["account_rk", "snapshot"],
            )
        )

    def _by_rates(self) -> DataFrame:
        balances = self.after.balances
        opening_day = self.period.eve
        rate_changes = changed_rates(
            self.before.rates, self.after.rates, Period(opening_day, self.period.last)
        )
        source_lines = self._last_lines(RATES).withColumnRenamed(START, "rate_date")
        causes = checkpoint(
            rate_changes.join(source_lines, ["currency_rk", "rate_date"])
        )
        turnover = self._turnover.join(account_currencies(balances), "account_rk")
        entries = union_by_name(
            [turnover, balances.filter(F.col("on_date") == opening_day)]
        )
        deltas = {
            rouble_col: to_money(
                apply_rate(amount_col, "new_rate") - apply_rate(amount_col, "old_rate")
            )
            for amount_col, rouble_col in _ENTRY_AMOUNTS.items()
        }
        return checkpoint(
            join_lookup(entries, causes, RATE_KEY, "inner").withColumns(deltas)
        )

    def _by_postings(self) -> DataFrame:
        """Convert new legs at daily rates, attributing each account-day's rounding adjustment to its last line."""
        new_legs = legs(
            self._lines[POSTINGS.name].filter(self.period.holds("oper_date")),
            "table_name",
            "line",
        )
        new_legs = join_lookup(
            new_legs, account_currencies(self.after.balances), ["account_rk"]
        )
        new_legs = checkpoint(
            convert_at_daily_rates(new_legs, self.after.rates, self.period)
        )
        converted_legs = new_legs.filter(needs_conversion())
        last_lines = converted_legs.groupBy(*ACCOUNT_DAY_KEY, "table_name").agg(
            F.max("line").alias("line")
        )
        adjustments = rounding_adjustments(
            self._turnover_of(converted_legs), converted_legs
        ).join(last_lines, ACCOUNT_DAY_KEY)
        return union_by_name([new_legs, checkpoint(adjustments)])

    def _in_reports(self, entry_deltas: DataFrame) -> DataFrame:
        """Map entry deltas to report rows using the updated accounts and chart."""
        accounts = self.after.accounts
        version_count = self.after.accounts.count()
        entry_deltas = join_lookup(
            entry_deltas.select(*_CAUSE_KEY, "on_date", *_ENTRY_AMOUNTS.values()),
            account_runs(accounts, self.period),
            ["account_rk"],
            size=2 * version_count,
            where=entry_matches_version(self.period),
        )
        figures = with_figures(entry_deltas, self.period.eve, self.months).select(
            *PERIOD, *_CAUSE_KEY, *FIGURES
        )
        versions = versions_by_period(accounts, self.months)
        figures_by_version = join_lookup(
            figures,
            versions,
            [*PERIOD, "account_rk"],
            "inner",
            size=version_count * len(self.months),
        )
        return join_chart_of_accounts(figures_by_version, self.after.chart).select(
            *REPORT_ROW_KEY, *_CAUSE_KEY, *FIGURES
        )

    def _reported(self, accounts: DataFrame, turnover: DataFrame) -> DataFrame:
        """Return the reported versions of ``accounts``, with figures based on the original opening balances."""
        marts = Marts(
            self.period,
            accounts,
            opening_balances(self.before, self.period.eve),
            turnover,
        )
        return reported_versions(accounts, marts.figures(self.months), self.months)

    def _turnover_of(self, accounts: DataFrame) -> DataFrame:
        account_keys = checkpoint(accounts.select("account_rk").distinct())
        return join_lookup(self._turnover, account_keys, ["account_rk"], "left_semi")

    def _last_lines(self, spec: TableSpec) -> DataFrame:
        """Return the last source line for each key of a table."""
        return (
            self._lines[spec.name]
            .groupBy(*spec.key, "table_name")
            .agg(F.max("line").alias("line"))
        )

    def _last_changing_line(
        self, group_key: str, spec: TableSpec, changes: DataFrame
    ) -> DataFrame:
        source_lines = changes.join(self._last_lines(spec), list(spec.key))
        return checkpoint(
            source_lines.groupBy(group_key, "table_name").agg(
                F.max("line").alias("line")
            )
        )


def _diff_amounts(
    old: DataFrame, new: DataFrame, keys: Sequence[str], amount_cols: Sequence[str]
) -> DataFrame:
    return changed_sums(
        union_snapshots(old, new), keys, {name: name for name in amount_cols}
    ).drop("change")
