"""Tests for the turnover, balance and Form 101 marts: the worked example, reruns and edge cases."""

from datetime import date
from decimal import Decimal

import pytest

from daybook.jobs import queries, resumable
from daybook.jobs.marts import SKIPPED_VERSIONS, MartBuilder
from daybook.ledger import Ledger
from daybook.periods import Period
from daybook.plans.balances import daily_balances
from daybook.plans.marts import Marts
from daybook.plans.rates import RateOverlapPolicy
from daybook.plans.turnover import account_turnover
from daybook.quarter import FEBRUARY, JANUARY, OPENING_DAY
from daybook.schemas import ACCOUNTS, BALANCE_MART, BALANCES, POSTINGS, RATES
from daybook.storage.warehouse import Warehouse
from tests import worked_example
from tests.building import jan, make_ledger
from tests.comparing import assert_same_rows, collect_rows
from tests.stopping import stopped_before_commit

TWO_RATE_TABLES = {
    ACCOUNTS: "2018-01-01;2018-12-31;1;30102;А;20;840\n2018-01-02;2018-01-02;1;30102;А;20;840",
    BALANCES: "2017-11-30;1;20;0",
    POSTINGS: "2018-01-02;9;1;10;10",
    RATES: "2018-01-01;2018-01-05;20;50\n2018-01-02;2018-01-02;20;60",
}


@pytest.fixture(scope="module")
def example(spark) -> Ledger:
    return make_ledger(spark, worked_example.TABLES)


def test_build_is_idempotent_and_matches_worked_example(example, warehouse):
    builder = MartBuilder(example, warehouse)
    for _ in range(2):
        builder.build(OPENING_DAY, JANUARY, [FEBRUARY.first])

    assert_same_rows(
        collect_rows(builder.turnover.read()), worked_example.EXPECTED_TURNOVER
    )
    assert_same_rows(
        collect_rows(builder.balances.read()), worked_example.EXPECTED_DAILY_BALANCES
    )
    assert_same_rows(
        collect_rows(builder.reports.read()), worked_example.EXPECTED_REPORT
    )


def test_report_without_materialized_marts_matches_worked_example(example):
    assert_same_rows(
        collect_rows(Marts.of(example, JANUARY).form101(example.chart, [JANUARY])),
        worked_example.EXPECTED_REPORT,
    )


def test_incremental_build_matches_full_period_build(example, warehouse):
    builder = MartBuilder(example, warehouse)
    builder.open_balances(OPENING_DAY)
    builder.fill_turnover(JANUARY)
    builder.fill_balances(Period(jan(1), jan(8)))
    for day in (jan(9), jan(10), jan(11)):
        builder.fill_balance_day(day)
    builder.fill_balances(Period(jan(12), jan(31)))
    builder.fill_turnover(Period(jan(31), jan(1)))
    builder.fill_balances(Period(jan(31), jan(1)))

    assert_same_rows(
        collect_rows(builder.turnover.read()), worked_example.EXPECTED_TURNOVER
    )
    assert_same_rows(
        collect_rows(builder.balances.read()), worked_example.EXPECTED_DAILY_BALANCES
    )


def test_rerun_clears_turnover_for_day_with_no_remaining_postings(example, warehouse):
    MartBuilder(example, warehouse).fill_turnover(JANUARY)
    builder = MartBuilder(
        example.with_table(POSTINGS, example.postings.limit(0)), warehouse
    )
    builder.fill_turnover(Period.of_day(jan(9)))

    assert_same_rows(
        collect_rows(builder.turnover.read()),
        [row for row in worked_example.EXPECTED_TURNOVER if row[0] != jan(9)],
    )


def test_balance_carries_forward_on_account_type_change_and_resets_on_unknown_type(
    spark,
):
    ledger = make_ledger(
        spark,
        {
            ACCOUNTS: """
                2018-01-01;2018-01-04;1;30102;А;10;810
                2018-01-02;2018-01-02;1;30102;П;10;810
                2018-01-03;2018-01-03;1;30102;?;10;810
                2018-01-02;2018-01-04;2;30102;П;10;810""",
            BALANCES: "2017-12-31;1;10;100\n2017-12-31;2;10;100",
            POSTINGS: "\n".join(
                f"2018-01-0{day};2;1;{day};{day}" for day in (1, 2, 3, 4)
            ),
        },
    )
    marts = Marts.of(ledger, Period(jan(1), jan(4)))
    expected = [(jan(1), 1, 101), (jan(2), 1, 99), (jan(3), 1, None), (jan(4), 1, 4)]
    expected += [(jan(2), 2, 2), (jan(3), 2, 5), (jan(4), 2, 9)]

    for balances_df in (
        daily_balances(marts.spans()),
        marts.balances(marts.period.days),
    ):
        assert_same_rows(
            collect_rows(balances_df.select("on_date", "account_rk", "balance_out")),
            expected,
        )


def test_skipped_overlapping_versions_are_reported(spark, warehouse):
    builder = MartBuilder(make_ledger(spark, TWO_RATE_TABLES), warehouse)
    builder.build(OPENING_DAY, Period(jan(1), jan(3)), [])

    assert collect_rows(builder.balances.read([jan(3)])) == [(jan(3), 1, 10, 600)]
    assert_same_rows(
        collect_rows(
            warehouse.table(SKIPPED_VERSIONS)
            .read()
            .drop("from_date", "to_date", "data_actual_end_date")
        ),
        [
            ("md_account_d", 1, jan(1), *[jan(2)] * 3),
            ("md_exchange_rate_d", 20, jan(1), *[jan(2)] * 3),
        ],
    )


def test_fill_balances_raises_on_duplicate_turnover_keys(spark, warehouse):
    builder = MartBuilder(make_ledger(spark, TWO_RATE_TABLES), warehouse)
    builder.fill_turnover(JANUARY, RateOverlapPolicy.REPEAT)

    with pytest.raises(Exception, match="repeated mart rows"):
        builder.fill_balances(JANUARY)
    assert builder.balances.read().isEmpty()


def test_rouble_conversion_rounds_half_away_from_zero_and_raises_on_overflow(spark):
    def compute_turnover(amount: str, rate: str):
        tables = {
            BALANCES: "2017-12-31;1;20",
            RATES: f"2018-01-01;2018-01-01;20;{rate}",
        }
        ledger = make_ledger(
            spark, tables | {POSTINGS: f"2018-01-01;1;1;{amount};-{amount}"}
        )
        return collect_rows(
            account_turnover(ledger, JANUARY).select(
                "credit_amount_rub", "debet_amount_rub"
            )
        )

    assert compute_turnover("0.00000001", "0.5") == [
        (Decimal("0.00000001"), Decimal("-0.00000001"))
    ]
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        compute_turnover("500000000000000", "2")


@pytest.mark.parametrize(
    ("report_date", "first"),
    [
        (date(2018, 2, 1), date(2018, 1, 1)),
        (date(2018, 1, 15), date(2017, 12, 15)),
        (date(2018, 3, 31), date(2018, 2, 28)),
        (date(2020, 3, 30), date(2020, 2, 29)),
    ],
)
def test_report_period_covers_month_before_report_date(report_date, first):
    period = Period.reported_on(report_date)
    assert (period.first, (report_date - period.last).days) == (first, 1)


def test_interrupted_build_resumes_after_last_committed_day(example, warehouse):
    with stopped_before_commit(warehouse.table(BALANCE_MART), after=2):
        resumable.build_balances(
            MartBuilder(example, warehouse), JANUARY, days_per_commit=10
        )
    builder = MartBuilder(example, Warehouse(warehouse.spark, warehouse.root))
    committed_files = set(builder.balances.read().inputFiles())
    resumable.build_balances(builder, JANUARY)

    assert_same_rows(
        collect_rows(builder.balances.read()), worked_example.EXPECTED_DAILY_BALANCES
    )
    assert committed_files < set(builder.balances.read().inputFiles())
    assert {
        (row.on_date > jan(10), row.run_no)
        for row in resumable.build_progress_report(builder).collect()
    } == {
        (False, 1),
        (True, 2),
    }


def test_audit_log_records_start_and_end_for_each_mart(spark, awkward_dir):
    log_rows = queries.audit_log(spark, awkward_dir).orderBy("position").collect()

    assert [(row.position, row.log_info) for row in log_rows] == list(
        enumerate(
            (
                f"{event} calculating Data Mart: {mart}. For the period: 2018-01-01 to 2018-01-31"
                for mart in ("account_turnover_f", "account_balance_f", "f101_round_f")
                for event in ("Start", "End")
            ),
            start=1,
        )
    )
    assert all(
        a.log_id < b.log_id and a.log_date_time <= b.log_date_time
        for a, b in zip(log_rows, log_rows[1:])
    )
