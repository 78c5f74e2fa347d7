"""Test that the marts of a large ledger share a single shuffle by account."""

import re

from daybook.jobs.marts import MartBuilder
from daybook.plans.balances import daily_balances
from daybook.plans.marts import Marts
from daybook.quarter import FEBRUARY, JANUARY, OPENING_DAY
from daybook.schemas import ACCOUNTS, BALANCE_MART, POSTINGS
from daybook.storage.warehouse import Warehouse
from tests import worked_example
from tests.building import jan, make_ledger, parse_rows
from tests.comparing import assert_same_rows, collect_rows


def test_balances_read_bucketed_turnover_without_reshuffling(
    spark, cramped, tmp_path, capsys
):
    tables = worked_example.TABLES | {
        POSTINGS: parse_rows(POSTINGS, worked_example.TABLES[POSTINGS]) * 5
    }
    # Add synthetic accounts with no postings to trigger the large-ledger code path.
    idle_accounts = "\n".join(
        f"2018-01-01;2018-12-31;{key};30102;А;10;810" for key in range(100, 120)
    )
    tables[ACCOUNTS] = parse_rows(ACCOUNTS, tables[ACCOUNTS]) + parse_rows(
        ACCOUNTS, idle_accounts
    )
    builder = MartBuilder(
        make_ledger(cramped, tables), Warehouse(cramped, tmp_path / "ware house")
    )
    original_replace = builder.balances.replace

    def explain_and_replace(df, *args, **kwargs):
        BALANCE_MART.conform(df).explain("formatted")
        original_replace(df, *args, **kwargs)

    builder.balances.replace = explain_and_replace
    builder.build(OPENING_DAY, JANUARY, [])
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and not re.search(
        r"\) Exchange\nInput .*net_debit", plan
    )

    with builder.sharing_shuffle(JANUARY):
        builder.fill_turnover_days([jan(9)])
        builder.fill_balances(JANUARY)
        builder.fill_form101([FEBRUARY.first])

    expected = Marts.of(ledger := make_ledger(spark, tables), JANUARY)
    assert_same_rows(
        collect_rows(builder.turnover.read()), collect_rows(expected.turnover)
    )
    expected_balances_df = BALANCE_MART.conform(daily_balances(expected.spans()))
    assert_same_rows(
        collect_rows(builder.balances.read(JANUARY.days)),
        collect_rows(expected_balances_df),
    )
    assert_same_rows(
        collect_rows(builder.reports.read()),
        collect_rows(expected.form101(ledger.chart, [JANUARY])),
    )
