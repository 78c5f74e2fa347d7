"""Test edge cases in reports, controls and analytics using synthetic data and hand-calculated results."""

from decimal import Decimal

import pytest

from daybook.catalog import get_all_queries
from daybook.schemas import ACCOUNTS, BALANCES, CHART, RATES, RECEIVED_POSTINGS
from daybook.sources.archive import REPORT_LINES
from daybook.storage.audit_log import ETL_LOG
from tests.awkward import write_tables
from tests.building import parse_rows

# Input tables and expected rows for each query, as semicolon-separated fields. An empty field is null.
CASES = {
    # The closing balance of 150 comprises the latest 10, 20 and 30 (on bucket boundaries) and 90 of the opening 100.
    "balance_ageing": (
        {
            ACCOUNTS: "2018-03-31;2018-03-31;1;30102;А;10;810\n2018-01-01;2018-12-31;2;30102;А;10;810",
            BALANCES: "2017-12-31;1;10;100",
            RECEIVED_POSTINGS: """
                2018-01-01;2;1;30;30;2018-04-01
                2018-02-10;1;2;10;10;2018-04-01
                2018-03-01;2;1;20;20;2018-04-01
                2018-03-02;2;1;25;25;2018-04-01
                2018-03-02;1;2;15;15;2018-04-01
                2018-04-01;2;1;99;99;2018-04-01""",
        },
        "1;150;10;20;30;90;2017-12-31",
    ),
    # Legs with the same sort key share a running balance, and a null amount leaves it unchanged.
    # An unknown account has a null balance.
    "account_statement": (
        {
            ACCOUNTS: "2017-01-01;2050-12-31;1;30102;А;10;810\n2019-01-01;2019-01-02;1;30102;П;10;810",
            BALANCES: "2017-12-31;1;10;100",
            RECEIVED_POSTINGS: """
                2017-12-31;9;1;50;50;2018-01-01
                2018-01-02;1;1;7;4;2018-01-09
                2018-01-03;9;1;5;;2018-01-03""",
        },
        """
        1;2018-01-02;2018-01-09 00:00:00;C;1;7;103
        1;2018-01-02;2018-01-09 00:00:00;D;1;4;103
        1;2018-01-03;2018-01-03 00:00:00;D;9;;103
        9;2018-01-03;2018-01-03 00:00:00;C;1;5;""",
    ),
    # Line 4's carry-forward is checked against line 3, the later of the two July rows.
    # Line 5 is a passive account, so debits reduce its balance. File 2 is rejected.
    "report_file_checks": (
        {
            REPORT_LINES: """
                1;1;5;from_date,to_date,characteristic,balance_in_total,turn_deb_total,balance_out_rub,balance_out_total
                1;2;5;2017-07-01,2017-07-31,,,,1,1
                1;3;5;2017-07-01,2017-07-31,,,,2,2
                1;4;5;2017-08-01,2017-08-31,,7,,,
                1;5;5;2017-08-01,2017-08-31,П,,3,3,3
                2;1;5;balance_in_total
                2;2;5;1
                2;3;5;one""",
        },
        "1;4;balance_in;7\n1;4;carry;5\n1;5;turn_deb;3\n1;5;equation;6",
    ),
    # Account 1's rate is valid, then null, then missing. Account 2 has no snapshot, and account 3 is in roubles.
    "default_rate_exposure": (
        {
            ACCOUNTS: """
                2018-01-01;2018-12-31;1;30102;А;20;840
                2018-01-09;2018-01-09;2;30102;А;30;978
                2018-01-01;2018-12-31;3;30102;А;10;643""",
            BALANCES: "2017-12-31;1;20",
            RATES: "2018-01-01;2018-01-10;20;50\n2018-01-10;2018-01-10;20;\n2018-01-11;;20;60",
            RECEIVED_POSTINGS: """
                2018-01-09;2;1;1;1;2018-01-09
                2018-01-10;1;1;2;3;2018-01-10
                2018-01-11;3;1;4;4;2018-01-11""",
        },
        """
        2018-01-09;2;30;no_currency;;1;
        2018-01-10;1;20;null_rate;50;5;250
        2018-01-11;1;20;no_rate;60;4;240""",
    ),
    # No account holds the currency on 3 January, so on the 4th the daily change is null and the balance resets to 0.
    "currency_position": (
        {
            ACCOUNTS: """
                2018-01-01;2018-01-02;1;30102;А;20;840
                2018-01-04;2018-01-04;1;30102;А;20;840
                2018-01-01;2018-01-01;2;40702;П;20;840
                2018-01-02;2018-01-02;3;40702;A;20;840""",
            BALANCES: "2017-12-31;1;20;100\n2017-12-31;2;20;-30",
            RECEIVED_POSTINGS: "2018-01-02;3;1;5;5;2018-01-02",
        },
        "2018-01-01;20;100;-30;130;;0\n2018-01-02;20;105;0;105;-25;1\n2018-01-04;20;0;0;0;;0",
    ),
    # A reversal matches after seven days but not eight. Opposite postings on the same day reverse each other.
    # The amounts must be swapped as well as the accounts.
    "reversed_postings": (
        {RECEIVED_POSTINGS: """
                2018-01-24;1;2;5;6;2018-04-01
                2018-01-25;1;2;5;6;2018-04-01
                2018-01-25;1;2;5;6;2018-04-02
                2018-01-26;2;1;5;6;2018-04-01
                2018-02-01;2;1;6;5;2018-04-01
                2018-03-01;3;4;1;1;2018-04-01
                2018-03-01;4;3;1;1;2018-04-01
                2018-03-01;5;5;1;1;2018-04-01"""},
        """
        2018-01-25;1;2;5;6;2018-02-01;True
        2018-03-01;3;4;1;1;2018-03-01;False
        2018-03-01;4;3;1;1;2018-03-01;False""",
    ),
    # A second start event leaves the first run unfinished, a second end event is ignored,
    # and durations can be negative.
    "log_step_runs": (
        {ETL_LOG: """
                1;End load;2018-01-01T09:00
                2;Start load;2018-01-01T10:00
                3;load   has started;2018-01-01T11:00:01
                4;end load;2018-01-01T11:00
                5;load successfully completed;2018-01-01T11:00
                6;End load;2018-01-01T12:00
                7;Start Load;
                8;End Load;2018-01-01T12:00"""},
        "2;load;2018-01-01 10:00:00;False;;\n3;load;2018-01-01 11:00:01;True;5;-1000000\n7;Load;;True;8;",
    ),
    # The third rate version splits the second, which therefore overrides the first in two separate intervals.
    # A version with a null end date overrides nothing.
    "passed_over_versions": (
        {
            RATES: "2017-12-01;2018-01-08;20;1\n2017-12-20;2018-01-10;20;1\n2018-01-03;2018-01-04;20\n2018-01-06;;20;1"
        },
        """
        md_exchange_rate_d;20;2017-12-01;2018-01-08;2017-12-20;2017-12-31;2018-01-02
        md_exchange_rate_d;20;2017-12-01;2018-01-08;2018-01-03;2018-01-03;2018-01-04
        md_exchange_rate_d;20;2017-12-01;2018-01-08;2017-12-20;2018-01-05;2018-01-08
        md_exchange_rate_d;20;2017-12-20;2018-01-10;2018-01-03;2018-01-03;2018-01-04""",
    ),
    # The account is renumbered in February to a ledger account with two chart-of-accounts rows.
    # It is counted under both numbers that month.
    "form101_carry_breaks": (
        {
            ACCOUNTS: "2018-01-01;2018-02-10;1;30102;А;10;810\n2018-02-11;2018-12-31;1;40702;А;10;810",
            BALANCES: "2017-12-31;1;10;100",
            CHART: "А;;;;;407;;40702;;;;;;;;;;;2014-01-01\nА;;;;;407;;40702;;;;;;;;;;;2016-01-01",
            RECEIVED_POSTINGS: "2018-02-20;9;1;5;5;2018-02-20",
        },
        "2018-02-01;А;40702;А;1;0;2;100;200\n2018-03-01;;30102;А;1;1;0;105;-105",
    ),
}


def cell(value: object) -> str:
    return (
        ""
        if value is None
        else (
            format(value.normalize(), "f") if isinstance(value, Decimal) else str(value)
        )
    )


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    tables, expected = CASES[name]
    write_tables(
        tmp_path, {spec.name: parse_rows(spec, rows) for spec, rows in tables.items()}
    )
    actual = get_all_queries()[name](spark, str(tmp_path)).collect()
    assert sorted(";".join(map(cell, row)) for row in actual) == sorted(
        map(str.strip, expected.strip().splitlines())
    )
