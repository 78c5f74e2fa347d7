"""Test data for seven synthetic accounts in January 2018, with hand-calculated expected marts.

1  active, roubles; no exchange rate; duplicate postings; a self-posting with a null amount on one leg
2  foreign currency; postings on both rate interval boundaries; a rate with a null end date is ignored; no revaluation
3  passive; a validity gap resets the balance; counted twice in the report because it has two versions
4  foreign currency but no balance snapshot, so the rate defaults to 1; not in the chart of accounts, so no chapter
5  account type is a Latin A rather than Cyrillic, so its balance is null
6  closed mid-month, so its reported closing balance is 0
9  has postings but is missing from the account table
"""

from datetime import date
from decimal import Decimal

from daybook.periods import Period
from daybook.schemas import ACCOUNTS, BALANCES, CHART, POSTINGS, RATES, TURNOVER_MART
from tests.building import jan, parse_rows

TABLES = {
    ACCOUNTS: """
        2018-01-01;2018-12-31;1;30102810000000000001;А;10;810
        2018-01-01;2018-12-31;2;30102840000000000002;А;20;840
        2018-01-01;2018-01-10;3;40702643000000000003;П;11;643
        2018-01-20;2018-12-31;3;40702643000000000003;П;11;643
        2018-01-01;2018-12-31;4;40817840000000000004;П;20;840
        2018-01-01;2018-12-31;5;30102810000000000005;A;10;810
        2018-01-01;2018-01-15;6;45201810000000000006;А;10;810""",
    BALANCES: """
        2017-12-31;1;10;1000
        2017-12-31;2;20;100
        2017-12-31;3;11;500
        2017-12-31;5;10;70
        2017-12-31;6;10;40""",
    POSTINGS: """
        2018-01-09;3;1;200;200
        2018-01-09;3;1;200;200
        2018-01-09;1;2;575;10
        2018-01-10;4;2;5;5
        2018-01-25;2;3;1;62
        2018-01-25;9;5;30;30
        2018-01-31;1;1;;8""",
    RATES: """
        2017-12-31;2018-01-09;20;57.5;840
        2018-01-10;2018-01-19;20;60;840
        2018-01-20;;20;62;840""",
    CHART: [
        {
            "chapter": "А",
            "ledger1_account": number // 100,
            "ledger_account": number,
            "start_date": date(2014, 1, 1),
        }
        for number in (30102, 40702, 45201)
    ],
}

EXPECTED_TURNOVER = parse_rows(
    TURNOVER_MART,
    """
    2018-01-09;1;575;575;400;400
    2018-01-09;2;0;0;10;575
    2018-01-09;3;400;400;0;0
    2018-01-10;2;0;0;5;300
    2018-01-10;4;5;5;0;0
    2018-01-25;2;1;1;0;0
    2018-01-25;3;0;0;62;62
    2018-01-25;5;0;0;30;30
    2018-01-25;9;30;30;0;0
    2018-01-31;1;0;0;8;8""",
)

_OPENING_DATE = date(2017, 12, 31)

EXPECTED_DAILY_BALANCES = [
    (day, account_rk, balance, balance_rub)
    for account_rk, start_date, end_date, balance, balance_rub in (
        (1, _OPENING_DATE, jan(8), 1000, 1000),
        (1, jan(9), jan(30), 825, 825),
        (1, jan(31), jan(31), 833, 833),
        (2, _OPENING_DATE, jan(8), 100, 5750),
        (2, jan(9), jan(9), 110, 6325),
        (2, jan(10), jan(24), 115, 6625),
        (2, jan(25), jan(31), 114, 6624),
        (3, _OPENING_DATE, jan(8), 500, 500),
        (3, jan(9), jan(10), 900, 900),
        (3, jan(20), jan(24), 0, 0),
        (3, jan(25), jan(31), -62, -62),
        (4, jan(1), jan(9), 0, 0),
        (4, jan(10), jan(31), 5, 5),
        (5, _OPENING_DATE, _OPENING_DATE, 70, 70),
        (5, jan(1), jan(31), None, None),
        (6, _OPENING_DATE, jan(15), 40, 40),
    )
    for day in Period(start_date, end_date).days
]

# Amounts are (rouble, foreign currency, total) for each of opening balance, debits, credits and closing balance.
EXPECTED_REPORT = [
    (
        jan(1),
        jan(31),
        chapter,
        ledger_account,
        account_type,
        *(value for n in amounts for value in (Decimal(n), None)),
    )
    for chapter, ledger_account, account_type, amounts in (
        (
            "А",
            "30102",
            "А",
            (1000, 5750, 6750, 408, 875, 1283, 575, 1, 576, 833, 6624, 7457),
        ),
        ("А", "30102", "A", (70, 0, 70, 30, 0, 30, 0, 0, 0, 0, 0, 0)),
        ("А", "40702", "П", (1000, 0, 1000, 124, 0, 124, 800, 0, 800, -124, 0, -124)),
        (None, "40817", "П", (0, 0, 0, 0, 0, 0, 0, 5, 5, 0, 5, 5)),
        ("А", "45201", "А", (40, 0, 40, 0, 0, 0, 0, 0, 0, 0, 0, 0)),
    )
]


def _to_csv(spec, date_format: str) -> str:
    def format_field(value: object) -> str:
        return (
            ""
            if value is None
            else format(value, date_format if isinstance(value, date) else "")
        )

    rows = [
        [column.upper() for column in spec.columns],
        *parse_rows(spec, TABLES[spec]),
    ]
    return "".join(";".join(map(format_field, row)) + "\n" for row in rows)


FILES = {
    "ft_posting_f.csv": _to_csv(POSTINGS, "%d-%m-%Y"),
    "ft_balance_f.csv": _to_csv(BALANCES, "%d.%m.%Y"),
    "md_account_d.csv": _to_csv(ACCOUNTS, "%Y-%m-%d"),
    "md_exchange_rate_d.csv": _to_csv(RATES, "%Y-%m-%d"),
    "md_ledger_account_s.csv": "\n".join(
        ";".join(map(str, fields))
        for fields in [TABLES[CHART][0], *map(dict.values, TABLES[CHART])]
    ),
}
