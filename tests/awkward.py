"""Small test tables that cover the edge cases the schemas allow.

All data is synthetic, including the deliberately corrupted file lines.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from daybook import schemas
from daybook.sources import archive, feeds
from daybook.storage.audit_log import ETL_LOG

TABLES = (
    schemas.RECEIVED_POSTINGS,
    *schemas.DETAIL_TABLES[1:],
    archive.INBOUND_LINES,
    archive.REFERENCE_LINES,
    archive.REPORT_LINES,
    ETL_LOG,
)

_ARROW_TYPES = {
    schemas.DATE: pa.date32(),
    schemas.TIME: pa.timestamp("us"),
    schemas.INT: pa.int32(),
    schemas.LONG: pa.int64(),
    schemas.TEXT: pa.string(),
    schemas.BYTES: pa.binary(),
    schemas.MONEY: pa.decimal128(23, 8),
    schemas.RATE: pa.decimal128(14, 8),
}

YEAR_START = date(2018, 1, 1)
HOT_ACCOUNT = 7
KNOWN_ACCOUNT_KEYS = [-(2**63), -5, 0, *range(1, 37), 2**63 - 1]
UNKNOWN_ACCOUNT_KEYS = [900, 901]
CURRENCY_KEYS = [1, 2, 3, 4]
ACCOUNT_NUMBERS = ["30102810001", "30102840002", "40702810003", "40817", "00123456"]
ACCOUNT_NUMBERS += ["123", "123  9", "3О102", "+1234", "٣٠١٠٢", 'a,"b']
ACCOUNT_TYPES = ["А"] * 9 + ["П"] * 9 + ["A", "п", " ", "", "А\r\n"]
AMOUNTS = [
    None,
    "0",
    "-17.5",
    "0.00000001",
    "100",
    "100",
    "250.75",
    "1234567.89012345",
    "9876543210.00000005",
]

BAD_POSTING_LINES = [
    "1-4-2018;1;2;3",
    "1-4-2018;1;2;3;4;",
    '1-4-2018;1;2;"3;4',
    '1-4-2018;1;2;3"";4',
    '1-4-2018;1;2;"3"x;4',
    "1-4-2018;1;2;3;4\n1-4-2018;1;2;3;4",
    "1-4-2018;1;2;3;4\r",
    '1-4-2018;"";2;x;4',
    "31-2-2018;1;2;x;4",
    "2018-04-01;1;2;3;4",
    "1-4-18;1;2;3;4",
    "1-4-2018 ;1;2;3;4",
    "1-4-2018;1.0;2;3;4",
    "1-4-2018;+1;2;3;4",
    "1-4-2018;١;2;3;4",
    "1-4-2018;9223372036854775808;2;3;4",
    "1-4-2018;1;2;1e3;4",
    "1-4-2018;1;2;.5;4",
    "1-4-2018;1;2;5.;4",
    "1-4-2018;1;2;3;4\u2028",
    "1-4-2018;1;2;999999999999999.999999995;4",
    " ",
    '"";' * 20_000,
    '"' + 'я""' * 20_000,
]

BAD_POSTING_HEADERS = [
    "",
    "oper_date;credit_account_rk",
    "oper_date;credit_account_rk;debet_account_rk;OPER_DATE",
    "oper_date;credit_account_rk;debet_account_rk;received_at",
    "oper_date;credit_account_rk;debet_account_rk;",
    'oper_date;credit_account_rk;"debet_account_rk',
    "\ufeffoper_date;credit_account_rk;debet_account_rk",
]


def make_arrow_table(spec: schemas.TableSpec, rows: list) -> pa.Table:
    """Build an Arrow table from rows given as tuples or dictionaries."""
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in spec.fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(spec.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(output_dir: Path, rows_by_table: dict[str, list]) -> Path:
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for spec in TABLES:
        pq.write_table(
            make_arrow_table(spec, rows_by_table.get(spec.name, [])),
            output_dir / f"{spec.name}.parquet",
        )
    return output_dir


class EdgeCaseDataGenerator:
    """Generate reproducible edge-case tables from a random seed."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice
        self._file_ids = count(-3, 2)

    def tables(self) -> dict[str, list]:
        accounts = self.versions(KNOWN_ACCOUNT_KEYS, 3) + self.versions(
            [HOT_ACCOUNT], 40
        )
        return {
            "ft_posting_f": self.postings(900),
            "ft_balance_f": _deduplicate(self.balances([-32, -1, -1, -1, 89]), 0, 1),
            "md_account_d": _deduplicate(accounts, 0, 2),
            "md_currency_d": _deduplicate(self.currencies(), 0, 1),
            "md_exchange_rate_d": _deduplicate(self.rates(120), 0, 2),
            "md_ledger_account_s": _deduplicate(
                self.chart(), "ledger1_account", "start_date"
            ),
            "inbound_lines": self.inbound_lines(),
            "reference_lines": self.rate_and_label_lines(),
            "report_lines": self.report_lines(),
            "etl_log": self.log(),
        }

    def day(self, first: int = -6, last: int = 95) -> date:
        return YEAR_START + timedelta(days=self.random.randint(first, last))

    def amount(self) -> Decimal | None:
        text = self.pick(AMOUNTS + [f"{self.random.randint(1, 99_999) / 100:.2f}"] * 6)
        return text and Decimal(text)

    def postings(self, size: int, last_day: int = 95) -> list[tuple]:
        rows = []
        frequent_accounts = (
            KNOWN_ACCOUNT_KEYS[:-8] + KNOWN_ACCOUNT_KEYS[-1:] + UNKNOWN_ACCOUNT_KEYS
        )
        while len(rows) < size:
            day = self.pick(
                [self.day(last=last_day)] * 3 + [YEAR_START, date(2018, 1, 9)]
            )
            accounts = (
                KNOWN_ACCOUNT_KEYS[:-3]
                if day.month == 1 and self.random.random() < 0.2
                else frequent_accounts
            )
            delay = timedelta(
                days=self.pick([0] * 8 + [-1, 1, 9, 40]),
                minutes=30 * self.random.randint(0, 47),
            )
            received_at = datetime.combine(day, time()) + delay
            credit = self.pick(accounts)
            debit = self.pick([HOT_ACCOUNT, *self.random.choices(accounts, k=2)])
            row = (day, credit, debit, self.amount(), self.amount(), received_at)
            lag = timedelta(
                hours=self.pick([0, 1, 72, 7 * 24, 8 * 24]),
                microseconds=self.pick([0, 0, 1]),
            )
            reversal = (day + lag, debit, credit, row[4], row[3], received_at + lag)
            rows += self.pick(
                [[row]] * 12
                + [[row] * 3, [row, (*row[:5], received_at + lag)]]
                + [[row, reversal]] * 2
            )
        return rows

    def versions(self, accounts: list[int], max_versions: int) -> list[tuple]:
        rows = []
        for account in accounts:
            attributes = list(
                map(
                    self.pick,
                    [
                        ACCOUNT_NUMBERS,
                        ACCOUNT_TYPES,
                        CURRENCY_KEYS,
                        ["810", "643", "840", "81"],
                    ],
                )
            )
            for version in range(self.random.randint(max_versions // 2, max_versions)):
                start = (
                    self.day(-400, -1)
                    if version == 0 and self.random.random() < 0.8
                    else self.day()
                )
                early_end = start + timedelta(days=self.random.randint(-3, 12))
                end = self.pick(
                    [date(9999, 12, 31), date(2050, 12, 31), self.day(), early_end]
                )
                if self.random.random() < 0.4:
                    attributes[:2] = self.pick(ACCOUNT_NUMBERS), self.pick(
                        ACCOUNT_TYPES
                    )
                rows.append((start, end, account, *attributes))
        return rows

    def balances(self, day_offsets: list[int]) -> list[tuple]:
        return [
            (
                YEAR_START + timedelta(days=self.pick(day_offsets)),
                account,
                self.pick([*CURRENCY_KEYS, None, 99]),
                self.amount(),
            )
            for account in self.random.choices(
                KNOWN_ACCOUNT_KEYS + UNKNOWN_ACCOUNT_KEYS, k=70
            )
        ]

    def currencies(self) -> list[tuple]:
        return [
            (
                currency,
                self.day(-50, 40),
                *map(self.pick, [[None, self.day()], ["036", None], ["€˜é", " X"]]),
            )
            for currency in CURRENCY_KEYS[1:] * 2
        ]

    def rates(self, size: int) -> list[tuple]:
        rows = []
        for start in (self.day(-9, 110) for _ in range(size)):
            end = self.pick(
                [None] + [start + timedelta(days=self.random.randint(-1, 9))] * 9
            )
            rate = self.pick(
                [None, Decimal(1)]
                + [Decimal(self.random.randint(1, 7 * 10**9)).scaleb(-8)] * 8
            )
            rows.append((start, end, self.pick(CURRENCY_KEYS[1:]), rate, "007"))
        return rows

    def chart(self) -> list[dict]:
        return [
            {
                "chapter": self.pick(["А", "А", "Б", None]),
                "ledger1_account": self.pick([301, 302, 407]),
                "ledger_account": self.pick([30102, 40702, 123, 1234]),
                "ledger_account_name": self.pick(
                    ['Счёт "Ностро"; основной', " касса ", None]
                ),
                "start_date": self.pick(
                    [
                        date(2014, 1, 1),
                        date(2016, 5, 1),
                        date(2018, 1, 31),
                        date(2018, 2, 1),
                    ]
                ),
                "end_date": self.pick([None, date(2017, 1, 1), date(2018, 1, 31)]),
            }
            for _ in range(9)
        ]

    def inbound_lines(self) -> list[tuple]:
        header = (
            "oper_date;credit_account_rk;debet_account_rk;credit_amount;debet_amount"
        )
        valid_edge_cases = [
            "",
            '"1-4-2018";-0;007;0.000000005;""',
            f"02-04-2018;1;2;-0.000000014{'9' * 60};{'0' * 60}1",
        ]
        valid_edge_cases += [
            "1-1-0001;1;2;3;4",
            "10-10-1582;1;2;3;4",
            "31-12-9999;1;2;3;4",
        ]
        files = [("ft_posting_f", [header, *valid_edge_cases])]
        files += [("FT_POSTING_F", ["x", "", '""', "1"]), ("md_currency_d", ["x"])]
        files += [
            ("ft_posting_f", [header, "1-4-2018;1;2;3;4", line])
            for line in BAD_POSTING_LINES
        ]
        files += [
            ("ft_posting_f", [bad_header, "1-4-2018;1;2"])
            for bad_header in BAD_POSTING_HEADERS
        ]
        for _ in range(4):
            files += [
                self._file(feeds.POSTING_FEED, self.postings(30, last_day=125)),
                self._file(feeds.BALANCE_FEED, self.balances([-1, 89, 89])[:25]),
                self._file(feeds.ACCOUNT_FEED, self._delivered_versions()),
            ]
        files.append(
            self._file(
                feeds.ACCOUNT_FEED,
                [(YEAR_START, YEAR_START, 1, "1" * 21, "А", 1, "810")],
            )
        )
        return self._lines(files)

    def rate_and_label_lines(self) -> list[tuple]:
        files = [
            (
                "md_currency_d",
                [
                    b"currency_rk;data_actual_date;code_iso_char",
                    b"1;2018-1-1;\x81",
                    b"1;2018-1-1;\x80",
                ],
            ),
            (
                "md_exchange_rate_d",
                [b"data_actual_date;currency_rk;code_iso_num", b"2018-1-1;2;\xd0"],
            ),
            (
                "md_exchange_rate_d",
                [b"data_actual_date;currency_rk\xff", b"2018-1-1;2"],
            ),
        ]
        for _ in range(3):
            for feed, rows in (
                (feeds.CURRENCY_FEED, self.currencies()),
                (feeds.RATE_FEED, self.rates(25)),
                (feeds.CHART_FEED, self.chart()[:2]),
            ):
                name, lines = self._file(feed, rows)
                files.append((name, [line.encode(feed.encoding) for line in lines]))
        return self._lines(files)

    def report_lines(self) -> list[tuple]:
        def make_row() -> tuple:
            period = self.pick(
                [
                    *(
                        (date(2017, month, 1), date(2017, month, 31))
                        for month in (7, 8)
                    ),
                    (None, None),
                ]
            )
            dimensions = (
                self.pick(["А", None]),
                self.pick(["00123", '1,"  ']),
                self.pick(["А", "П", "A"]),
            )
            return (
                *period,
                *dimensions,
                *(
                    self.pick([None, Decimal(0), Decimal(0), self.amount()])
                    for _ in range(24)
                ),
            )

        files = []
        for branch, sizes in ((1, [20, 20, 20]), (2, [15, 0]), (3, [12]), (4, [9, 9])):
            shared_rows = [make_row() for _ in range(5)]
            for size in sizes:
                _, lines = self._file(
                    feeds.FORM101_FEED,
                    (shared_rows * 2 + [make_row() for _ in range(10)])[:size],
                )
                files.append((branch, lines))
        return self._lines([*files, (4, ["chapter", "АБ"])])

    def log(self) -> list[tuple]:
        templates = ["Start {}", " {}  has started"]
        templates += [
            "End  {} ",
            "{} successfully completed",
            "{} has completed successfully",
        ]
        steps = ["load"] * 6 + [
            "Load",
            "End day",
            "has started",
            "a\tb",
            "line\nbreak",
            "",
        ]
        return [
            (
                log_id,
                self.pick(
                    [None, "a note"]
                    + [self.pick(templates).format(self.pick(steps))] * 12
                ),
                self.pick(
                    [None]
                    + [
                        datetime(2018, 3, 11)
                        + timedelta(microseconds=self.random.randrange(10**11))
                    ]
                    * 6
                ),
            )
            for log_id in self.random.sample(range(-(10**12), 10**12), 200)
        ]

    def _delivered_versions(self) -> list[tuple]:
        """Generate account versions with single-character types, plus one key duplicated in every file."""
        rows = [
            row
            for row in self.versions(
                KNOWN_ACCOUNT_KEYS[:3] + UNKNOWN_ACCOUNT_KEYS[:1], 2
            )
            if len(row[4]) == 1
        ]
        return rows + [
            (
                date(2018, 2, 10),
                self.day(),
                12,
                self.pick(ACCOUNT_NUMBERS),
                "😀",
                1,
                "036",
            )
            for _ in range(2)
        ]

    def _file(self, feed: feeds.Feed, rows: list) -> tuple[str, list[str]]:
        """Build a valid feed file with shuffled columns, omitting some optional ones."""
        columns = [
            field.name
            for field in feed.table.fields
            if field.required or self.random.random() < 0.85
        ]
        self.random.shuffle(columns)
        date_format = feed.dates.value.replace("\\", "")

        def format_value(value: object) -> str:
            if isinstance(value, date):
                value = date_format.format(
                    year=value.year, month=value.month, day=f"{value.day:02}"
                )
            text = (
                ""
                if value is None
                else format(value, "f" if isinstance(value, Decimal) else "")
            )
            must_quote = '"' in text or feed.separator in text
            return (
                '"' + text.replace('"', '""') + '"'
                if must_quote or self.random.random() < 0.1
                else text
            )

        records = [
            row if isinstance(row, dict) else dict(zip(feed.table.columns, row))
            for row in rows
        ]
        header = {
            name: self.pick([name, name.upper(), name.title()]) for name in columns
        }
        return feed.name, [
            feed.separator.join(format_value(row.get(name)) for name in columns)
            for row in [header, *records]
        ]

    def _lines(self, files: list[tuple]) -> list[tuple]:
        rows = [
            (file_id, line_no, source, line)
            for (source, lines), file_id in zip(files, self._file_ids)
            for line_no, line in enumerate(lines, 1)
        ]
        return self.random.sample(rows, len(rows))


def _deduplicate(rows: list, *key_fields) -> list:
    return list(
        {tuple(row[field] for field in key_fields): row for row in rows}.values()
    )
