"""Feed definitions: the CSV dialect and file naming convention of each source table."""

from __future__ import annotations

from dataclasses import dataclass

from daybook import schemas
from daybook.functions.cells import UTF_8, WINDOWS_1252, DateFormat
from daybook.schemas import TableSpec


@dataclass(frozen=True)
class Feed:
    """The format of one table's source files, which are delimited and have a header."""

    table: TableSpec
    separator: str = ";"
    encoding: str = UTF_8
    dates: DateFormat = DateFormat.ISO
    file_pattern: str = "*{table}*.csv"
    # Extracts the file id from a file name. Any later numbers break ties between files with the same id.
    id_pattern: str = "(?:.*{table}(?=.*[0-9]))?.*?{id}"

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def stored_table(self) -> TableSpec:
        """The target table spec, including any metadata columns added during the load."""
        return schemas.STORED_POSTINGS if self.table == schemas.POSTINGS else self.table

    @property
    def glob(self) -> str:
        """A case-insensitive glob for the feed's files in a delivery directory, including compressed files."""
        pattern = self.file_pattern.format(table=self.name)
        return (
            "".join(f"[{c}{c.upper()}]" if c.islower() else c for c in pattern)
            + "{,.gz,.bz2}"
        )

    @property
    def numbering(self) -> str:
        """A file name regex capturing the id and the text after it. A minus sign counts only after an underscore."""
        return (
            "(?is)^"
            + self.id_pattern.format(table=self.name, id="((?:(?<=_)-)?[0-9]++)")
            + "(.*)"
        )


POSTING_FEED = Feed(schemas.POSTINGS, dates=DateFormat.DAY_FIRST)
BALANCE_FEED = Feed(schemas.BALANCES, dates=DateFormat.DOTTED)
ACCOUNT_FEED = Feed(schemas.ACCOUNTS)
CURRENCY_FEED = Feed(schemas.CURRENCIES, encoding=WINDOWS_1252)
RATE_FEED = Feed(schemas.RATES)
CHART_FEED = Feed(schemas.CHART)

DETAIL_FEEDS = (
    POSTING_FEED,
    BALANCE_FEED,
    ACCOUNT_FEED,
    CURRENCY_FEED,
    RATE_FEED,
    CHART_FEED,
)

# Exported reports have a dedicated directory, so any file name is allowed. The last number in the name is the id.
FORM101_FEED = Feed(
    schemas.FORM101,
    separator=",",
    file_pattern="*.csv",
    id_pattern="(?:.*{table})?+.*?{id}(?!.*[0-9])",
)
