"""Column expressions for account numbers, account types and currency codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions import ColumnOrName, as_column

# Account types. Both letters are Cyrillic (U+0410 and U+041F); a Latin A is not a valid type.
ACTIVE = "А"
PASSIVE = "П"

# Numeric currency codes for the rouble.
ROUBLE_CODES = ("810", "643")

LEDGER_DIGITS = 5


def is_rouble(currency_code: ColumnOrName = "currency_code") -> Column:
    return as_column(currency_code).isin(*ROUBLE_CODES)


def has_known_type(char_type: ColumnOrName = "char_type") -> Column:
    return as_column(char_type).isin(ACTIVE, PASSIVE)


def balance_change(char_type: ColumnOrName, net_debit: ColumnOrName) -> Column:
    """Return the net debit (debits minus credits) for active accounts, negated for passive ones, otherwise null."""
    account_type = as_column(char_type)
    amount = as_column(net_debit)
    return F.when(account_type == ACTIVE, amount).when(account_type == PASSIVE, -amount)


def ledger_prefix(account_number: ColumnOrName = "account_number") -> Column:
    """Return the account number prefix that identifies the ledger account."""
    return F.substring(account_number, 1, LEDGER_DIGITS)


def ledger_number(account_number: ColumnOrName = "account_number") -> Column:
    """Return the ledger number used in the chart of accounts, or null if the prefix is not all ASCII digits."""
    prefix = ledger_prefix(account_number)
    return F.when(prefix.rlike(r"\A[0-9]+\z"), prefix.try_cast("bigint"))


def ledger_label(account_number: ColumnOrName = "account_number") -> Column:
    """Format the ledger account for Form 101, right-padded with spaces to its full width."""
    return F.rpad(ledger_prefix(account_number), LEDGER_DIGITS, " ")
