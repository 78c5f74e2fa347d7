"""A simple day-by-day reference implementation of the marts in DuckDB SQL, used to test the Spark plans.

The functions build subqueries shared by other ``sql`` modules. Each query constant defines the
expected result of the function with the same name in ``queries``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from daybook.periods import Period
from daybook.quarter import FIRST_WORKING_DAY, JANUARY, MONTHS, QUARTER
from daybook.schemas import FIGURES


@dataclass(frozen=True)
class TableNames:
    """Names of the detail tables referenced in the generated SQL."""

    postings: str = "ft_posting_f"
    balances: str = "ft_balance_f"
    accounts: str = "md_account_d"
    rates: str = "md_exchange_rate_d"
    chart: str = "md_ledger_account_s"


DEFAULT_TABLES = TableNames()

IS_ROUBLE = "currency_code IN ('810', '643')"
LEDGER_NUMBER = """
    CASE WHEN regexp_full_match(left(account_number, 5), '[0-9]+') THEN left(account_number, 5)::BIGINT END"""


def cast_money(amount: str) -> str:
    return f"CAST({amount} AS DECIMAL(23,8))"


def total(amount: str) -> str:
    return cast_money(f"coalesce(sum({amount}), 0)")


def signed_amount(account_type: str, net_debit: str) -> str:
    return f"CASE {account_type} WHEN 'А' THEN ({net_debit}) WHEN 'П' THEN -({net_debit}) END"


def within(column: str, period: Period) -> str:
    return f"{column} BETWEEN DATE '{period.first}' AND DATE '{period.last}'"


def calendar(period: Period) -> str:
    return f"(SELECT DATE '{period.first}' + n::INT AS on_date FROM range({len(period.days)}) r(n))"


def legs(postings: str = DEFAULT_TABLES.postings) -> str:
    return f"""(
        SELECT oper_date AS on_date, debet_account_rk AS account_rk, credit_account_rk AS other_rk,
               'D' AS side, debet_amount, NULL AS credit_amount FROM {postings}
        UNION ALL
        SELECT oper_date, credit_account_rk, debet_account_rk, 'C', NULL, credit_amount FROM {postings})"""


def daily_sums(postings: str = DEFAULT_TABLES.postings) -> str:
    return f"""(
        SELECT on_date, account_rk, {total("credit_amount")} AS credit_amount, {total("debet_amount")} AS debet_amount
        FROM {legs(postings)} GROUP BY ALL)"""


def latest_per_key(
    table: str,
    order_by: str = "data_actual_date",
    where: str = "true",
    key: str = "account_rk",
) -> str:
    return f"(FROM {table} WHERE {where} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by} DESC) = 1)"


def effective_versions(
    account_days: str, accounts: str = DEFAULT_TABLES.accounts
) -> str:
    """Build a subquery for the latest-starting valid version of each (account, date) pair that has one."""
    return f"""(
        SELECT d.on_date, v.* FROM (SELECT DISTINCT on_date, account_rk FROM {account_days}) d
        JOIN {accounts} v ON v.account_rk = d.account_rk AND d.on_date BETWEEN data_actual_date AND data_actual_end_date
        QUALIFY row_number() OVER (PARTITION BY d.on_date, d.account_rk ORDER BY data_actual_date DESC) = 1)"""


def join_exchange_rates(
    account_days: str, tables: TableNames = DEFAULT_TABLES, every_rate: bool = False
) -> str:
    """Build a left join on ``currency_rk`` to the latest valid rate, or all valid rates if ``every_rate`` is set."""
    dedup_clause = "QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY data_actual_date DESC) = 1"
    return f"""(
        SELECT s.*, reduced_cource AS rate, data_actual_date AS rate_date,
               coalesce(reduced_cource, 1)::DECIMAL(14,8) AS applied
        FROM {account_days} s LEFT JOIN {tables.rates} r
          ON r.currency_rk = s.currency_rk AND on_date BETWEEN data_actual_date AND data_actual_end_date
        {"" if every_rate else dedup_clause})"""


def daily_sums_with_rates(
    period: Period | None, tables: TableNames = DEFAULT_TABLES, every_rate: bool = False
) -> str:
    sums = f"""(
        SELECT s.*, b.currency_rk FROM {daily_sums(tables.postings)} s
        LEFT JOIN {latest_per_key(tables.balances, "on_date")} b USING (account_rk)
        WHERE {within("s.on_date", period) if period else "true"})"""
    return join_exchange_rates(sums, tables, every_rate)


def turnover(
    period: Period | None, tables: TableNames = DEFAULT_TABLES, every_rate: bool = False
) -> str:
    return f"""(
        SELECT on_date, account_rk, credit_amount, {cast_money("credit_amount * applied")} AS credit_amount_rub,
               debet_amount, {cast_money("debet_amount * applied")} AS debet_amount_rub
        FROM {daily_sums_with_rates(period, tables, every_rate)})"""


def opening(
    period: Period, tables: TableNames = DEFAULT_TABLES, every_rate: bool = False
) -> str:
    return f"""(
        SELECT on_date, account_rk, balance_out, {cast_money("balance_out * applied")} AS balance_out_rub
        FROM {join_exchange_rates(tables.balances, tables, every_rate)} WHERE on_date = DATE '{period.eve}')"""


def valid_account_days(period: Period, tables: TableNames = DEFAULT_TABLES) -> str:
    date_series = f"DATE '{period.first}' + unnest(range({len(period.days)}))::INT"
    return effective_versions(
        f"(SELECT account_rk, {date_series} AS on_date FROM {tables.accounts})",
        tables.accounts,
    )


def balances(period: Period, tables: TableNames = DEFAULT_TABLES) -> str:
    """Build the balance mart subquery, including opening rows. The recursive CTE advances one day per step."""

    def next_balance_expr(suffix: str) -> str:
        net_debit = f"coalesce(d.debet_amount{suffix}, 0) - coalesce(d.credit_amount{suffix}, 0)"
        return cast_money(
            f"coalesce(s.balance_out{suffix}, 0) + {signed_amount('d.char_type', net_debit)}"
        )

    return f"""(
        WITH RECURSIVE opened AS {opening(period, tables)},
        days AS MATERIALIZED (
            SELECT * FROM {valid_account_days(period, tables)}
            LEFT JOIN {turnover(period, tables)} USING (on_date, account_rk)),
        state AS (
            SELECT DATE '{period.eve}' AS on_date, account_rk, balance_out, balance_out_rub, false AS is_valid
            FROM (SELECT DISTINCT account_rk FROM {tables.accounts}) LEFT JOIN opened USING (account_rk)
            UNION ALL
            SELECT s.on_date + 1, s.account_rk, {next_balance_expr("")}, {next_balance_expr("_rub")}, d.char_type IS NOT NULL
            FROM state s LEFT JOIN days d ON d.account_rk = s.account_rk AND d.on_date = s.on_date + 1
            WHERE s.on_date < DATE '{period.last}')
        SELECT * EXCLUDE (is_valid) FROM state WHERE is_valid UNION ALL SELECT * FROM opened)"""


def versions_with_figures(
    period: Period, months: Sequence[Period], tables: TableNames = DEFAULT_TABLES
) -> str:
    """Build a subquery joining each version that overlaps a month to its account's figures for that month."""
    monthly_union = " UNION ALL ".join(
        f"""SELECT DATE '{month.first}' AS from_date, DATE '{month.last}' AS to_date, v.*,
                   coalesce(i.balance_out_rub, 0) AS balance_in, coalesce(t.debited, 0) AS turn_deb,
                   coalesce(t.credited, 0) AS turn_cre, coalesce(o.balance_out_rub, 0) AS balance_out,
                   coalesce(t.days, 0)::INT AS active_days
            FROM {tables.accounts} v
            LEFT JOIN held i ON i.account_rk = v.account_rk AND i.on_date = DATE '{month.eve}'
            LEFT JOIN held o ON o.account_rk = v.account_rk AND o.on_date = DATE '{month.last}'
            LEFT JOIN (SELECT account_rk, {total("debet_amount_rub")} AS debited,
                              {total("credit_amount_rub")} AS credited, count(*) AS days
                       FROM posted WHERE {within("on_date", month)} GROUP BY ALL) t ON t.account_rk = v.account_rk
            WHERE data_actual_date <= DATE '{month.last}' AND data_actual_end_date >= DATE '{month.first}'"""
        for month in months
    )
    return f"(WITH held AS MATERIALIZED {balances(period, tables)}, posted AS {turnover(period, tables)} {monthly_union})"


def aggregate_report(versions: str, chart: str = DEFAULT_TABLES.chart) -> str:
    currency_filters = {"rub": IS_ROUBLE, "val": f"NOT {IS_ROUBLE}", "total": "true"}
    measures = ", ".join(
        f"{total(f'CASE WHEN {condition} THEN {figure} END')} AS {figure}_{suffix}, {cast_money('NULL')} AS r_{figure}_{suffix}"
        for figure in FIGURES
        for suffix, condition in currency_filters.items()
    )
    return f"""(
        SELECT from_date, to_date, chapter, rpad(left(account_number, 5), 5, ' ') AS ledger_account,
               char_type AS characteristic, {measures}
        FROM {versions} LEFT JOIN {chart} c ON c.ledger_account = {LEDGER_NUMBER} GROUP BY 1, 2, 3, 4, 5)"""


def report(
    period: Period, months: Sequence[Period], tables: TableNames = DEFAULT_TABLES
) -> str:
    return aggregate_report(versions_with_figures(period, months, tables), tables.chart)


CONVERTED_POSTINGS = f"""(
    WITH rates AS {daily_sums_with_rates(None)}
    SELECT p.*, {cast_money("p.credit_amount * c.applied")} AS credit_amount_rub,
           {cast_money("p.debet_amount * d.applied")} AS debet_amount_rub
    FROM ft_posting_f p
    JOIN rates c ON c.on_date = oper_date AND c.account_rk = credit_account_rk
    JOIN rates d ON d.on_date = oper_date AND d.account_rk = debet_account_rk)"""

_VERSION_KEY = "account_rk, data_actual_date"
_VALID_ON = "DATE '{}' BETWEEN data_actual_date AND data_actual_end_date".format

PROJECT_WITH_PARAMS = """
    SELECT DATE '2018-01-01' AS from_date, DATE '2018-01-31' AS to_date, account_rk, balance_out AS balance_in
    FROM ft_balance_f WHERE on_date = DATE '2017-12-31'"""

FILTER_ON_DATE = (
    f"SELECT * FROM ft_posting_f WHERE oper_date = DATE '{FIRST_WORKING_DAY}'"
)

FILTER_DATE_RANGE = f"SELECT * FROM ft_posting_f WHERE {within('oper_date', JANUARY)}"

FILTER_VALID_ON = f"SELECT * FROM md_account_d WHERE {_VALID_ON(FIRST_WORKING_DAY)}"

FILTER_PERIOD_OVERLAP = """
    SELECT * FROM md_account_d
    WHERE data_actual_date <= DATE '2018-01-31' AND data_actual_end_date >= DATE '2018-01-01'"""

CURRENCY_CLASS = (
    f"SELECT {_VERSION_KEY}, currency_code, {IS_ROUBLE} AS is_rouble FROM md_account_d"
)

ACCOUNT_PREFIX = f"SELECT {_VERSION_KEY}, left(account_number, 5) AS ledger_account FROM md_account_d"

CAST_TEXT_TO_NUMBER = (
    f"SELECT {_VERSION_KEY}, {LEDGER_NUMBER} AS ledger_number FROM md_account_d"
)

DATE_MINUS_DAY = (
    f"SELECT {_VERSION_KEY}, data_actual_date - 1 AS carried_from FROM md_account_d"
)

DATE_MINUS_MONTH = """
    SELECT DISTINCT oper_date AS report_date,
                    (oper_date - INTERVAL 1 MONTH)::DATE AS from_date, oper_date - 1 AS to_date
    FROM ft_posting_f"""

DATE_SERIES = f"""
    SELECT {_VERSION_KEY}, on_date
    FROM md_account_d JOIN {calendar(JANUARY)} ON on_date BETWEEN data_actual_date AND data_actual_end_date"""

CAST_TO_DATE = "SELECT oper_date, received_at::DATE AS received_on, count(*) AS postings FROM ft_posting_f GROUP BY ALL"

CONCAT_MESSAGE = f"""
    SELECT {_VERSION_KEY}, account_number || ' from ' || data_actual_date || ' to ' || data_actual_end_date AS label
    FROM md_account_d"""

UNION_POSTED_ACCOUNTS = """
    SELECT oper_date AS on_date, debet_account_rk AS account_rk FROM ft_posting_f
    UNION SELECT oper_date, credit_account_rk FROM ft_posting_f"""

SUM_CREDIT_BY_ACCOUNT = f"""
    SELECT oper_date, credit_account_rk, {total("credit_amount")} AS credit_amount FROM ft_posting_f GROUP BY ALL"""

SUM_DEBIT_BY_ACCOUNT = f"""
    SELECT oper_date, debet_account_rk, {total("debet_amount")} AS debet_amount FROM ft_posting_f GROUP BY ALL"""

JOIN_CREDIT_DEBIT = f"SELECT * FROM {daily_sums()}"

ADD_SUBTRACT = f"SELECT on_date, account_rk, {cast_money('debet_amount - credit_amount')} AS net_debit FROM {daily_sums()}"

SIGNED_MOVEMENT = f"""
    SELECT on_date, account_rk, char_type, {signed_amount("char_type", "net_debit")} AS movement
    FROM ({ADD_SUBTRACT}) JOIN {effective_versions(legs())} USING (on_date, account_rk)"""

NAMED_SUBQUERIES = f"""
    SELECT currency_rk, count(DISTINCT account_rk) AS accounts,
           {total(cast_money("debet_amount * applied"))} AS debet_amount_rub
    FROM {daily_sums_with_rates(None)} GROUP BY ALL"""

LOOKUP_ACCOUNT_CURRENCY = (
    f"SELECT DISTINCT account_rk, currency_rk FROM {daily_sums_with_rates(None)}"
)

JOIN_RATE_INTERVAL = f"SELECT * EXCLUDE (applied) FROM {join_exchange_rates(DEFAULT_TABLES.balances, every_rate=True)}"

COALESCE_DEFAULTS = f"""
    SELECT on_date, account_rk, coalesce(balance_out, 0) AS balance_out, applied AS rate
    FROM {join_exchange_rates(DEFAULT_TABLES.balances, every_rate=True)}"""

CONVERT_CURRENCY = f"SELECT * EXCLUDE (received_at) FROM {CONVERTED_POSTINGS}"

JOIN_ACCOUNT_TURNOVER = f"""
    SELECT {_VERSION_KEY}, credit_amount, credit_amount_rub, debet_amount, debet_amount_rub
    FROM ({FILTER_VALID_ON}) LEFT JOIN {turnover(Period.of_day(FIRST_WORKING_DAY))} USING (account_rk)"""

JOIN_PREVIOUS_DAY = f"""
    SELECT {_VERSION_KEY}, account_number, balance_out, balance_out_rub
    FROM md_account_d LEFT JOIN {opening(JANUARY)} USING (account_rk) WHERE {_VALID_ON(JANUARY.first)}"""

CAST_ON_STORE = f"""
    SELECT on_date, account_rk, balance_out, {cast_money("balance_out * applied")} AS balance_out_rub,
           rpad(left(account_number, 5), 5, ' ') AS ledger_account
    FROM {join_exchange_rates(DEFAULT_TABLES.balances, every_rate=True)} LEFT JOIN {latest_per_key(DEFAULT_TABLES.accounts)} USING (account_rk)"""

RUNNING_BALANCE = (
    f"SELECT * FROM {balances(JANUARY)} WHERE {within('on_date', JANUARY)}"
)

JOIN_LEDGER_PREFIX = f"""
    SELECT v.*, chapter, start_date FROM (SELECT {_VERSION_KEY}, {LEDGER_NUMBER} AS ledger_account FROM md_account_d) v
    LEFT JOIN md_ledger_account_s USING (ledger_account)"""

JOIN_PERIOD_SNAPSHOTS = f"""
    WITH held AS MATERIALIZED {balances(JANUARY)}
    SELECT account_rk, coalesce(i.balance_out_rub, 0) AS balance_in, coalesce(o.balance_out_rub, 0) AS balance_out
    FROM (FROM held WHERE on_date = DATE '2017-12-31') i
    FULL JOIN (FROM held WHERE on_date = DATE '2018-01-31') o USING (account_rk)"""

SUM_PERIOD_TURNOVER = f"""
    SELECT date_trunc('month', on_date)::DATE AS from_date, last_day(on_date) AS to_date, account_rk,
           {total("debet_amount_rub")} AS turn_deb, {total("credit_amount_rub")} AS turn_cre
    FROM {turnover(QUARTER)} GROUP BY ALL"""

SUM_BY_CURRENCY_CLASS = f"""
    SELECT char_type, {IS_ROUBLE} AS is_rouble, {", ".join(f"{total(name)} AS {name}" for name in FIGURES)}
    FROM {versions_with_figures(JANUARY, [JANUARY])} GROUP BY 1, 2"""

SUM_BY_LEDGER = f"""
    SELECT chapter, ledger_account, characteristic, balance_in_total, turn_deb_total, turn_cre_total, balance_out_total
    FROM {report(JANUARY, [JANUARY])}"""

QUARTER_REPORTS = report(QUARTER, MONTHS)

# Daily account balances for the quarter, joined to the account version effective on each date.
QUARTER_BALANCES = f"(SELECT * FROM {balances(QUARTER)} JOIN {valid_account_days(QUARTER)} USING (on_date, account_rk))"
