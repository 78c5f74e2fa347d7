"""DuckDB SQL equivalents of the same-named functions in ``queries``, used as references in tests."""

from daybook.jobs.sql import report_diff_sql
from daybook.periods import Period
from daybook.plans.sql import (
    IS_ROUBLE,
    LEDGER_NUMBER,
    QUARTER_BALANCES,
    QUARTER_REPORTS,
    CONVERTED_POSTINGS,
    versions_with_figures,
    legs,
    cast_money,
    latest_per_key,
    daily_sums_with_rates,
    report,
    aggregate_report,
    signed_amount,
    total,
    turnover,
    effective_versions,
)
from daybook.quarter import JANUARY, MONTHS, OPENING_DAY, QUARTER
from daybook.schemas import FIGURES, FORM101, MEASURES, REPORT_ROW_KEY, TOTALS
from daybook.sources.feeds import FORM101_FEED
from daybook.sources.sql import accepted, columns, valid_rows_sql

_JANUARY_VERSIONS = versions_with_figures(JANUARY, [JANUARY])
_REPORT_ROW = ", ".join(REPORT_ROW_KEY)
_MONTH = "date_trunc('month', {})::DATE".format
_EXPECTED_CLOSING = f"balance_in_total + {signed_amount('characteristic', 'turn_deb_total - turn_cre_total')}"
_ROUBLE_AMOUNT_COLUMNS = ("debet_amount_rub", "credit_amount_rub")


def _totals(column_names) -> str:
    return ", ".join(f"{total(name)} AS {name}" for name in column_names)


def _last_known_rate_value(column: str, table_alias: str) -> str:
    return f"""(
        SELECT arg_max({column}, r.data_actual_date) FROM md_exchange_rate_d r
        WHERE r.currency_rk = {table_alias}.currency_rk AND r.data_actual_date <= {table_alias}.on_date
          AND reduced_cource IS NOT NULL)"""


def _chart_entries(condition: str) -> str:
    return latest_per_key(
        "md_ledger_account_s",
        "start_date DESC, -ledger1_account",
        condition,
        "ledger_account",
    )


ACCOUNT_TURNOVER_SHEET = f"""
    SELECT account_rk, account_number, char_type, currency_code, {", ".join(FIGURES)}, active_days
    FROM {latest_per_key(_JANUARY_VERSIONS)}"""

FORM101_COUNTED_ONCE = f"""
    SELECT * FROM {aggregate_report(latest_per_key(_JANUARY_VERSIONS), _chart_entries("start_date <= DATE '2018-01-31'"))}"""

FORM101_DOUBLE_COUNTS = f"""
    SELECT account_rk, count(DISTINCT data_actual_date) AS versions, count(*) AS times_counted,
           {", ".join(f"{cast_money(f'sum({name}) - max({name})')} AS excess_{name}" for name in FIGURES)}
    FROM {_JANUARY_VERSIONS} LEFT JOIN md_ledger_account_s ON ledger_account = {LEDGER_NUMBER}
    GROUP BY ALL HAVING count(*) > 1"""

FORM101_EQUATION_CHECK = f"""
    SELECT {_REPORT_ROW}, balance_out_total, {cast_money(_EXPECTED_CLOSING)} AS expected_balance_out,
           {cast_money("balance_out_total - expected_balance_out")} AS difference
    FROM {QUARTER_REPORTS} WHERE difference IS DISTINCT FROM 0"""

FORM101_ROLLUP = f"WITH r AS MATERIALIZED {report(JANUARY, [JANUARY])} " + " UNION ALL ".join(
    f"""SELECT '{level}' AS level, {chapter} AS chapter, {first_order} AS first_order, {ledger} AS ledger_account,
               characteristic, {_totals(TOTALS)} FROM r GROUP BY ALL"""
    for level, chapter, first_order, ledger in (
        ("ledger", "chapter", "left(ledger_account, 3)", "ledger_account"),
        ("first_order", "chapter", "left(ledger_account, 3)", "NULL"),
        ("chapter", "chapter", "NULL", "NULL"),
        ("all", "NULL", "NULL", "NULL"),
    )
)

DAILY_TRIAL_BALANCE = f"""
    SELECT on_date, left(account_number, 5) AS ledger_account, char_type, count(*) AS accounts,
           {total("debet_amount_rub")} AS turn_deb, {total("credit_amount_rub")} AS turn_cre,
           {total("balance_out_rub")} AS balance_out
    FROM {QUARTER_BALANCES} LEFT JOIN {turnover(QUARTER)} USING (on_date, account_rk) GROUP BY ALL"""

CORRESPONDENCE_MATRIX = f"""
    WITH v AS {effective_versions(legs())}
    SELECT {_MONTH("oper_date")} AS month, left(d.account_number, 5) AS debet_ledger,
           left(c.account_number, 5) AS credit_ledger, count(*) AS postings, {_totals(_ROUBLE_AMOUNT_COLUMNS)}
    FROM {CONVERTED_POSTINGS}
    LEFT JOIN v d ON d.on_date = oper_date AND d.account_rk = debet_account_rk
    LEFT JOIN v c ON c.on_date = oper_date AND c.account_rk = credit_account_rk
    GROUP BY ALL"""

_TURNOVER_WITH_LEDGER_ACCOUNT = f"""(
    SELECT *, {_MONTH("on_date")} AS month, left(account_number, 5) AS ledger_account
    FROM {turnover(QUARTER)} LEFT JOIN {effective_versions(legs())} USING (on_date, account_rk))"""

TURNOVER_CUBE = f"""
    SELECT grouping(month, ledger_account, currency_code)::INT AS rolled_up, month, ledger_account, currency_code,
           count(DISTINCT account_rk) AS accounts, {_totals(_ROUBLE_AMOUNT_COLUMNS)}
    FROM {_TURNOVER_WITH_LEDGER_ACCOUNT} GROUP BY CUBE (month, ledger_account, currency_code) HAVING count(*) > 0"""

TOP_ACCOUNTS_BY_LEDGER = f"""
    SELECT month, ledger_account, (row_number() OVER (g ORDER BY turnover_rub DESC, account_rk))::INT AS place,
           account_rk, turnover_rub, turnover_rub::DOUBLE / nullif(sum(turnover_rub) OVER g, 0)::DOUBLE AS share
    FROM (SELECT month, ledger_account, account_rk, {total("debet_amount_rub + credit_amount_rub")} AS turnover_rub
          FROM {_TURNOVER_WITH_LEDGER_ACCOUNT} WHERE ledger_account IS NOT NULL GROUP BY ALL)
    WINDOW g AS (PARTITION BY month, ledger_account) QUALIFY place <= 10"""

_VALID_AT_JANUARY_END = (
    "DATE '2018-01-31' BETWEEN {} AND coalesce({}, DATE '2018-01-31')".format
)
_VERSION_IS_VALID = _VALID_AT_JANUARY_END("data_actual_date", "data_actual_end_date")

ACCOUNTS_VALID_ON = f"""
    SELECT a.*, code_iso_char, chapter, ledger_account_name FROM (FROM md_account_d WHERE {_VERSION_IS_VALID}) a
    LEFT JOIN {latest_per_key("md_currency_d", where=_VERSION_IS_VALID, key="currency_rk")} USING (currency_rk)
    LEFT JOIN {_chart_entries(_VALID_AT_JANUARY_END("start_date", "end_date"))} ON ledger_account = {LEDGER_NUMBER}"""

ACCOUNT_STATEMENT = f"""
    WITH lines AS (
        SELECT debet_account_rk AS account_rk, oper_date, received_at, 'D' AS side,
               credit_account_rk AS counter_account_rk, debet_amount AS amount FROM ft_posting_f
        UNION ALL
        SELECT credit_account_rk, oper_date, received_at, 'C', debet_account_rk, credit_amount FROM ft_posting_f),
    summed AS (
        SELECT *, coalesce(sum(CASE side WHEN 'D' THEN amount ELSE -amount END)
                           OVER (PARTITION BY account_rk ORDER BY oper_date, received_at), 0) AS net
        FROM lines WHERE oper_date >= DATE '2018-01-01')
    SELECT s.* EXCLUDE (net), {cast_money(f"coalesce(balance_out, 0) + {signed_amount('char_type', 'net')}")} AS balance_after
    FROM summed s LEFT JOIN {latest_per_key("md_account_d")} USING (account_rk)
    LEFT JOIN (FROM ft_balance_f WHERE on_date = DATE '2017-12-31') USING (account_rk)"""

_CALENDAR_DAYS = len(Period(OPENING_DAY, QUARTER.last).days)
_RATES_OF_DAY = """FROM md_exchange_rate_d r
    WHERE r.currency_rk = d.currency_rk AND on_date BETWEEN data_actual_date AND data_actual_end_date"""

DAILY_RATE_CALENDAR = f"""
    SELECT on_date, currency_rk, (SELECT count(*) {_RATES_OF_DAY}) AS matching_rates,
           coalesce((SELECT last(reduced_cource ORDER BY data_actual_date) {_RATES_OF_DAY}), 1)::DECIMAL(14,8)
               AS applied_rate,
           {_last_known_rate_value("reduced_cource", "d")} AS last_known_rate,
           {_last_known_rate_value("r.data_actual_date", "d")} AS last_known_date
    FROM (SELECT currency_rk, DATE '{OPENING_DAY}' + unnest(range({_CALENDAR_DAYS}))::INT AS on_date
          FROM (SELECT currency_rk FROM md_currency_d UNION SELECT currency_rk FROM md_exchange_rate_d)) d"""

DEFAULT_RATE_EXPOSURE = f"""
    SELECT *, {cast_money("booked_rub * last_known_rate")} AS estimated_rub
    FROM (SELECT on_date, account_rk, v.currency_rk,
                 CASE WHEN t.currency_rk IS NULL THEN 'no_currency' WHEN rate_date IS NULL THEN 'no_rate'
                      ELSE 'null_rate' END AS cause,
                 {_last_known_rate_value("reduced_cource", "v")} AS last_known_rate,
                 {cast_money("debet_amount + credit_amount")} AS booked_rub
          FROM {daily_sums_with_rates(QUARTER)} t JOIN {effective_versions(legs())} v USING (on_date, account_rk)
          WHERE rate IS NULL AND NOT {IS_ROUBLE})"""

CURRENCY_REVALUATION = f"""
    SELECT *, {cast_money("balance_out * rate")} AS revalued_rub, {cast_money("revalued_rub - balance_out_rub")} AS difference_rub
    FROM (SELECT on_date, account_rk, currency_rk, balance_out, balance_out_rub,
                 {_last_known_rate_value("reduced_cource", "b")} AS rate
          FROM {QUARTER_BALANCES} b WHERE on_date = last_day(on_date) AND NOT {IS_ROUBLE})"""

CURRENCY_POSITION = f"""
    WITH p AS MATERIALIZED (
        SELECT on_date, currency_rk, {total("CASE char_type WHEN 'А' THEN balance_out END")} AS assets,
               {total("CASE char_type WHEN 'П' THEN balance_out END")} AS liabilities,
               {total(signed_amount("char_type", "balance_out"))} AS net_position,
               count(*) FILTER (char_type NOT IN ('А', 'П')) AS untyped_accounts
        FROM {QUARTER_BALANCES} GROUP BY ALL)
    SELECT p.* EXCLUDE (untyped_accounts), {cast_money("p.net_position - y.net_position")} AS day_change, p.untyped_accounts
    FROM p LEFT JOIN p y ON y.currency_rk = p.currency_rk AND y.on_date = p.on_date - 1"""

_EXPORTS = f"""(
    SELECT *, dense_rank() OVER (PARTITION BY sender ORDER BY file_id DESC) AS age FROM {accepted(FORM101_FEED)})"""

CONSOLIDATE_BRANCH_REPORTS = f"""
    SELECT {_REPORT_ROW}, count(DISTINCT sender) AS branches, {_totals(MEASURES)}
    FROM (SELECT DISTINCT sender, {columns(FORM101)} FROM {_EXPORTS} WHERE age = 1 AND NOT is_header) GROUP BY ALL"""

_EXPORT_SUMS = f"""(
    SELECT sender AS branch_id, {_REPORT_ROW}, {_totals(TOTALS)} FROM compared
    WHERE age = {{}} AND NOT is_header GROUP BY ALL)""".format

REPORT_EXPORT_DIFF = f"""
    WITH compared AS MATERIALIZED (FROM {_EXPORTS} QUALIFY max(age) OVER (PARTITION BY sender) >= 2)
    {report_diff_sql(_EXPORT_SUMS(2), _EXPORT_SUMS(1), ("branch_id", *REPORT_ROW_KEY))}"""

_RULE_DIFFERENCES = {
    **{name: f"{name}_total - {name}_rub - {name}_val" for name in FIGURES},
    "equation": f"balance_out_total - ({_EXPECTED_CLOSING})",
    "carry": """balance_in_total - (
        SELECT arg_max(p.balance_out_total, p.line_no) FROM lines p
        WHERE p.file_id = l.file_id AND p.sender = l.sender AND p.to_date = l.from_date - 1
          AND p.chapter IS NOT DISTINCT FROM l.chapter AND p.ledger_account IS NOT DISTINCT FROM l.ledger_account
          AND p.characteristic IS NOT DISTINCT FROM l.characteristic)""",
}

_RULE_ROWS = " UNION ALL ".join(
    f"SELECT file_id, line_no, '{rule}' AS rule, {cast_money(difference)} AS difference FROM lines l"
    for rule, difference in _RULE_DIFFERENCES.items()
)

REPORT_FILE_CHECKS = f"""
    WITH lines AS MATERIALIZED (
        SELECT file_id, sender, line_no, {_REPORT_ROW},
               {", ".join(f"coalesce({name}, 0) AS {name}" for name in MEASURES)}
        FROM {valid_rows_sql(FORM101_FEED)})
    SELECT * FROM ({_RULE_ROWS}) WHERE difference <> 0"""

FORM101_CARRY_BREAKS = f"""
    WITH counted AS MATERIALIZED (
        SELECT from_date, to_date, chapter, rpad(left(account_number, 5), 5, ' ') AS label, char_type, account_rk,
               balance_in, balance_out
        FROM {versions_with_figures(QUARTER, MONTHS)} LEFT JOIN md_ledger_account_s ON ledger_account = {LEDGER_NUMBER})
    SELECT day AS from_date, chapter, label AS ledger_account, char_type AS characteristic, account_rk,
           count(*) FILTER (side < 0) AS times_before, count(*) FILTER (side > 0) AS times_now,
           max(balance) AS balance_rub, {total("side * balance")} AS difference
    FROM (SELECT *, from_date AS day, 1 AS side, balance_in AS balance FROM counted
          UNION ALL SELECT *, to_date + 1, -1, balance_out FROM counted)
    WHERE day IN (DATE '2018-02-01', DATE '2018-03-01') GROUP BY 1, 2, 3, 4, 5 HAVING difference <> 0"""
