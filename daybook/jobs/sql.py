"""DuckDB SQL equivalents of the same-named functions in ``queries``, used as test references."""

from datetime import date

from daybook import schemas
from daybook.periods import Period
from daybook.plans.sql import (
    QUARTER_REPORTS,
    TableNames,
    balances,
    calendar,
    cast_money,
    opening,
    daily_sums_with_rates,
    report,
    signed_amount,
    total,
    turnover,
)
from daybook.quarter import (
    FEBRUARY,
    FIRST_WORKING_DAY,
    JANUARY,
    MARCH,
    MONTHS,
    OPENING_DAY,
    QUARTER,
)
from daybook.schemas import FIGURES, REPORT_ROW_KEY
from daybook.sources import feeds
from daybook.sources.archive import INBOUND_FEEDS
from daybook.sources.sql import (
    POSTING_HISTORY,
    accepted,
    checked,
    valid_rows_sql,
    loaded_table_sql,
)

_APRIL = Period(date(2018, 4, 1), date(2018, 4, 30))
_LOADED_TABLES = TableNames(
    "new_postings", "new_balances", "new_accounts", "new_rates", "new_chart"
)


def _post_load_ctes(postings_sql: str) -> str:
    return f"""
        WITH new_postings AS MATERIALIZED {postings_sql},
             new_balances AS MATERIALIZED {loaded_table_sql(feeds.BALANCE_FEED)},
             new_accounts AS MATERIALIZED {loaded_table_sql(feeds.ACCOUNT_FEED)},
             new_rates AS MATERIALIZED {loaded_table_sql(feeds.RATE_FEED)},
             new_chart AS MATERIALIZED {loaded_table_sql(feeds.CHART_FEED)}"""


def _received_before(cutoff_date: str) -> TableNames:
    return TableNames(
        postings=f"(FROM ft_posting_f WHERE received_at < TIMESTAMP '{cutoff_date}')"
    )


def report_diff_sql(
    old_report: str, new_report: str, keys: tuple[str, ...] = REPORT_ROW_KEY
) -> str:
    """Build a query for rows whose totals differ between two reports. Each report must be unique on ``keys``."""
    deltas = {
        f"{name}_change": f"coalesce(n.{name}_total, 0) - coalesce(o.{name}_total, 0)"
        for name in FIGURES
    }
    return f"""
        SELECT {", ".join(f"coalesce(n.{key}, o.{key}) AS {key}" for key in keys)},
               CASE WHEN o.turn_deb_total IS NULL THEN 'added' WHEN n.turn_deb_total IS NULL THEN 'removed'
                    ELSE 'changed' END AS change,
               {", ".join(f"{cast_money(delta)} AS {name}" for name, delta in deltas.items())}
        FROM {old_report} o FULL JOIN {new_report} n ON {" AND ".join(f"o.{key} IS NOT DISTINCT FROM n.{key}" for key in keys)}
        WHERE {" OR ".join(f"o.{name}_total IS DISTINCT FROM n.{name}_total" for name in FIGURES)}"""


LOAD_POSTINGS = f"SELECT * FROM {loaded_table_sql(feeds.POSTING_FEED)}"
LOAD_BALANCES = f"SELECT * FROM {loaded_table_sql(feeds.BALANCE_FEED)}"
LOAD_ACCOUNTS = f"SELECT * FROM {loaded_table_sql(feeds.ACCOUNT_FEED)}"
LOAD_CURRENCIES = f"SELECT * FROM {loaded_table_sql(feeds.CURRENCY_FEED)}"
LOAD_EXCHANGE_RATES = f"SELECT * FROM {loaded_table_sql(feeds.RATE_FEED)}"
LOAD_LEDGER_ACCOUNTS = f"SELECT * FROM {loaded_table_sql(feeds.CHART_FEED)}"
JOB_IMPORT_FORM101 = f"SELECT * FROM {loaded_table_sql(feeds.FORM101_FEED)}"

JOB_LOAD_ALL = " UNION ALL ".join(
    f"""SELECT '{feed.name}' AS table_name, count(*) FILTER (bad = 0) AS files_loaded,
               count(*) FILTER (bad > 0) AS files_refused,
               coalesce(sum(lines) FILTER (bad = 0), 0)::BIGINT AS lines_loaded,
               (SELECT count(*) FROM {feed.name}) AS rows_before, (SELECT count(*) FROM {loaded_table_sql(feed)}) AS rows_after
        FROM (SELECT count(reason) AS bad, count(*) - 1 AS lines FROM {checked(feed)} GROUP BY file_id)"""
    for feed in feeds.DETAIL_FEEDS
)

APPEND_POSTINGS = f"""
    SELECT oper_date, count(received_at) AS rows_before, count(*) - count(received_at) AS rows_added,
           {total("credit_amount")} AS credit_amount, {total("debet_amount")} AS debet_amount
    FROM (FROM ft_posting_f UNION ALL BY NAME FROM {loaded_table_sql(feeds.POSTING_FEED)}) GROUP BY ALL"""

QUARANTINE_BAD_LINES = " UNION ALL ".join(
    f"SELECT sender AS table_name, file_id, line_no, reason FROM {checked(feed)} WHERE reason IS NOT NULL"
    for feed in feeds.DETAIL_FEEDS
)

UPSERT_CHANGE_FEED = f"""
    SELECT on_date, account_rk,
           CASE WHEN o.account_rk IS NULL THEN 'insert'
                WHEN o.currency_rk IS DISTINCT FROM n.currency_rk OR o.balance_out IS DISTINCT FROM n.balance_out
                THEN 'update' ELSE 'same' END AS change,
           o.currency_rk AS old_currency_rk, n.currency_rk AS new_currency_rk,
           o.balance_out AS old_balance_out, n.balance_out AS new_balance_out, line_count, last_file_id, last_line_no
    FROM (SELECT on_date, account_rk, count(*) AS line_count, max(file_id) AS last_file_id,
                 last(line_no ORDER BY file_id, line_no) AS last_line_no
          FROM {valid_rows_sql(feeds.BALANCE_FEED)} GROUP BY ALL)
    JOIN {loaded_table_sql(feeds.BALANCE_FEED)} n USING (on_date, account_rk)
    LEFT JOIN ft_balance_f o USING (on_date, account_rk)"""

OPENING_BALANCE = f"SELECT * FROM {opening(JANUARY, every_rate=True)}"

ACCOUNT_TURNOVER_DAY = (
    f"SELECT * FROM {turnover(Period.of_day(FIRST_WORKING_DAY), every_rate=True)}"
)

ACCOUNT_TURNOVER_RANGE = f"SELECT * FROM {turnover(JANUARY, every_rate=True)}"

_ROLLED = cast_money(
    "coalesce(balance_out{0}, 0) + "
    + signed_amount("char_type", "coalesce(debet_amount{0} - credit_amount{0}, 0)")
).format

ACCOUNT_BALANCE_DAY = f"""
    SELECT DATE '2018-01-01' AS on_date, account_rk, {_ROLLED("")} AS balance_out, {_ROLLED("_rub")} AS balance_out_rub
    FROM md_account_d
    LEFT JOIN {turnover(Period.of_day(JANUARY.first), every_rate=True)} USING (account_rk)
    LEFT JOIN ({OPENING_BALANCE}) USING (account_rk)
    WHERE DATE '2018-01-01' BETWEEN data_actual_date AND data_actual_end_date"""

ACCOUNT_BALANCE_RANGE = f"SELECT * FROM {balances(JANUARY)}"

FORM101 = f"SELECT * FROM {report(JANUARY, [JANUARY])}"

JOB_BUILD_MARTS = f"""
    SELECT mart, on_date, count(*) AS row_count, {total("amount")} AS total_rub
    FROM (SELECT 'turnover' AS mart, on_date, debet_amount_rub AS amount FROM {turnover(JANUARY)}
          UNION ALL SELECT 'balance', on_date, balance_out_rub FROM {balances(JANUARY)}
          UNION ALL SELECT 'form101', to_date, balance_out_total FROM ({FORM101}))
    GROUP BY ALL"""

FORM101_BACKFILL = f"SELECT * FROM {QUARTER_REPORTS}"

FORM101_REPLACE_PERIOD = f"""
    SELECT * FROM {report(QUARTER, [FEBRUARY], _received_before("2018-03-01"))}
    UNION ALL SELECT * FROM {report(QUARTER, [Period(date(2018, 2, 28), date(2018, 3, 30))])}"""

JOB_EXPORT_FORM101 = f"""
    SELECT {", ".join(f"nullif({name}::VARCHAR, '') AS {name}" for name in schemas.FORM101.columns)}
    FROM {QUARTER_REPORTS}"""

JOB_FILES_TO_REPORT = f"""{_post_load_ctes(loaded_table_sql(feeds.POSTING_FEED))}
    SELECT * REPLACE (nullif(chapter, '') AS chapter, nullif(characteristic, '') AS characteristic)
    FROM {report(_APRIL, [_APRIL], _LOADED_TABLES)}"""

LATE_POSTING_RESTATEMENT = f"""
    SELECT on_date, account_rk, o.balance_out AS old_balance_out, n.balance_out AS new_balance_out,
           o.balance_out_rub AS old_balance_out_rub, n.balance_out_rub AS new_balance_out_rub
    FROM {balances(JANUARY, _received_before("2018-02-01"))} o JOIN {balances(JANUARY)} n USING (on_date, account_rk)
    WHERE o.balance_out IS DISTINCT FROM n.balance_out OR o.balance_out_rub IS DISTINCT FROM n.balance_out_rub"""

_REVALUED = cast_money(
    f"{cast_money('n.{0} * n.applied')} - {cast_money('o.{0} * o.applied')}"
).format

RATE_CORRECTION_RESTATEMENT = f"""
    SELECT on_date, account_rk, o.applied AS old_rate, n.applied AS new_rate,
           {_REVALUED("credit_amount")} AS credit_change_rub, {_REVALUED("debet_amount")} AS debet_change_rub
    FROM {daily_sums_with_rates(QUARTER)} o
    JOIN {daily_sums_with_rates(QUARTER, TableNames(rates=loaded_table_sql(feeds.RATE_FEED)))} n USING (on_date, account_rk)
    WHERE o.applied <> n.applied"""

REFRESH_REPORTS_AFTER_DELIVERY = f"""
    {_post_load_ctes(POSTING_HISTORY)} {report_diff_sql(QUARTER_REPORTS, report(QUARTER, MONTHS, _LOADED_TABLES))}"""

JOB_CLOSE_NEXT_MONTH = f"""
    SELECT 'form101' AS mart, to_date AS on_date, chapter, ledger_account, characteristic, 1::BIGINT AS row_count,
           {", ".join(f"{name}_total AS {name}" for name in FIGURES)}
    FROM {QUARTER_REPORTS}
    UNION ALL BY NAME
    SELECT 'turnover' AS mart, on_date, count(*) AS row_count, {total("debet_amount_rub")} AS turn_deb,
           {total("credit_amount_rub")} AS turn_cre
    FROM {turnover(QUARTER)} GROUP BY on_date
    UNION ALL BY NAME
    SELECT 'balance' AS mart, on_date, count(*) AS row_count, {total("balance_out_rub")} AS balance_out
    FROM {balances(QUARTER)} GROUP BY on_date"""

PASSED_OVER_VERSIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key} AS owner_rk, data_actual_date, data_actual_end_date, used_actual_date,
               min(on_date) AS first_day, max(on_date) AS last_day
        FROM (SELECT *, on_date - row_number() OVER (PARTITION BY {key}, data_actual_date, used_actual_date
                                                     ORDER BY on_date)::INT AS run
              FROM (SELECT *, max(data_actual_date) OVER (PARTITION BY {key}, on_date) AS used_actual_date
                    FROM {table} JOIN {calendar(period)} ON on_date BETWEEN data_actual_date AND data_actual_end_date)
              WHERE data_actual_date < used_actual_date)
        GROUP BY 2, 3, 4, 5, run"""
    for table, key, period in (
        ("md_account_d", "account_rk", QUARTER),
        ("md_exchange_rate_d", "currency_rk", Period(OPENING_DAY, QUARTER.last)),
    )
)

WAREHOUSE_SQL = f"""
    WITH posted AS (
        SELECT oper_date AS on_date, count(*) AS n, count(received_at) AS old, max(received_at) AS last_old_arrival,
               {total("debet_amount")} AS debited, {total("credit_amount")} AS credited
        FROM (FROM ft_posting_f UNION ALL BY NAME FROM {loaded_table_sql(feeds.POSTING_FEED)}) GROUP BY ALL),
    summed AS (
        SELECT on_date, count(*) AS n, {total("debet_amount")} AS debited, {total("credit_amount")} AS credited
        FROM {turnover(QUARTER)} GROUP BY ALL),
    held AS (SELECT on_date, count(*) AS n FROM {balances(QUARTER)} GROUP BY ALL)
    SELECT on_date, coalesce(p.n, 0) AS postings, coalesce(p.n - old, 0) AS new_postings, last_old_arrival,
           coalesce(s.n, 0) AS turnover_rows, coalesce(h.n, 0) AS balance_rows,
           CASE WHEN on_date BETWEEN DATE '{MARCH.first}' AND DATE '{MARCH.last}'
                THEN (SELECT count(*) FROM {report(QUARTER, [MARCH])}) ELSE 0 END AS report_rows,
           {cast_money("coalesce(p.debited, 0) - coalesce(s.debited, 0)")} AS debet_gap,
           {cast_money("coalesce(p.credited, 0) - coalesce(s.credited, 0)")} AS credit_gap
    FROM posted p FULL JOIN held h USING (on_date) LEFT JOIN summed s USING (on_date)"""

_SOURCES = {
    "inbound_lines": INBOUND_FEEDS,
    "reference_lines": [
        feed for feed in feeds.DETAIL_FEEDS if feed not in INBOUND_FEEDS
    ],
}


def _file_validation_sql(source: str, feed: feeds.Feed, sender_columns: str) -> str:
    return f"""
        SELECT '{source}' AS source, file_id, {sender_columns}, IF(count(reason) = 0, 'accepted', 'refused') AS verdict,
               count(*) - 1 AS data_lines, count(reason) AS bad_lines,
               min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line, arg_min(reason, line_no) AS first_reason,
               string_agg(DISTINCT reason, ',' ORDER BY reason) AS reasons
        FROM {checked(feed)} GROUP BY file_id, sender"""


CHECKED_FILES = " UNION ALL BY NAME ".join(
    [
        _file_validation_sql(
            "report_lines",
            feeds.FORM101_FEED,
            "NULL::VARCHAR AS table_name, sender AS branch_id",
        )
    ]
    + [
        _file_validation_sql(source, feed, "sender AS table_name")
        for source, source_feeds in _SOURCES.items()
        for feed in source_feeds
    ]
    + [
        f"""SELECT DISTINCT '{source}' AS source, file_id, table_name, 'unclaimed' AS verdict
            FROM {source} WHERE table_name NOT IN {tuple(feed.name for feed in source_feeds)}"""
        for source, source_feeds in _SOURCES.items()
    ]
)


def _withdrawal_sql(feed: feeds.Feed) -> str:
    spec = feed.table
    diff_condition = " OR ".join(
        f"b.{name} IS DISTINCT FROM a.{name}" for name in spec.value_columns
    )
    changed_count_sql = f"SELECT count(*) FROM with_all b JOIN without_it a USING ({', '.join(spec.key)}) WHERE {diff_condition}"
    history_union = "" if spec.key else f"UNION ALL BY NAME FROM {spec.name}"
    control_column = schemas.CONTROL_COLUMNS.get(spec)
    return f"""(
        WITH longest AS MATERIALIZED (
            SELECT file_id FROM {accepted(feed)} GROUP BY ALL ORDER BY count(*) DESC, file_id LIMIT 1),
        with_all AS MATERIALIZED (FROM {loaded_table_sql(feed)} {history_union}),
        without_it AS MATERIALIZED (FROM {loaded_table_sql(feed, "file_id NOT IN (FROM longest)")} {history_union})
        SELECT '{spec.name}' AS table_name, (FROM longest) AS file_id, (SELECT count(*) FROM with_all) AS rows_before,
               count(*) AS rows_after, ({changed_count_sql if spec.key else 0})::BIGINT AS rows_changed,
               {total(control_column) if control_column else cast_money("NULL")} AS control_total
        FROM without_it)"""


JOB_WITHDRAW_FILES = " UNION ALL ".join(map(_withdrawal_sql, feeds.DETAIL_FEEDS))
