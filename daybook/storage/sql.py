"""DuckDB SQL reference queries, used to test the functions of the same name in ``queries``."""

from daybook.plans.sql import daily_sums, legs, cast_money, total, within
from daybook.quarter import FEBRUARY, QUARTER
from daybook.schemas import ACCOUNTS, DETAIL_TABLES, MARTS, POSTINGS, RECEIVED_POSTINGS
from daybook.sources.feeds import ACCOUNT_FEED, BALANCE_FEED, POSTING_FEED
from daybook.sources.sql import (
    POSTING_HISTORY,
    columns,
    valid_rows_sql,
    loaded_table_sql,
)

TABLE_SCAN = f"SELECT {columns(POSTINGS)} FROM ft_posting_f"

TABLE_APPEND = f"SELECT * FROM {POSTING_HISTORY}"

UPSERT_LAST_WINS = f"""
    SELECT {columns(ACCOUNTS)} FROM {valid_rows_sql(ACCOUNT_FEED)}
    QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY file_id DESC, line_no DESC) = 1"""

UPSERT_BY_KEY = f"SELECT * FROM {loaded_table_sql(ACCOUNT_FEED)}"

UPSERT_PARTIAL_COLUMNS = f"SELECT * FROM {loaded_table_sql(BALANCE_FEED)}"

INSERT_SELECT_COLUMNS = f"""
    SELECT on_date, account_rk, credit_amount, {cast_money("NULL")} AS credit_amount_rub,
           debet_amount, {cast_money("NULL")} AS debet_amount_rub
    FROM {daily_sums()}"""

TRUNCATE_RELOAD = "SELECT * FROM ft_balance_f WHERE on_date = DATE '2017-12-31'"

DROP_RECREATE = f"SELECT * FROM {loaded_table_sql(POSTING_FEED)}"

REPLACE_DAY = f"{TABLE_SCAN} WHERE oper_date <> DATE '2018-01-09' OR received_at < TIMESTAMP '2018-01-10'"

_KNOWN_OR_FEBRUARY = f"""(
    FROM ft_posting_f WHERE received_at < TIMESTAMP '2018-03-01' OR {within("oper_date", FEBRUARY)})"""

REPLACE_PERIOD = f"""
    SELECT date_trunc('month', on_date)::DATE AS from_date, last_day(on_date) AS to_date, account_rk,
           {total("credit_amount")} AS credit_amount, {total("debet_amount")} AS debet_amount
    FROM {legs(_KNOWN_OR_FEBRUARY)} WHERE {within("on_date", QUARTER)} GROUP BY ALL"""

CREATE_TABLES = " UNION ALL ".join(
    f"""SELECT '{spec.namespace}.{spec.name}' AS table_name, '{spec.ddl}' AS columns, count(*) AS row_count
        FROM {"range(0)" if spec in MARTS else spec.name}"""
    for spec in (RECEIVED_POSTINGS, *DETAIL_TABLES[1:], *MARTS)
)

CLONE_SCHEMA = "SELECT * FROM md_account_d"
