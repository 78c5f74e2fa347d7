"""DuckDB reference SQL for testing the functions of the same name in ``queries``.

Each statement is a batch query whose rows must match the final output of the stream.
"""

from daybook.controls.sql import IS_MIRROR
from daybook.plans.sql import QUARTER_BALANCES, QUARTER_REPORTS, total, turnover
from daybook.schemas import MEASURES, POSTINGS, REPORT_ROW_KEY
from daybook.sources.feeds import ACCOUNT_FEED, POSTING_FEED
from daybook.sources.sql import columns, valid_rows_sql, loaded_table_sql

STREAM_LOAD_POSTINGS = (
    f"SELECT file_id, {columns(POSTINGS)} FROM {valid_rows_sql(POSTING_FEED)}"
)

STREAM_UPSERT_ACCOUNTS = f"""
    SELECT a.*, source_file_id FROM {loaded_table_sql(ACCOUNT_FEED)} a
    LEFT JOIN (SELECT data_actual_date, account_rk, max(file_id) AS source_file_id
               FROM {valid_rows_sql(ACCOUNT_FEED)} GROUP BY ALL) USING (data_actual_date, account_rk)"""

STREAM_ACCOUNT_TURNOVER = f"SELECT * FROM {turnover(None)}"

STREAM_ACCOUNT_BALANCE = f"""
    SELECT account_rk, balance_out, balance_out_rub FROM {QUARTER_BALANCES} WHERE on_date = DATE '2018-03-31'"""

STREAM_FORM101 = f"SELECT {', '.join(REPORT_ROW_KEY + MEASURES)} FROM {QUARTER_REPORTS}"

STREAM_DISTINCT_POSTINGS = f"SELECT DISTINCT {columns(POSTINGS)} FROM ft_posting_f"

STREAM_ARRIVAL_MONITOR = """
    SELECT date_trunc('hour', received_at) AS window_start, count(*) AS postings,
           count(*) FILTER (oper_date < received_at::DATE) AS back_dated,
           count(*) FILTER (credit_amount IS NULL OR debet_amount IS NULL) AS incomplete,
           count(*) FILTER (credit_account_rk NOT IN (SELECT account_rk FROM md_account_d)
                            OR debet_account_rk NOT IN (SELECT account_rk FROM md_account_d)) AS unknown_account,
           min(oper_date) AS oldest_oper_date
    FROM ft_posting_f GROUP BY 1"""

STREAM_DEBIT_BURSTS = f"""
    SELECT debet_account_rk, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS postings,
           {total("debet_amount")} AS debet_amount
    FROM (SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
                        OVER (PARTITION BY debet_account_rk ORDER BY received_at) AS burst
          FROM (SELECT *, received_at - lag(received_at)
                              OVER (PARTITION BY debet_account_rk ORDER BY received_at) AS pause
                FROM ft_posting_f))
    GROUP BY debet_account_rk, burst HAVING count(*) >= 3"""

STREAM_REVERSAL_ALERTS = f"""
    SELECT DISTINCT p.* EXCLUDE (oper_date), m.received_at AS reversal_received_at
    FROM ft_posting_f p JOIN ft_posting_f m ON {IS_MIRROR}
    WHERE m.received_at > p.received_at AND m.received_at <= p.received_at + INTERVAL 72 HOURS"""
