"""SQL freshness check that compares the stored marts with the loaded postings by date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from daybook.jobs.marts import MART_STEP
from daybook.schemas import MONEY
from daybook.storage.warehouse import Warehouse

_MART_LAG_SQL = f"""
WITH arrivals AS (
    SELECT *, coalesce(received_at BETWEEN (
                  SELECT coalesce(max(log_date_time), TIMESTAMP_NTZ '0001-01-01') FROM logs.logs
                  WHERE log_info LIKE 'End {MART_STEP.format(mart="account_turnover_f", period="%")}')
              AND convert_timezone('UTC', localtimestamp()), false) AS is_new
    FROM ds.ft_posting_f),
posted AS (
    SELECT oper_date AS on_date, count(*) AS n, count_if(is_new) AS new, sum(debet_amount) AS debited,
           sum(credit_amount) AS credited, max(received_at) FILTER (WHERE NOT is_new) AS last_old_arrival
    FROM arrivals GROUP BY oper_date),
summed AS (
    SELECT on_date, count(*) AS n, sum(debet_amount) AS debited, sum(credit_amount) AS credited
    FROM dm.dm_account_turnover_f GROUP BY on_date),
held AS (SELECT on_date, count(*) AS n FROM dm.dm_account_balance_f GROUP BY on_date),
reported AS (
    SELECT on_date, count(*) AS n
    FROM dm.dm_f101_round_f LATERAL VIEW explode(sequence(from_date, to_date)) AS on_date GROUP BY on_date)
SELECT on_date, coalesce(posted.n, 0) AS postings, coalesce(new, 0) AS new_postings, last_old_arrival,
       coalesce(summed.n, 0) AS turnover_rows, coalesce(held.n, 0) AS balance_rows,
       coalesce(reported.n, 0) AS report_rows,
       CAST(coalesce(posted.debited, 0) - coalesce(summed.debited, 0) AS {MONEY}) AS debet_gap,
       CAST(coalesce(posted.credited, 0) - coalesce(summed.credited, 0) AS {MONEY}) AS credit_gap
FROM posted FULL JOIN held USING (on_date) LEFT JOIN summed USING (on_date) LEFT JOIN reported USING (on_date)
"""


def compute_mart_lag(warehouse: Warehouse) -> DataFrame:
    """Return per-table row counts and amounts missing from turnover for each date with postings or balances.

    ``new_postings`` counts postings received after the last turnover step completed; their dates need rebuilding.
    """
    return warehouse.sql(_MART_LAG_SQL)
