"""DuckDB reference SQL for the functions of the same name in ``queries``, used by the tests.

Approximate queries and models have no exact expected result, so they have no reference SQL.
"""

from daybook.plans.sql import (
    QUARTER_BALANCES,
    calendar,
    daily_sums,
    legs,
    cast_money,
    latest_per_key,
    signed_amount,
    total,
    within,
)
from daybook.quarter import QUARTER

AVERAGE_DAILY_BALANCE = f"""
    SELECT date_trunc('month', on_date)::DATE AS month, account_rk, count(balance_out_rub)::INT AS days,
           avg(balance_out_rub)::DOUBLE AS average_rub,
           min(balance_out_rub) AS min_rub, max(balance_out_rub) AS max_rub,
           first(on_date ORDER BY balance_out_rub DESC, on_date) FILTER (balance_out_rub IS NOT NULL) AS max_on
    FROM {QUARTER_BALANCES} GROUP BY ALL"""

NEGATIVE_BALANCE_SPELLS = f"""
    SELECT account_rk, min(on_date) AS first_day, max(on_date) AS last_day, count(*)::INT AS days,
           min(balance_out) AS lowest_balance, first(on_date ORDER BY balance_out, on_date) AS lowest_on,
           max(on_date) = DATE '2018-03-31' AS ongoing
    FROM (SELECT *, on_date - (row_number() OVER (PARTITION BY account_rk ORDER BY on_date))::INT AS run
          FROM {QUARTER_BALANCES} WHERE balance_out < 0)
    GROUP BY account_rk, run"""

BALANCE_INTERVALS = f"""
    SELECT account_rk, min(on_date) AS first_day, max(on_date) AS last_day, balance_out, balance_out_rub
    FROM (SELECT *, on_date - (row_number() OVER same)::INT AS run FROM {QUARTER_BALANCES}
          WINDOW same AS (PARTITION BY account_rk, balance_out, balance_out_rub ORDER BY on_date))
    GROUP BY account_rk, balance_out, balance_out_rub, run"""

_USED_AT_AGE = total("CASE WHEN DATE '2018-03-31' - on_date {} THEN used END").format

BALANCE_AGEING = f"""
    WITH typed AS (
        FROM {latest_per_key("md_account_d", where="DATE '2018-03-31' BETWEEN data_actual_date AND data_actual_end_date")}
        WHERE char_type IN ('А', 'П')),
    moves AS (
        SELECT account_rk, on_date, {signed_amount("char_type", "debet_amount - credit_amount")} AS amount
        FROM {daily_sums()} JOIN typed USING (account_rk) WHERE {within("on_date", QUARTER)}
        UNION ALL SELECT account_rk, on_date, balance_out FROM ft_balance_f JOIN typed USING (account_rk)
        WHERE on_date = DATE '2017-12-31'),
    inflows AS (
        SELECT *, sum(amount) OVER (PARTITION BY account_rk ORDER BY on_date DESC) AS since,
               least(since, balance) - least(since - amount, balance) AS used
        FROM moves JOIN (SELECT account_rk, {total("amount")} AS balance FROM moves GROUP BY ALL) USING (account_rk)
        WHERE amount > 0 AND balance > 0)
    SELECT account_rk, balance, {_USED_AT_AGE("< 30")} AS age_0_29, {_USED_AT_AGE("BETWEEN 30 AND 59")} AS age_30_59,
           {_USED_AT_AGE("BETWEEN 60 AND 89")} AS age_60_89, {_USED_AT_AGE(">= 90")} AS age_90_plus,
           min(on_date) FILTER (used > 0) AS oldest_date
    FROM inflows GROUP BY ALL"""

DORMANT_ACCOUNTS = f"""
    WITH posted AS {legs()}
    SELECT account_rk, account_number,
           (SELECT max(p.on_date) FROM posted p WHERE p.account_rk = b.account_rk AND p.on_date < DATE '2018-01-31')
               AS last_posted_on,
           balance_out, balance_out_rub
    FROM {QUARTER_BALANCES} b
    WHERE on_date = DATE '2018-03-31' AND account_rk NOT IN (
        SELECT account_rk FROM posted WHERE on_date BETWEEN DATE '2018-01-31' AND DATE '2018-03-31')"""

DAILY_POSTED_ACCOUNTS = f"""
    SELECT on_date, postings, debited, credited, posted, debited + credited - posted AS on_both_sides, first_seen
    FROM (SELECT on_date, count(*) FILTER (side = 'D') AS postings,
                 count(DISTINCT account_rk) FILTER (side = 'D') AS debited,
                 count(DISTINCT account_rk) FILTER (side = 'C') AS credited, count(DISTINCT account_rk) AS posted,
                 count(DISTINCT account_rk) FILTER (on_date = first_day) AS first_seen
          FROM {calendar(QUARTER)}
          LEFT JOIN (SELECT *, min(on_date) OVER (PARTITION BY account_rk) AS first_day FROM {legs()}) USING (on_date)
          GROUP BY on_date)"""

_ROLLING_SUMS = ", ".join(
    f"{cast_money(f'sum({side}_amount) OVER (w RANGE INTERVAL {window_days - 1} DAYS PRECEDING)')} AS {side}_{window_days}d"
    for window_days in (7, 30)
    for side in ("debet", "credit")
)

ROLLING_TURNOVER = f"""
    SELECT account_rk, on_date, {_ROLLING_SUMS}, (on_date - lag(on_date) OVER w)::INT AS days_since_previous
    FROM {daily_sums()} WINDOW w AS (PARTITION BY account_rk ORDER BY on_date)"""

ACCOUNT_CLUSTERS = f"""
    WITH RECURSIVE regular AS (
        SELECT debet_account_rk AS a, credit_account_rk AS b FROM ft_posting_f WHERE a <> b
        GROUP BY ALL HAVING count(DISTINCT oper_date) >= 2),
    links AS MATERIALIZED (SELECT a, b FROM regular INTERSECT SELECT b, a FROM regular),
    reach AS (
        SELECT account_rk, account_rk AS origin FROM {legs()}
        UNION SELECT b, origin FROM reach JOIN links ON a = account_rk AND origin < b)
    SELECT account_rk, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size,
           (SELECT count(*) FROM links WHERE a = account_rk) AS links
    FROM reach GROUP BY account_rk"""

_PAGERANK_ITERATIONS = ", ".join(
    f"""rank{iteration + 1} AS MATERIALIZED (
        SELECT account_rk, sent, n,
               0.15::DOUBLE / n + 0.85::DOUBLE * (coalesce(received, 0)
                                                  + coalesce(sum(score) FILTER (sent IS NULL) OVER (), 0) / n) AS score
        FROM rank{iteration} LEFT JOIN (SELECT b AS account_rk, sum(score * weight / sent) AS received
                                   FROM edges JOIN rank{iteration} r ON r.account_rk = a GROUP BY b) USING (account_rk))"""
    for iteration in range(20)
)

ACCOUNT_FLOW_RANK = f"""
    WITH edges AS MATERIALIZED (
        SELECT debet_account_rk AS a, credit_account_rk AS b, count(*) AS weight FROM ft_posting_f
        WHERE a <> b GROUP BY ALL),
    rank0 AS MATERIALIZED (
        SELECT account_rk, sent, count(*) OVER () AS n, 1::DOUBLE / count(*) OVER () AS score
        FROM (SELECT DISTINCT account_rk FROM {legs()})
        LEFT JOIN (SELECT a AS account_rk, sum(weight) AS sent FROM edges GROUP BY a) USING (account_rk)),
    {_PAGERANK_ITERATIONS}
    SELECT account_rk, score FROM rank20"""

TRACE_UNKNOWN_FUNDS = """
    WITH RECURSIVE flows AS MATERIALIZED (
        SELECT DISTINCT debet_account_rk AS a, credit_account_rk AS b, oper_date AS day,
               a NOT IN (SELECT account_rk FROM md_account_d) AS from_source
        FROM ft_posting_f WHERE debet_amount > 0),
    within_hops AS (
        SELECT b AS account_rk, min(day) AS day, 1 AS hops, true AS improved FROM flows WHERE from_source GROUP BY b
        UNION ALL
        (SELECT account_rk, min(day), hops + 1, min(day) IS DISTINCT FROM min(day) FILTER (was_known) AS is_earlier
         FROM (SELECT account_rk, day, hops, true AS was_known FROM within_hops
               UNION ALL
               SELECT b, f.day, hops, false FROM within_hops w JOIN flows f ON a = account_rk AND f.day >= w.day)
         GROUP BY account_rk, hops QUALIFY bool_or(is_earlier) OVER ()))
    SELECT account_rk, min(day) AS first_reached, min(hops) AS hops FROM within_hops
    WHERE account_rk IN (SELECT account_rk FROM md_account_d) GROUP BY account_rk"""

CIRCULAR_FLOWS = f"""
    WITH flows AS (
        SELECT oper_date, debet_account_rk AS payer, credit_account_rk AS payee, {total("debet_amount")} AS amount
        FROM ft_posting_f WHERE debet_amount > 0 AND payer <> payee GROUP BY ALL)
    SELECT ab.oper_date, ab.payer AS account_a, bc.payer AS account_b, ca.payer AS account_c,
           ab.amount AS amount_ab, bc.amount AS amount_bc, ca.amount AS amount_ca
    FROM flows ab
    JOIN flows bc ON bc.oper_date = ab.oper_date AND bc.payer = ab.payee
    JOIN flows ca ON ca.oper_date = ab.oper_date AND ca.payer = bc.payee AND ca.payee = ab.payer
    WHERE ab.payer < bc.payer AND ab.payer < ca.payer"""
