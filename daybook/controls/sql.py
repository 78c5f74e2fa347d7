"""DuckDB SQL equivalents of the same-named functions in ``queries``, used as test references."""

from daybook.plans.sql import (
    LEDGER_NUMBER,
    QUARTER_BALANCES,
    CONVERTED_POSTINGS,
    legs,
    cast_money,
    latest_per_key,
    total,
)
from daybook.schemas import DETAIL_TABLES, POSTINGS, TableSpec
from daybook.sources.feeds import BALANCE_FEED
from daybook.sources.sql import columns, loaded_table_sql

_ATTRIBUTES = ("account_number", "char_type", "currency_rk", "currency_code")

ACCOUNT_INTERVAL_FAULTS = """
    WITH v AS (SELECT account_rk, data_actual_date AS s, data_actual_end_date AS e FROM md_account_d),
    w AS (SELECT *, (SELECT max(p.e) FROM v p WHERE p.account_rk = v.account_rk AND p.s < v.s AND p.s <= p.e) AS reach
          FROM v WHERE s <= e)
    SELECT *, (to_date - from_date + 1)::INT AS days FROM (
        SELECT account_rk, s AS data_actual_date, 'overlap' AS fault, s AS from_date, least(e, reach) AS to_date
        FROM w WHERE s <= reach
        UNION ALL SELECT account_rk, s, 'gap', reach + 1, s - 1 FROM w WHERE s > reach + 1
        UNION ALL SELECT account_rk, s, 'reversed', NULL, NULL FROM v WHERE e < s)"""

ACCOUNT_HISTORY_REPAIR = f"""
    WITH cuts AS (
        SELECT *, lead(day) OVER w - 1 AS until, row_number() OVER w AS n
        FROM (SELECT account_rk, data_actual_date AS day FROM md_account_d
              UNION SELECT account_rk, data_actual_end_date + 1 FROM md_account_d)
        WINDOW w AS (PARTITION BY account_rk ORDER BY day)),
    described AS (
        SELECT * FROM cuts JOIN md_account_d USING (account_rk)
        WHERE day BETWEEN data_actual_date AND data_actual_end_date
        QUALIFY row_number() OVER (PARTITION BY account_rk, day ORDER BY data_actual_date DESC) = 1)
    SELECT min(day) AS data_actual_date, max(until) AS data_actual_end_date, account_rk, {", ".join(_ATTRIBUTES)}
    FROM (SELECT *, n - row_number() OVER (PARTITION BY account_rk, {", ".join(_ATTRIBUTES)} ORDER BY day) AS run
          FROM described)
    GROUP BY account_rk, {", ".join(_ATTRIBUTES)}, run"""

ACCOUNT_CHANGES = " UNION ALL ".join(
    f"""SELECT account_rk, data_actual_date AS changed_on, '{name}' AS attribute,
               lag({name}::VARCHAR) OVER (PARTITION BY account_rk ORDER BY data_actual_date) AS old_value,
               {name}::VARCHAR AS new_value
        FROM md_account_d QUALIFY old_value <> new_value""" for name in _ATTRIBUTES
)

ACCOUNT_CURRENCY_CONFLICTS = f"""
    SELECT account_rk,
           CASE WHEN snapshots = 0 THEN 'no_snapshot' WHEN snapshot_currency_rk IS NULL THEN 'null_currency'
                WHEN snapshot_currency_rk <> account_currency_rk THEN 'differs'
                WHEN snapshots > 1 THEN 'several_snapshots' END AS problem,
           snapshots, snapshot_currency_rk, account_currency_rk, legs
    FROM (SELECT p.*, b.currency_rk AS snapshot_currency_rk, a.currency_rk AS account_currency_rk,
                 (SELECT count(*) FROM ft_balance_f s WHERE s.account_rk = p.account_rk) AS snapshots
          FROM (SELECT account_rk, count(*) AS legs FROM {legs()} GROUP BY ALL) p
          LEFT JOIN {latest_per_key("ft_balance_f", "on_date")} b USING (account_rk)
          LEFT JOIN {latest_per_key("md_account_d")} a USING (account_rk))
    WHERE problem IS NOT NULL"""


def _orphan_keys_sql(
    source: str, target: str, value: str | None = None, key: str | None = None
) -> str:
    (table, column), (target_table, target_column) = source.split("."), target.split(
        "."
    )
    return f"""
        SELECT '{source}' AS rule, count(*) AS rows_checked, count(*) - count(v) AS rows_null,
               count(v) FILTER (broken) AS rows_broken, count(DISTINCT v) FILTER (broken) AS values_broken
        FROM (SELECT {value or column} AS v,
                     ({key or column} IN (SELECT {target_column} FROM {target_table})) IS NOT TRUE AS broken
              FROM {table})"""


REFERENTIAL_INTEGRITY_REPORT = " UNION ALL ".join(
    [
        _orphan_keys_sql("ft_posting_f.credit_account_rk", "md_account_d.account_rk"),
        _orphan_keys_sql("ft_posting_f.debet_account_rk", "md_account_d.account_rk"),
        _orphan_keys_sql("ft_balance_f.account_rk", "md_account_d.account_rk"),
        _orphan_keys_sql("ft_balance_f.currency_rk", "md_currency_d.currency_rk"),
        _orphan_keys_sql("md_account_d.currency_rk", "md_currency_d.currency_rk"),
        _orphan_keys_sql("md_exchange_rate_d.currency_rk", "md_currency_d.currency_rk"),
        _orphan_keys_sql(
            "md_account_d.account_number",
            "md_ledger_account_s.ledger_account",
            value="left(account_number, 5)",
            key=LEDGER_NUMBER,
        ),
    ]
)


def _build_constraint_checks(spec: TableSpec) -> list[tuple[str, str, str]]:
    rules = [
        ("not_null", f.name, f"count(*) - count({f.name})")
        for f in spec.fields
        if f.required
    ]
    rules += [
        ("max_length", f.name, f"count(*) FILTER (length({f.name}) > {f.max_length})")
        for f in spec.fields
        if f.max_length
    ]
    key = ", ".join(spec.key)
    return rules + (
        [("unique", key, f"count(*) - count(DISTINCT ({key}))")] if key else []
    )


CHECK_CONSTRAINTS = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, '{rule}' AS rule, '{col_names}' AS "columns", {count_sql} AS rows_broken
        FROM {spec.name}"""
    for spec in DETAIL_TABLES
    for rule, col_names, count_sql in _build_constraint_checks(spec)
)

_NO_VERSION = (
    "NOT EXISTS (FROM md_account_d v WHERE v.account_rk = l.account_rk AND {})".format
)

POSTINGS_OUTSIDE_VALIDITY = f"""
    SELECT on_date AS oper_date, account_rk,
           CASE WHEN {_NO_VERSION("true")} THEN 'unknown'
                WHEN {_NO_VERSION("data_actual_date <= on_date")} THEN 'not_open'
                WHEN {_NO_VERSION("data_actual_end_date >= on_date")} THEN 'closed' ELSE 'gap' END AS reason,
           legs, debet_amount, credit_amount
    FROM (SELECT on_date, account_rk, count(*) AS legs, {total("debet_amount")} AS debet_amount,
                 {total("credit_amount")} AS credit_amount FROM {legs()} GROUP BY ALL) l
    WHERE {_NO_VERSION("on_date BETWEEN data_actual_date AND data_actual_end_date")}"""

BALANCE_RECONCILIATION = f"""
    SELECT account_rk, c.balance_out AS computed, r.balance_out AS reported,
           {cast_money("c.balance_out - r.balance_out")} AS difference,
           CASE WHEN r.on_date IS NULL THEN 'not_reported' WHEN c.on_date IS NULL THEN 'not_computed'
                WHEN difference IS NULL THEN 'unknown' WHEN difference = 0 THEN 'equal' ELSE 'differs' END AS status
    FROM (FROM {QUARTER_BALANCES} WHERE on_date = DATE '2018-03-31') c
    FULL JOIN (FROM {loaded_table_sql(BALANCE_FEED)} WHERE on_date = DATE '2018-03-31') r USING (account_rk)"""

DOUBLE_ENTRY_CHECK = f"""
    SELECT *, {cast_money("debet_amount_rub - credit_amount_rub")} AS difference_rub
    FROM (SELECT oper_date, count(*) AS postings,
                 count(*) FILTER (debet_amount IS NULL OR credit_amount IS NULL) AS incomplete,
                 count(*) FILTER (abs(debet_amount_rub - credit_amount_rub) > 1) AS unbalanced,
                 {total("debet_amount_rub")} AS debet_amount_rub, {total("credit_amount_rub")} AS credit_amount_rub
          FROM {CONVERTED_POSTINGS} GROUP BY ALL)"""

REPEATED_POSTINGS = f"""
    SELECT {columns(POSTINGS)}, count(*) AS copies, count(DISTINCT received_at) AS arrivals,
           min(received_at) AS first_received_at, max(received_at) AS last_received_at,
           {cast_money("sum(debet_amount) - max(debet_amount)")} AS excess_debet_amount
    FROM ft_posting_f GROUP BY ALL HAVING count(*) > 1"""

# Join condition: posting m reverses posting p (debit and credit sides swapped).
IS_MIRROR = """p.debet_account_rk <> p.credit_account_rk
    AND m.debet_account_rk = p.credit_account_rk AND m.credit_account_rk = p.debet_account_rk
    AND m.debet_amount = p.credit_amount AND m.credit_amount = p.debet_amount"""

REVERSED_POSTINGS = f"""
    SELECT *, last_day(reversed_on) > last_day(oper_date) AS crosses_month
    FROM (SELECT p.* EXCLUDE (received_at), min(m.oper_date) AS reversed_on
          FROM ft_posting_f p JOIN ft_posting_f m ON {IS_MIRROR} AND m.oper_date - p.oper_date BETWEEN 0 AND 7
          GROUP BY ALL)"""

POSTING_LATENESS = """
    SELECT oper_date, count(*) AS postings, count(*) FILTER (delay > 0) AS late,
           count(*) FILTER (received_at::DATE > last_day(oper_date)) AS after_month_end, max(delay) AS max_delay,
           list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS days_to_95,
           list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS days_to_99
    FROM (SELECT *, greatest(received_at::DATE - oper_date, 0)::INT AS delay FROM ft_posting_f) GROUP BY oper_date"""

UNUSUAL_AMOUNTS = f"""
    SELECT oper_date, credit_account_rk, debet_account_rk, debet_amount,
           {cast_money("q3 + 3 * (q3 - q1)")} AS upper_limit, n AS history_postings
    FROM ft_posting_f
    JOIN (SELECT debet_account_rk, count(*) AS n,
                 list(debet_amount ORDER BY debet_amount)[(count(*) + 3) // 4] AS q1,
                 list(debet_amount ORDER BY debet_amount)[(3 * count(*) + 3) // 4] AS q3
          FROM ft_posting_f WHERE debet_amount > 0 AND oper_date < DATE '2018-03-01'
          GROUP BY debet_account_rk HAVING count(*) >= 8) USING (debet_account_rk)
    WHERE oper_date BETWEEN DATE '2018-03-01' AND DATE '2018-03-31' AND debet_amount > q3 + 3 * (q3 - q1)"""

_MESSAGES = """
    WITH worded AS (
        SELECT log_id, log_date_time, t LIKE 'Start _%' OR t LIKE '_% has started' AS is_start,
               CASE WHEN t LIKE 'Start _%' THEN t[7:] WHEN t LIKE '_% has started' THEN t[:-13]
                    WHEN t LIKE 'End _%' THEN t[5:] WHEN t LIKE '_% successfully completed' THEN t[:-24]
                    WHEN t LIKE '_% has completed successfully' THEN t[:-28] END AS step
        FROM (SELECT *, trim(regexp_replace(log_info, ' +', ' ', 'g'), ' ') AS t FROM etl_log)),
    messages AS (
        SELECT *, is_start AND lead(is_start) OVER w IS FALSE AS completed, lead(log_id) OVER w AS next_id,
               epoch_us(lead(log_date_time) OVER w) - epoch_us(log_date_time) AS until_next,
               count(*) FILTER (NOT is_start) OVER (PARTITION BY step ORDER BY log_id DESC) AS later_ends
        FROM worded WHERE step IS NOT NULL WINDOW w AS (PARTITION BY step ORDER BY log_id))"""

LOG_STEP_RUNS = f"""{_MESSAGES}
    SELECT log_id AS start_log_id, step, log_date_time AS started_at, completed,
           CASE WHEN completed THEN next_id END AS end_log_id, CASE WHEN completed THEN until_next END AS duration_us
    FROM messages WHERE is_start"""

LOG_STEPS_TO_RESTART = f"""{_MESSAGES}
    SELECT step, max(log_id) AS start_log_id, last(log_date_time ORDER BY log_id) AS started_at,
           count(*) FILTER (later_ends = 0) AS failed_attempts, count(*) FILTER (completed) AS completed_runs
    FROM messages GROUP BY step HAVING failed_attempts > 0"""
