"""The posting reports in plain DuckDB SQL, with exact reference values for the approximate reports."""

from __future__ import annotations

from tallyhouse.plans.loading.sql import CLEAN_POSTINGS, parse_date_expr


def connected_components_sql(edges: str) -> str:
    """Build SQL that assigns each node of the symmetric ``edges (a, b)`` its smallest reachable id as ``group_rk``."""
    return f"""
WITH RECURSIVE reach (node, group_rk) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM {edges}
    UNION ALL
    SELECT link.b, min(news.group_rk) FROM reach news
    JOIN {edges} link ON link.a = news.node
    JOIN recurring.reach known ON known.node = link.b AND news.group_rk < known.group_rk
    GROUP BY link.b)
SELECT * FROM reach
"""


POSTING_LEGS = f"""
WITH postings AS ({CLEAN_POSTINGS})
SELECT credit_account_rk AS account_rk, oper_date, booked_at, 'credit' AS side,
       debet_account_rk AS counter_account_rk, coalesce(credit_amount, 0) AS amount FROM postings
UNION ALL
SELECT debet_account_rk, oper_date, booked_at, 'debet', credit_account_rk, coalesce(debet_amount, 0) FROM postings
"""

ACCOUNT_STATEMENT = f"""
SELECT *, CAST(sum(CASE side WHEN 'debet' THEN amount ELSE -amount END)
               OVER (PARTITION BY account_rk ORDER BY oper_date, booked_at) AS DECIMAL(28,2)) AS running_net
FROM ({POSTING_LEGS})
"""

LATE_POSTING_IMPACT = f"""
WITH postings AS (SELECT *, CAST(timezone('UTC', booked_at) AS DATE) AS booked_on FROM ({CLEAN_POSTINGS})),
affected AS (
    SELECT oper_date, count(DISTINCT account_rk) AS accounts
    FROM (SELECT oper_date, unnest([credit_account_rk, debet_account_rk]) AS account_rk
          FROM postings WHERE booked_on > oper_date) GROUP BY ALL)
SELECT oper_date, count(*) AS postings, count(*) FILTER (booked_on > oper_date) AS late_postings,
       coalesce(max(accounts), 0) AS accounts_affected,
       count(*) FILTER (date_trunc('month', booked_on) > date_trunc('month', oper_date)) AS after_month_end,
       CAST(greatest(max(booked_on - oper_date), 0) AS INT) AS max_delay_days
FROM postings LEFT JOIN affected USING (oper_date) GROUP BY oper_date
"""

LINKED_ACCOUNT_GROUPS = f"""
WITH flows AS (SELECT debet_account_rk AS a, credit_account_rk AS b FROM ({CLEAN_POSTINGS}) WHERE a <> b),
mutual AS MATERIALIZED (SELECT a, b FROM flows INTERSECT SELECT b, a FROM flows)
SELECT node AS account_rk, links, group_rk, count(*) OVER (PARTITION BY group_rk) AS group_size
FROM ({connected_components_sql("mutual")})
JOIN (SELECT a AS node, count(*) AS links FROM mutual GROUP BY a) USING (node)
"""

FUNDS_TRACE = f"""
WITH RECURSIVE postings AS MATERIALIZED (
    SELECT * FROM ({CLEAN_POSTINGS})
    WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31' AND credit_amount >= 10000),
chain_ends AS (
    SELECT credit_account_rk AS account_rk, booked_at, 1 AS hops FROM postings WHERE credit_amount >= 1000000
    UNION
    SELECT p.credit_account_rk, p.booked_at, hops + 1 FROM chain_ends e
    JOIN postings p ON p.debet_account_rk = e.account_rk AND p.booked_at > e.booked_at WHERE hops < 5)
SELECT account_rk, min(hops) AS min_hops, min(booked_at) AS first_reached_at FROM chain_ends GROUP BY ALL
"""

EXACT_ACTIVE_ACCOUNTS = f"""
WITH active AS (SELECT DISTINCT oper_date, account_rk FROM ({POSTING_LEGS}))
SELECT on_date, count(*) FILTER (oper_date = on_date) AS active_day, count(DISTINCT account_rk) AS active_week
FROM (SELECT DISTINCT oper_date AS on_date FROM active) JOIN active ON oper_date BETWEEN on_date - 6 AND on_date
GROUP BY ALL
"""

SORTED_DAILY_AMOUNTS = f"""
SELECT day, list(credit_amount ORDER BY credit_amount) AS amounts
FROM (SELECT {parse_date_expr("oper_date")} AS day, credit_amount FROM ft_posting_f)
WHERE day IS NOT NULL AND credit_amount IS NOT NULL GROUP BY day
"""

EXACT_ROWS_PER_ACCOUNT = """
SELECT side, account_rk, count(*) AS account_rows, sum(count(*)) OVER (PARTITION BY side) AS side_rows
FROM (SELECT unnest(['credit', 'debet']) AS side, unnest([credit_account_rk, debet_account_rk]) AS account_rk
      FROM ft_posting_f)
WHERE account_rk IS NOT NULL GROUP BY side, account_rk
"""
