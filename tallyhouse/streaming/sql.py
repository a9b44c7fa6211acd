"""DuckDB reference queries that compute the final state of the streaming tables from the raw extracts."""

from __future__ import annotations

from tallyhouse.plans.balances.sql import BREAKS
from tallyhouse.plans.ledger.sql import build_detail_ctes, sum_money_expr
from tallyhouse.plans.loading.sql import ACCOUNT_REPLAY
from tallyhouse.plans.postings.sql import POSTING_LEGS

LIVE_TURNOVER = f"""
SELECT oper_date AS on_date, account_rk, {sum_money_expr("amount", "side = 'credit'")} AS credit_amount,
       {sum_money_expr("amount", "side = 'debet'")} AS debet_amount
FROM ({POSTING_LEGS}) GROUP BY ALL
"""

HOURLY_LEDGER_ACTIVITY = f"""
{build_detail_ctes("SELECT DISTINCT CAST(timezone('UTC', booked_at) AS DATE) AS on_date FROM ft_posting_f")}
SELECT timezone('UTC', date_trunc('hour', booked)) AS hour_start, side, account_number[:5] AS ledger_account,
       currency_code, count(*) AS legs, {sum_money_expr("amount")} AS amount
FROM (SELECT timezone('UTC', booked_at) AS booked, unnest(['credit', 'debet']) AS side,
             unnest([credit_account_rk, debet_account_rk]) AS account_rk,
             unnest([credit_amount, debet_amount]) AS amount FROM ft_posting_f) leg
LEFT JOIN account_days a ON a.account_rk = leg.account_rk AND on_date = CAST(booked AS DATE)
GROUP BY ALL
"""

LATEST_ACCOUNT_VERSIONS = f"{ACCOUNT_REPLAY} SELECT * FROM stored"

BREAK_ALERTS = f"SELECT DISTINCT * FROM ({BREAKS})"
