"""Plain DuckDB SQL for the observed values in the model outputs: labels, activity features and actual counts."""

from __future__ import annotations

from tallyhouse.plans.ledger.sql import build_detail_ctes, sum_money_expr
from tallyhouse.plans.loans.sql import MERGED_DEALS
from tallyhouse.plans.postings.sql import POSTING_LEGS

TAKE_UP_EXAMPLES = f"""
SELECT deal_rk, effective_from_date,
       EXISTS (FROM rd_loan_holiday h
               WHERE h.deal_rk = d.deal_rk AND h.effective_from_date = d.effective_from_date) AS label
FROM ({MERGED_DEALS}) d
"""

EARLY_FINISH_EXAMPLES = f"""
SELECT deal_rk, effective_from_date, loan_holiday_type_cd, loan_holiday_start_date, loan_holiday_finish_flg AS label
FROM (SELECT DISTINCT * FROM rd_loan_holiday) SEMI JOIN ({MERGED_DEALS}) USING (deal_rk, effective_from_date)
WHERE loan_holiday_finish_flg IS NOT NULL
"""

ACCOUNT_ACTIVITY = f"""
SELECT account_rk, count(*) FILTER (side = 'credit') AS credits, count(*) FILTER (side = 'debet') AS debits,
       {sum_money_expr("abs(amount)", "side = 'credit'")} AS credit_volume,
       {sum_money_expr("abs(amount)", "side = 'debet'")} AS debet_volume, count(DISTINCT oper_date) AS active_days
FROM ({POSTING_LEGS}) GROUP BY account_rk
"""

DAILY_DEBIT_COUNTS = f"""
{build_detail_ctes("SELECT DISTINCT oper_date AS on_date FROM postings")}
SELECT account_number[:5] AS ledger_account, on_date, count(*) AS postings
FROM postings JOIN account_days ON account_rk = debet_account_rk AND on_date = oper_date GROUP BY ALL
"""
