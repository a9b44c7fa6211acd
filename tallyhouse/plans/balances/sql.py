"""Balance breaks, repairs and the balance mart in plain DuckDB SQL over the raw extracts."""

from __future__ import annotations

from tallyhouse.plans.ledger.sql import money_expr, sum_money_expr


def _build_repair_sql(
    relation: str, target_col: str, source_col: str, day_offset: int
) -> str:
    return f"""
SELECT * REPLACE (CASE WHEN {target_col} IS NOT NULL THEN coalesce(
    (SELECT max({source_col}) FROM {relation} other
     WHERE other.account_rk = own.account_rk AND other.effective_date = own.effective_date + ({day_offset})),
    {target_col}) END AS {target_col})
FROM {relation} own
"""


ACCOUNTS_WITH_CURRENCY_NAME = """
SELECT rd_account.*, coalesce(currency_name, '-1') AS currency_name FROM rd_account
LEFT JOIN (SELECT DISTINCT currency_code AS currency_cd, code_iso_char AS currency_name
           FROM md_currency_d WHERE code_iso_char <> '') USING (currency_cd)
"""


def _build_mart_sql(balances_relation: str) -> str:
    return f"""
SELECT account_rk, currency_name, department_rk, effective_date, account_in_sum, account_out_sum
FROM ({ACCOUNTS_WITH_CURRENCY_NAME}) LEFT JOIN {balances_relation} USING (account_rk)
"""


_DAILY_MAX_SUMS = """
SELECT account_rk, effective_date, max(account_in_sum) AS account_in_sum, max(account_out_sum) AS account_out_sum
FROM rd_account_balance WHERE account_rk IS NOT NULL AND effective_date IS NOT NULL GROUP BY ALL
"""

ADJACENT_DAY_PAIRS = """
SELECT account_rk, prev_date, account_out_sum, cur_date, account_in_sum
FROM (SELECT account_rk, effective_date AS prev_date, effective_date + 1 AS cur_date, account_out_sum
      FROM rd_account_balance)
JOIN (SELECT account_rk, effective_date AS cur_date, account_in_sum FROM rd_account_balance)
USING (account_rk, cur_date)
"""

BREAKS = f"SELECT * FROM ({ADJACENT_DAY_PAIRS}) WHERE account_out_sum <> account_in_sum"
BREAKS_TRUSTING_CLOSING = f"SELECT *, account_out_sum AS correct_sum FROM ({BREAKS})"
BREAKS_TRUSTING_OPENING = f"SELECT *, account_in_sum AS correct_sum FROM ({BREAKS})"

ORIGINAL_BALANCES = "SELECT * FROM rd_account_balance"
REPAIRED_OPENINGS = _build_repair_sql(
    "rd_account_balance", "account_in_sum", "account_out_sum", -1
)
REPAIRED_CLOSINGS = _build_repair_sql(
    "rd_account_balance", "account_out_sum", "account_in_sum", 1
)
_REPAIRED_TWICE = _build_repair_sql(
    f"({REPAIRED_OPENINGS})", "account_out_sum", "account_in_sum", 1
)

ACCOUNTS_WITH_BALANCES = (
    "SELECT * FROM rd_account LEFT JOIN rd_account_balance USING (account_rk)"
)
BALANCE_MART = _build_mart_sql("rd_account_balance")
REPAIRED_BALANCE_MART = _build_mart_sql(f"({_REPAIRED_TWICE})")

CASCADED_REPAIR = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT * FROM rd_account_balance WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_rk, effective_date ORDER BY account_out_sum DESC, account_in_sum DESC) = 1),
carried AS (
    SELECT account_rk, effective_date, {money_expr("account_in_sum")} AS opening, {money_expr("account_out_sum")} AS closing
    FROM days ANTI JOIN (SELECT account_rk, effective_date + 1 AS effective_date FROM days)
    USING (account_rk, effective_date)
    UNION ALL
    SELECT d.account_rk, d.effective_date, closing, {money_expr("closing + account_out_sum - account_in_sum")}
    FROM carried c JOIN days d ON d.account_rk = c.account_rk AND d.effective_date = c.effective_date + 1)
SELECT account_rk, effective_date, opening AS account_in_sum, closing AS account_out_sum,
       {money_expr("closing - days.account_out_sum")} AS drift
FROM carried JOIN days USING (account_rk, effective_date)
"""

FILLED_CALENDAR = f"""
WITH days AS ({_DAILY_MAX_SUMS}),
calendar AS (
    SELECT account_rk,
           CAST(unnest(generate_series(min(effective_date), max(effective_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM days GROUP BY account_rk)
SELECT c.account_rk, day AS effective_date,
       CASE WHEN d.account_rk IS NULL THEN known.account_out_sum ELSE d.account_in_sum END AS account_in_sum,
       CASE WHEN d.account_rk IS NULL THEN known.account_out_sum ELSE d.account_out_sum END AS account_out_sum,
       d.account_rk IS NULL AS filled
FROM calendar c
LEFT JOIN days d ON d.account_rk = c.account_rk AND d.effective_date = day
ASOF LEFT JOIN (FROM days WHERE account_out_sum IS NOT NULL) known
ON known.account_rk = c.account_rk AND day > known.effective_date
"""

BREAK_SUMMARY = f"""
WITH days AS ({_DAILY_MAX_SUMS}),
gaps AS (
    SELECT d.account_rk, d.effective_date, abs({money_expr("d.account_in_sum")} - p.account_out_sum) AS gap
    FROM days d JOIN days p ON p.account_rk = d.account_rk AND p.effective_date = d.effective_date - 1)
SELECT CAST(date_trunc('month', effective_date) AS DATE) AS month_start, department_rk, count(*) AS days_compared,
       count(*) FILTER (gap > 0) AS breaks, count(DISTINCT account_rk) FILTER (gap > 0) AS accounts_broken,
       {sum_money_expr("gap")} AS total_gap, {money_expr("max(gap)")} AS largest_gap
FROM gaps
LEFT JOIN (SELECT account_rk, min(department_rk) AS department_rk FROM rd_account GROUP BY ALL) USING (account_rk)
WHERE gap IS NOT NULL GROUP BY ALL
"""

MART_COMPLETENESS = f"""
SELECT department_rk, count(*) AS mart_rows, count(DISTINCT account_rk) AS accounts,
       count(*) FILTER (currency_name = '-1') AS no_currency, count(*) - count(effective_date) AS no_date,
       count(*) - count(account_in_sum) AS no_opening, count(*) - count(account_out_sum) AS no_closing,
       count(*) FILTER (currency_name <> '-1' AND effective_date IS NOT NULL AND account_in_sum IS NOT NULL
                        AND account_out_sum IS NOT NULL) / count(*) AS complete_share
FROM ({BALANCE_MART}) GROUP BY department_rk
"""
