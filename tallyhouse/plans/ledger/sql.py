"""The ledger marts and reports in plain DuckDB SQL, using a point-in-time version lookup for each day."""

from __future__ import annotations

from tallyhouse.plans.loading.sql import (
    CLEAN_POSTINGS,
    MERGED_ACCOUNTS,
    MERGED_BALANCES,
    MERGED_CHART,
    MERGED_CURRENCIES,
    MERGED_RATES,
)


def build_date_range_sql(start_date: str, end_date: str) -> str:
    return f"SELECT CAST(unnest(generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY)) AS DATE) AS on_date"


def build_detail_ctes(days_sql: str, posting_filter: str = "true") -> str:
    """Build CTEs for the detail tables and the account and rate versions effective on each date in ``days_sql``."""
    return f"""
WITH postings AS (SELECT * FROM ({CLEAN_POSTINGS}) WHERE {posting_filter}),
accounts AS MATERIALIZED ({MERGED_ACCOUNTS}),
reported AS ({MERGED_BALANCES}),
days AS ({days_sql}),
rate_days AS (
    SELECT on_date, currency_rk, reduced_cource FROM days JOIN ({MERGED_RATES})
    ON on_date BETWEEN data_actual_date AND coalesce(data_actual_end_date, DATE '9999-12-31')
    QUALIFY row_number() OVER (PARTITION BY on_date, currency_rk ORDER BY data_actual_date DESC) = 1),
account_days AS (
    SELECT v.*, CAST(coalesce(reduced_cource, 1) AS DECIMAL(12,6)) AS rate,
           CASE char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 ELSE 0 END AS direction
    FROM (SELECT * FROM days JOIN accounts ON on_date BETWEEN data_actual_date AND data_actual_end_date
          QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY data_actual_date DESC) = 1) v
    LEFT JOIN rate_days USING (on_date, currency_rk))
"""


def money_expr(amount: str) -> str:
    return f"CAST(round({amount}, 2) AS DECIMAL(28,2))"


def sum_money_expr(amount: str, where: str = "true") -> str:
    return money_expr(f"coalesce(sum({amount}) FILTER ({where}), 0)")


def build_mart_ctes(
    opening_date: str, end_date: str, posting_filter: str = "true"
) -> str:
    """Extend :func:`build_detail_ctes` with ``turnover`` and ``balances`` from the close of ``opening_date`` through ``end_date``."""
    return f"""
{build_detail_ctes(build_date_range_sql(opening_date, end_date), posting_filter)},
sums AS (
    SELECT on_date, account_rk, {sum_money_expr("credit")} AS credit_amount, {sum_money_expr("debit")} AS debet_amount
    FROM (SELECT oper_date AS on_date, credit_account_rk AS account_rk, credit_amount AS credit, 0 AS debit
          FROM postings
          UNION ALL SELECT oper_date, debet_account_rk, 0, debet_amount FROM postings)
    WHERE on_date > DATE '{opening_date}' AND on_date <= DATE '{end_date}' GROUP BY ALL),
turnover AS (
    SELECT on_date, account_rk, credit_amount, {money_expr("credit_amount * rate")} AS credit_amount_rub,
           debet_amount, {money_expr("debet_amount * rate")} AS debet_amount_rub
    FROM sums LEFT JOIN account_days USING (on_date, account_rk)),
balances AS (
    SELECT on_date, account_rk, closing AS balance_out, {money_expr("closing * rate")} AS balance_out_rub
    FROM (SELECT d.on_date, d.account_rk, rate,
                 CAST(coalesce(r.balance_out, 0) + sum(direction * coalesce(debet_amount - credit_amount, 0))
                      OVER (PARTITION BY d.account_rk ORDER BY d.on_date) AS DECIMAL(28,2)) AS closing
          FROM account_days d
          LEFT JOIN sums s ON s.account_rk = d.account_rk AND s.on_date = d.on_date
          LEFT JOIN reported r ON r.account_rk = d.account_rk AND r.on_date = DATE '{opening_date}'))
"""


def build_form_ctes(
    opening_date: str, end_date: str, posting_filter: str = "true"
) -> str:
    """Extend :func:`build_mart_ctes` with monthly ``form`` lines joined to the chart of accounts."""
    currency_filters = {
        "rub": "currency_code IN ('643', '810')",
        "val": "currency_code NOT IN ('643', '810')",
        "total": "true",
    }
    agg_exprs = ",\n".join(
        f"{sum_money_expr(measure, condition)} AS {measure}_{suffix}"
        for measure in ("balance_in", "turn_deb", "turn_cre", "balance_out")
        for suffix, condition in currency_filters.items()
    )
    return f"""
{build_mart_ctes(opening_date, end_date, posting_filter)},
classified AS (
    SELECT CAST(date_trunc('month', on_date) AS DATE) AS from_date, last_day(on_date) AS to_date, account_rk,
           account_number[:5] AS ledger_account, char_type AS characteristic, currency_code
    FROM account_days WHERE on_date > DATE '{opening_date}'
    QUALIFY row_number() OVER (PARTITION BY account_rk, last_day(on_date) ORDER BY data_actual_date DESC) = 1),
figures AS (
    SELECT c.*, opening.balance_out_rub AS balance_in, turn_deb, turn_cre, closing.balance_out_rub AS balance_out
    FROM classified c
    LEFT JOIN (SELECT account_rk, last_day(on_date) AS to_date, sum(debet_amount_rub) AS turn_deb,
                      sum(credit_amount_rub) AS turn_cre FROM turnover GROUP BY ALL) USING (account_rk, to_date)
    LEFT JOIN balances opening ON opening.account_rk = c.account_rk AND opening.on_date = from_date - 1
    LEFT JOIN balances closing ON closing.account_rk = c.account_rk AND closing.on_date = c.to_date),
lines AS (SELECT from_date, to_date, ledger_account, characteristic, {agg_exprs} FROM figures GROUP BY ALL),
form AS (
    SELECT from_date, to_date, chapter, lines.* EXCLUDE (from_date, to_date), section_number, ledger1_account
    FROM lines LEFT JOIN ({MERGED_CHART}) chart
    ON CAST(chart.ledger_account AS VARCHAR) = lines.ledger_account
       AND to_date BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
    QUALIFY row_number() OVER (
        PARTITION BY to_date, lines.ledger_account, lines.characteristic ORDER BY start_date DESC) = 1)
"""


_JANUARY_MART_CTES = build_mart_ctes("2017-12-31", "2018-01-31")
_JANUARY_FORM_CTES = build_form_ctes("2017-12-31", "2018-01-31")
_FORM_LINES = "SELECT * EXCLUDE (section_number, ledger1_account) FROM form"

DAILY_TURNOVER = f"{_JANUARY_MART_CTES} SELECT * FROM turnover"
DAILY_BALANCE = f"{_JANUARY_MART_CTES} SELECT * FROM balances"
FORM_101 = f"{_JANUARY_FORM_CTES} {_FORM_LINES}"
FORM_101_BACKFILL = f"{build_form_ctes('2017-11-30', '2018-02-28')} {_FORM_LINES}"

CONTROL_TOTALS = f"""
{_JANUARY_FORM_CTES}
SELECT mart, on_date, count(*) AS row_count, {sum_money_expr("amount")} AS total_rub
FROM (SELECT 'turnover' AS mart, on_date, debet_amount_rub AS amount FROM turnover
      UNION ALL SELECT 'balance', on_date, balance_out_rub FROM balances
      UNION ALL SELECT 'form_101', to_date, balance_out_total FROM form)
GROUP BY ALL
"""

_FIRST_RUN_CTES = build_mart_ctes(
    "2017-12-31", "2018-01-31", "booked_at < TIMESTAMPTZ '2018-01-21 00:00:00+00'"
)

RELOADED_TURNOVER = f"""
SELECT * FROM ({DAILY_TURNOVER}) WHERE on_date BETWEEN DATE '2018-01-10' AND DATE '2018-01-25'
UNION ALL
SELECT * FROM ({_FIRST_RUN_CTES} SELECT * FROM turnover) WHERE on_date NOT BETWEEN DATE '2018-01-10' AND DATE '2018-01-25'
"""

ROLLED_BALANCES = f"""
{build_mart_ctes("2017-12-31", "2018-02-07")},
steps AS (
    SELECT account_rk, on_date, rate,
           on_date - CAST(row_number() OVER (PARTITION BY account_rk ORDER BY on_date) AS INT) AS run,
           CASE WHEN on_date = DATE '2018-01-31' THEN balance_out
                ELSE direction * coalesce(debet_amount - credit_amount, 0) END AS step
    FROM account_days JOIN balances USING (account_rk, on_date) LEFT JOIN sums USING (account_rk, on_date)
    WHERE on_date >= DATE '2018-01-31')
SELECT on_date, account_rk, balance_out, {money_expr("balance_out * rate")} AS balance_out_rub
FROM (SELECT *, {money_expr("sum(step) OVER (PARTITION BY account_rk, run ORDER BY on_date)")} AS balance_out FROM steps)
WHERE on_date > DATE '2018-01-31'
"""

TRIAL_BALANCE_ROLLUP = f"""
{_JANUARY_FORM_CTES}
SELECT level, characteristic, CASE WHEN depth >= 1 THEN chapter END AS chapter,
       CASE WHEN depth >= 2 THEN section_number END AS section_number,
       CASE WHEN depth >= 3 THEN ledger1_account END AS ledger1_account,
       {sum_money_expr("balance_in_total")} AS balance_in, {sum_money_expr("turn_deb_total")} AS turn_deb,
       {sum_money_expr("turn_cre_total")} AS turn_cre, {sum_money_expr("balance_out_total")} AS balance_out
FROM (SELECT *, unnest(['total', 'chapter', 'section', 'ledger1']) AS level, unnest([0, 1, 2, 3]) AS depth FROM form)
GROUP BY 1, 2, 3, 4, 5
"""

LEDGER_CORRESPONDENCE = f"""
{_JANUARY_MART_CTES}
SELECT d.account_number[:5] AS debet_ledger, d.currency_code AS debet_currency,
       c.account_number[:5] AS credit_ledger, c.currency_code AS credit_currency, count(*) AS postings,
       {sum_money_expr("debet_amount")} AS debet_amount, {sum_money_expr("credit_amount")} AS credit_amount
FROM postings
LEFT JOIN account_days d ON d.account_rk = debet_account_rk AND d.on_date = oper_date
LEFT JOIN account_days c ON c.account_rk = credit_account_rk AND c.on_date = oper_date
WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31' GROUP BY ALL
"""

CURRENCY_POSITION = f"""
{_JANUARY_MART_CTES}
SELECT on_date, currency_code, count(*) AS accounts, {sum_money_expr("balance_out", "direction = 1")} AS active_sum,
       {sum_money_expr("balance_out", "direction = -1")} AS passive_sum, {sum_money_expr("direction * balance_out")} AS net_position,
       {sum_money_expr("direction * balance_out_rub")} AS net_position_rub
FROM balances JOIN account_days USING (account_rk, on_date) WHERE direction <> 0 GROUP BY ALL
"""

CURRENCY_REVALUATION = f"""
{_JANUARY_MART_CTES}
SELECT *, {money_expr("closing_rub - opening_rub - net_turnover_rub")} AS revaluation_rub
FROM (SELECT account_rk, arg_max(currency_code, on_date) AS currency_code,
             arg_min(balance_out_rub, on_date) AS opening_rub,
             {sum_money_expr("direction * (debet_amount_rub - credit_amount_rub)")} AS net_turnover_rub,
             arg_max(balance_out_rub, on_date) AS closing_rub
      FROM balances JOIN account_days USING (account_rk, on_date) LEFT JOIN turnover USING (account_rk, on_date)
      GROUP BY account_rk HAVING count(*) = 32)
WHERE currency_code NOT IN ('643', '810')
"""

AVERAGE_DAILY_BALANCE = f"""
{_JANUARY_MART_CTES}
SELECT account_rk, count(*) AS days_valid, avg(balance_out) AS avg_balance, avg(balance_out_rub) AS avg_balance_rub,
       min(balance_out) AS min_balance, max(balance_out) AS max_balance,
       count(*) FILTER (balance_out < 0) AS days_negative, min(on_date) FILTER (balance_out < 0) AS first_negative_date
FROM balances WHERE on_date >= DATE '2018-01-01' GROUP BY ALL
"""

TOP_ACCOUNTS_BY_LEDGER = f"""
{_JANUARY_FORM_CTES}
SELECT ledger_account,
       CAST(row_number() OVER (PARTITION BY ledger_account ORDER BY turnover_rub DESC, account_rk) AS INT) AS place,
       account_rk, turnover_rub,
       CAST(turnover_rub AS DOUBLE) / sum(turnover_rub) OVER (PARTITION BY ledger_account) AS share
FROM (SELECT ledger_account, account_rk, {money_expr("turn_deb + turn_cre")} AS turnover_rub FROM figures)
WHERE turnover_rub > 0 QUALIFY place <= 10
"""

DORMANT_ACCOUNTS = f"""
{build_detail_ctes(build_date_range_sql("2018-02-28", "2018-02-28"))}
SELECT account_rk, account_number, last_posting_date,
       CAST(on_date - coalesce(last_posting_date, opened) AS INT) AS idle_days
FROM account_days
JOIN (SELECT account_rk, min(data_actual_date) AS opened FROM accounts GROUP BY ALL) USING (account_rk)
LEFT JOIN (SELECT account_rk, max(oper_date) AS last_posting_date
           FROM (SELECT oper_date, unnest([credit_account_rk, debet_account_rk]) AS account_rk FROM postings)
           WHERE oper_date <= DATE '2018-02-28' GROUP BY ALL) USING (account_rk)
WHERE idle_days >= 60
"""

REPORTED_BALANCE_DIFFERENCES = f"""
{build_mart_ctes("2017-11-30", "2017-12-31")}
SELECT *, {money_expr("reported - opening - net_turnover")} AS difference
FROM (SELECT account_rk, coalesce(o.balance_out, 0) AS opening, {money_expr("coalesce(net, 0)")} AS net_turnover,
             coalesce(r.balance_out, 0) AS reported
      FROM reported o JOIN reported r USING (account_rk)
      LEFT JOIN (SELECT account_rk, sum(direction * (debet_amount - credit_amount)) AS net
                 FROM sums JOIN account_days USING (account_rk, on_date) GROUP BY ALL) USING (account_rk)
      WHERE o.on_date = DATE '2017-11-30' AND r.on_date = DATE '2017-12-31')
WHERE difference <> 0
"""

UNBALANCED_POSTINGS = f"""
{build_detail_ctes("SELECT DISTINCT oper_date AS on_date FROM postings")},
credited AS MATERIALIZED (
    SELECT postings.*, {money_expr("CAST(coalesce(credit_amount, 0) AS DECIMAL(28,2)) * rate")} AS credit_rub
    FROM postings JOIN account_days ON account_rk = credit_account_rk AND on_date = oper_date)
SELECT oper_date, credit_account_rk, debet_account_rk, booked_at, credit_rub,
       {money_expr("CAST(coalesce(debet_amount, 0) AS DECIMAL(28,2)) * rate")} AS debet_rub,
       {money_expr("debet_rub - credit_rub")} AS difference
FROM credited JOIN account_days ON account_rk = debet_account_rk AND on_date = oper_date
WHERE abs(difference) > 1
"""

MISSING_RATE_DAYS = f"""
{build_detail_ctes(build_date_range_sql("2018-01-01", "2018-01-31"))}
SELECT a.on_date, a.currency_rk,
       CASE WHEN r.on_date IS NULL THEN 'no_version' WHEN reduced_cource IS NULL THEN 'null_rate'
            ELSE 'not_positive' END AS problem,
       count(*) AS accounts
FROM account_days a LEFT JOIN rate_days r ON r.on_date = a.on_date AND r.currency_rk = a.currency_rk
WHERE currency_code NOT IN ('643', '810') AND coalesce(reduced_cource, 0) <= 0 GROUP BY ALL
"""

UNEXPLAINED_FORM_CHANGES = f"""
{_JANUARY_FORM_CTES}
SELECT to_date, ledger_account, characteristic,
       {money_expr("balance_out_rub - balance_in_rub - direction * (turn_deb_rub - turn_cre_rub)")} AS unexplained_rub,
       {money_expr("balance_out_val - balance_in_val - direction * (turn_deb_val - turn_cre_val)")} AS unexplained_val
FROM (SELECT *, CASE characteristic WHEN 'А' THEN 1 WHEN 'П' THEN -1 ELSE 0 END AS direction FROM form)
WHERE unexplained_rub <> 0 OR unexplained_val <> 0
"""

_FORM_TOTALS = """
SELECT to_date, ledger_account, characteristic, unnest(['balance_in', 'turn_deb', 'turn_cre', 'balance_out']) AS figure,
       unnest([balance_in_total, turn_deb_total, turn_cre_total, balance_out_total]) AS amount
FROM form
"""
_DELIVERED_BY_FEBRUARY = ", ".join(
    f"{table} AS (FROM {table} WHERE load_date <= DATE '2018-02-01')"
    for table in (
        "ft_balance_f",
        "md_account_d",
        "md_exchange_rate_d",
        "md_ledger_account_s",
    )
)
_FILED_FORM_CTES = build_form_ctes(
    "2017-12-31", "2018-01-31", "booked_at < TIMESTAMPTZ '2018-02-01 00:00:00+00'"
)

FORM_RESTATEMENT = f"""
SELECT to_date, ledger_account, characteristic, figure, coalesce(early.amount, 0) AS filed,
       coalesce(late.amount, 0) AS restated, {money_expr("restated - filed")} AS difference
FROM (WITH {_DELIVERED_BY_FEBRUARY} FROM ({_FILED_FORM_CTES} {_FORM_TOTALS})) early
FULL JOIN ({_JANUARY_FORM_CTES} {_FORM_TOTALS}) late USING (to_date, ledger_account, characteristic, figure)
WHERE filed <> restated
"""

TURNOVER_OUTSIDE_VALIDITY = f"""
{_JANUARY_MART_CTES},
lost AS (
    SELECT s.*, count(*) FILTER (data_actual_date < on_date) AS earlier,
           count(*) FILTER (data_actual_date > on_date) AS later
    FROM (FROM sums ANTI JOIN account_days USING (account_rk, on_date)) s
    LEFT JOIN accounts a ON a.account_rk = s.account_rk AND data_actual_date <= data_actual_end_date GROUP BY ALL)
SELECT account_rk,
       CASE WHEN earlier > 0 AND later > 0 THEN 'between_versions' WHEN earlier > 0 THEN 'closed'
            WHEN later > 0 THEN 'not_yet_open' ELSE 'unknown_account' END AS reason,
       count(*) AS days, {sum_money_expr("credit_amount")} AS credit_amount, {sum_money_expr("debet_amount")} AS debet_amount
FROM lost GROUP BY ALL
"""

_VALID_AT_MONTH_END = (
    "DATE '2018-01-31' BETWEEN {0} AND coalesce({1}, DATE '2018-01-31')"
)

CLASSIFICATION_CONFLICTS = f"""
{build_detail_ctes(build_date_range_sql("2018-01-31", "2018-01-31"))},
chart AS (
    SELECT DISTINCT ON (ledger_account) CAST(ledger_account AS VARCHAR) AS digits, characteristic FROM ({MERGED_CHART})
    WHERE {_VALID_AT_MONTH_END.format("start_date", "end_date")} ORDER BY start_date DESC),
currencies AS (
    SELECT DISTINCT ON (currency_rk) currency_rk, currency_code AS code FROM ({MERGED_CURRENCIES})
    WHERE {_VALID_AT_MONTH_END.format("data_actual_date", "data_actual_end_date")} ORDER BY data_actual_date DESC)
SELECT account_rk, 'not_in_chart' AS conflict, account_number[:5] AS stated, CAST(NULL AS VARCHAR) AS expected
FROM account_days ANTI JOIN chart ON digits = account_number[:5]
UNION ALL SELECT account_rk, 'other_type', char_type, characteristic
FROM account_days JOIN chart ON digits = account_number[:5] WHERE char_type <> characteristic
UNION ALL SELECT account_rk, 'unknown_currency', CAST(currency_rk AS VARCHAR), NULL
FROM account_days ANTI JOIN currencies USING (currency_rk)
UNION ALL SELECT account_rk, 'other_currency_code', currency_code, code
FROM account_days JOIN currencies USING (currency_rk) WHERE currency_code <> code
"""
