"""The loan merges, mart and reports in plain DuckDB SQL over the raw extracts."""

from __future__ import annotations

from tallyhouse.plans.ledger.sql import build_date_range_sql, sum_money_expr
from tallyhouse.plans.loading.sql import STORED_ROWS, build_replay_ctes

_DEAL_ORDER = """deal_start_date DESC NULLS FIRST, deal_num, deal_name, deal_sum, client_rk, account_rk,
    agreement_rk, department_rk, product_rk, deal_type_cd, effective_to_date"""
_PRODUCT_ORDER = "product_name DESC NULLS FIRST, effective_to_date"

_DEAL_DIFFERENCES = """concat_ws(',',
    CASE WHEN coalesce(s.deal_num, '') <> coalesce(f.deal_num, '') THEN 'deal_num' END,
    CASE WHEN coalesce(s.deal_name, '') <> coalesce(f.deal_name, '') THEN 'deal_name' END,
    CASE WHEN coalesce(s.deal_sum, 0) <> coalesce(f.deal_sum, 0) THEN 'deal_sum' END,
    CASE WHEN coalesce(s.client_rk, 0) <> coalesce(f.client_rk, 0) THEN 'client_rk' END,
    CASE WHEN coalesce(s.account_rk, 0) <> coalesce(f.account_rk, 0) THEN 'account_rk' END,
    CASE WHEN coalesce(s.agreement_rk, 0) <> coalesce(f.agreement_rk, 0) THEN 'agreement_rk' END,
    CASE WHEN s.deal_start_date IS DISTINCT FROM f.deal_start_date THEN 'deal_start_date' END,
    CASE WHEN coalesce(s.department_rk, 0) <> coalesce(f.department_rk, 0) THEN 'department_rk' END,
    CASE WHEN coalesce(s.product_rk, 0) <> coalesce(f.product_rk, 0) THEN 'product_rk' END,
    CASE WHEN coalesce(s.deal_type_cd, '') <> coalesce(f.deal_type_cd, '') THEN 'deal_type_cd' END,
    CASE WHEN s.effective_to_date IS DISTINCT FROM f.effective_to_date THEN 'effective_to_date' END)"""
_PRODUCT_DIFFERS = """coalesce(s.product_name, '') <> coalesce(f.product_name, '')
    OR s.effective_to_date IS DISTINCT FROM f.effective_to_date"""

_HOLIDAY_END = "coalesce(loan_holiday_fact_finish_date, loan_holiday_finish_date)"


def _build_dedup_sql(table: str, entity_key: str, order_by: str) -> str:
    return f"""SELECT * FROM {table}
QUALIFY row_number() OVER (PARTITION BY from_feed, {entity_key}, effective_from_date ORDER BY {order_by}) = 1"""


def _build_merge_input_ctes(
    table: str, entity_key: str, order_by: str, *text_columns: str
) -> str:
    """Build a WITH clause with the ``delivered`` rows and the ``stored`` and ``feed`` rows deduplicated by key."""
    nullif_exprs = ", ".join(
        f"CASE WHEN from_feed THEN nullif({column}, '') ELSE {column} END AS {column}"
        for column in text_columns
    )
    return f"""
WITH delivered AS (SELECT * REPLACE ({nullif_exprs}) FROM {table}),
keyed AS (SELECT * FROM delivered WHERE {entity_key} IS NOT NULL AND effective_from_date IS NOT NULL),
kept AS ({_build_dedup_sql("keyed", entity_key, order_by)}),
stored AS (SELECT * EXCLUDE (from_feed) FROM kept WHERE NOT from_feed),
feed AS (SELECT * EXCLUDE (from_feed) FROM kept WHERE from_feed)
"""


def _build_merge_sql(input_ctes: str, entity_key: str, change_condition: str) -> str:
    return f"""
{input_ctes},
taken AS (SELECT f.* FROM feed f LEFT JOIN stored s USING ({entity_key}, effective_from_date)
          WHERE s.{entity_key} IS NULL OR {change_condition})
SELECT * FROM taken UNION ALL SELECT * FROM stored ANTI JOIN taken USING ({entity_key}, effective_from_date)
"""


def _build_mart_sql(deals_sql: str, products_sql: str) -> str:
    return f"""
SELECT d.deal_rk, h.effective_from_date, h.effective_to_date, agreement_rk, account_rk, client_rk, department_rk,
       d.product_rk, product_name, deal_type_cd, deal_start_date, deal_name, deal_num AS deal_number, deal_sum,
       h.* EXCLUDE (deal_rk, effective_from_date, effective_to_date), d.effective_from_date AS period
FROM ({deals_sql}) d
LEFT JOIN ({products_sql}) p USING (product_rk, effective_from_date)
LEFT JOIN rd_loan_holiday h USING (deal_rk, effective_from_date)
"""


def _build_layer_counts_sql(table: str, input_ctes: str) -> str:
    return f"""
SELECT '{table}' AS table_name, * FROM ({input_ctes}
    SELECT 'feed' AS layer, count(*) AS row_count FROM delivered WHERE from_feed
    UNION ALL SELECT 'stored', count(*) FROM delivered WHERE NOT from_feed
    UNION ALL SELECT 'staged', count(DISTINCT delivered) FROM delivered WHERE from_feed
    UNION ALL SELECT 'merged', count(*) FROM (SELECT DISTINCT #1, effective_from_date FROM kept))
"""


def _build_key_coverage_sql(table: str, input_ctes: str, entity_key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, * FROM ({input_ctes}
    SELECT effective_from_date, count(s.{entity_key}) AS stored_keys, count(f.{entity_key}) AS feed_keys,
           count(*) - count(s.{entity_key}) AS missing_keys, count(*) - count(f.{entity_key}) AS stored_only_keys
    FROM stored s FULL JOIN feed f USING ({entity_key}, effective_from_date) GROUP BY ALL)
"""


_DEAL_INPUT_CTES = _build_merge_input_ctes(
    "rd_deal_info", "deal_rk", _DEAL_ORDER, "deal_num", "deal_name", "deal_type_cd"
)
_PRODUCT_INPUT_CTES = _build_merge_input_ctes(
    "rd_product", "product_rk", _PRODUCT_ORDER, "product_name"
)
_STORED_DEAL_ROWS = "SELECT * EXCLUDE (from_feed) FROM rd_deal_info WHERE NOT from_feed"
_STORED_PRODUCT_ROWS = (
    "SELECT * EXCLUDE (from_feed) FROM rd_product WHERE NOT from_feed"
)

DEDUPLICATED_DEALS = _build_dedup_sql("rd_deal_info", "deal_rk", _DEAL_ORDER)
DEDUPLICATED_PRODUCTS = _build_dedup_sql("rd_product", "product_rk", _PRODUCT_ORDER)
MERGED_DEALS = _build_merge_sql(
    _DEAL_INPUT_CTES, "deal_rk", f"{_DEAL_DIFFERENCES} <> ''"
)
MERGED_PRODUCTS = _build_merge_sql(_PRODUCT_INPUT_CTES, "product_rk", _PRODUCT_DIFFERS)
RELOADED_DEALS = f"{_DEAL_INPUT_CTES} SELECT * FROM feed"

_CURRENCY_NAME_REPLAY = build_replay_ctes(
    """SELECT nullif(currency_code, '') AS currency_cd, nullif(code_iso_char, '') AS currency_name,
              data_actual_date AS effective_from_date, data_actual_end_date AS effective_to_date, load_date
       FROM md_currency_d""",
    valid="true",
    key=("currency_cd", "currency_name"),
    changed="true",
)
MERGED_CURRENCY_NAMES = f"{_CURRENCY_NAME_REPLAY} {STORED_ROWS}"

DEAL_CHANGES = f"""
{_DEAL_INPUT_CTES}
SELECT deal_rk, effective_from_date,
       CASE WHEN s.deal_rk IS NULL THEN 'insert' WHEN {_DEAL_DIFFERENCES} <> '' THEN 'update'
            ELSE 'unchanged' END AS action,
       CASE WHEN action = 'update' THEN {_DEAL_DIFFERENCES} END AS changed_columns
FROM feed f LEFT JOIN stored s USING (deal_rk, effective_from_date)
"""

FEED_DEAL_KEYS = "SELECT DISTINCT deal_rk FROM rd_deal_info WHERE from_feed"
FEED_PRODUCT_VERSIONS = (
    "SELECT DISTINCT product_rk, effective_from_date FROM rd_product WHERE from_feed"
)

STORED_DEALS_IN_FEED = f"""
SELECT * FROM ({_STORED_DEAL_ROWS}) s
WHERE EXISTS (FROM rd_deal_info f
              WHERE f.from_feed AND f.deal_rk = s.deal_rk AND f.effective_from_date = s.effective_from_date)
"""

LAYER_ROW_COUNTS = f"""
{_build_layer_counts_sql("rd_deal_info", _DEAL_INPUT_CTES)} UNION ALL {_build_layer_counts_sql("rd_product", _PRODUCT_INPUT_CTES)}
"""

MISSING_VERSIONS = f"""
{_build_key_coverage_sql("rd_deal_info", _DEAL_INPUT_CTES, "deal_rk")} UNION ALL {_build_key_coverage_sql("rd_product", _PRODUCT_INPUT_CTES, "product_rk")}
"""

STORED_DEALS_WITH_PRODUCT = f"""
SELECT d.*, product_name FROM ({_STORED_DEAL_ROWS}) d
LEFT JOIN ({_STORED_PRODUCT_ROWS}) USING (product_rk, effective_from_date)
"""

_NEW_MART = _build_mart_sql(MERGED_DEALS, MERGED_PRODUCTS)
_OLD_MART = _build_mart_sql(
    f"{_DEAL_INPUT_CTES} SELECT * FROM stored",
    f"{_PRODUCT_INPUT_CTES} SELECT * FROM stored",
)

LOAN_HOLIDAY_PREVIEW = f"SELECT * EXCLUDE (account_rk, period) FROM ({_build_mart_sql(_STORED_DEAL_ROWS, _STORED_PRODUCT_ROWS)})"
LOAN_HOLIDAY_MART = f"SELECT * EXCLUDE (period) FROM ({_NEW_MART})"

MART_CHANGES_BY_PERIOD = f"""
WITH old_mart AS MATERIALIZED ({_OLD_MART}), new_mart AS MATERIALIZED ({_NEW_MART})
SELECT period, count(*) FILTER (kind = 'old') AS rows_before, count(*) FILTER (kind = 'new') AS rows_after,
       count(*) FILTER (kind = 'added') AS rows_added, count(*) FILTER (kind = 'removed') AS rows_removed
FROM (SELECT period, 'old' AS kind FROM old_mart
      UNION ALL SELECT period, 'new' FROM new_mart
      UNION ALL SELECT period, 'added' FROM (FROM new_mart EXCEPT ALL FROM old_mart)
      UNION ALL SELECT period, 'removed' FROM (FROM old_mart EXCEPT ALL FROM new_mart))
GROUP BY period
"""

DEAL_PRODUCT_AS_OF = f"""
SELECT deal_rk, d.effective_from_date, d.product_rk, product_name, p.effective_from_date AS product_from_date,
       CASE WHEN p.product_rk IS NULL THEN 'none'
            WHEN p.effective_from_date = d.effective_from_date THEN 'same_start' ELSE 'covering' END AS match_kind
FROM ({MERGED_DEALS}) d LEFT JOIN ({MERGED_PRODUCTS}) p
ON p.product_rk = d.product_rk
   AND d.effective_from_date BETWEEN p.effective_from_date AND coalesce(p.effective_to_date, DATE '9999-12-31')
QUALIFY row_number() OVER (PARTITION BY deal_rk, d.effective_from_date ORDER BY p.effective_from_date DESC) = 1
"""

DAILY_LOANS_ON_HOLIDAY = f"""
WITH paused AS (
    SELECT DISTINCT on_date, deal_rk FROM ({build_date_range_sql("2023-01-01", "2023-12-31")})
    JOIN rd_loan_holiday ON on_date BETWEEN loan_holiday_start_date AND {_HOLIDAY_END})
SELECT on_date, deal_type_cd, count(*) AS deals, {sum_money_expr("deal_sum")} AS deal_sum
FROM (SELECT * FROM paused JOIN ({MERGED_DEALS}) USING (deal_rk)
      WHERE on_date BETWEEN effective_from_date AND coalesce(effective_to_date, on_date)
      QUALIFY row_number() OVER (PARTITION BY deal_rk, on_date ORDER BY effective_from_date DESC) = 1)
GROUP BY ALL
"""

HOLIDAY_RULE_VIOLATIONS = f"""
WITH holidays AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, loan_holiday_start_date AS starts, {_HOLIDAY_END} AS ends
    FROM (SELECT DISTINCT * FROM rd_loan_holiday WHERE deal_rk IS NOT NULL))
SELECT deal_rk, rule, count(*) AS holidays
FROM (SELECT deal_rk, 'reversed' AS rule FROM holidays WHERE ends < starts
      UNION ALL SELECT deal_rk, 'overrun' FROM holidays WHERE ends > loan_holiday_last_possible_date
      UNION ALL SELECT deal_rk, 'no_deal_version' FROM holidays
                ANTI JOIN rd_deal_info USING (deal_rk, effective_from_date)
      UNION ALL SELECT deal_rk, 'overlap' FROM holidays h
                WHERE starts <= ends AND EXISTS (
                    FROM holidays o WHERE o.deal_rk = h.deal_rk AND o.id <> h.id AND o.starts <= o.ends
                                          AND o.starts <= h.ends AND h.starts <= o.ends))
GROUP BY ALL
"""

_VALID_AT_YEAR_END = "DATE '2023-12-31' BETWEEN effective_from_date AND coalesce(effective_to_date, DATE '2023-12-31')"

CLIENT_LOAN_EXPOSURE = f"""
WITH deals AS (
    SELECT *, deal_rk IN (SELECT deal_rk FROM rd_loan_holiday
                          WHERE DATE '2023-12-31' BETWEEN loan_holiday_start_date AND {_HOLIDAY_END}) AS paused
    FROM ({MERGED_DEALS}) WHERE {_VALID_AT_YEAR_END}
    QUALIFY row_number() OVER (PARTITION BY deal_rk ORDER BY effective_from_date DESC) = 1),
segments AS (
    SELECT client_rk, segment_cd FROM dm_client WHERE {_VALID_AT_YEAR_END}
    QUALIFY row_number() OVER (
        PARTITION BY client_rk ORDER BY effective_from_date DESC, segment_cd DESC NULLS LAST) = 1)
SELECT client_rk, segment_cd, count(*) AS deals, {sum_money_expr("deal_sum")} AS deal_sum,
       {sum_money_expr("deal_sum", "paused")} AS holiday_sum
FROM deals LEFT JOIN segments USING (client_rk) WHERE client_rk IS NOT NULL GROUP BY ALL
"""
