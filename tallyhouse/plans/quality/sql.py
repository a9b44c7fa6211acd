"""The data-quality reports in plain DuckDB SQL over the raw extracts."""

from __future__ import annotations

from collections.abc import Iterable

from tallyhouse.plans.loading.sql import MERGED_ACCOUNTS, parse_date_expr


def _union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def _contract_violations_sql(
    table: str, required_columns: str, date_columns: str = "", **max_lengths: int
) -> str:
    rules = [
        *(
            (column, "required", f"coalesce(CAST({column} AS VARCHAR), '') = ''")
            for column in required_columns.split()
        ),
        *(
            (
                column,
                "bad_date",
                f"{column} <> '' AND {parse_date_expr(column)} IS NULL",
            )
            for column in date_columns.split()
        ),
        *(
            (column, "too_long", f"length({column}) > {max_length}")
            for column, max_length in max_lengths.items()
        ),
    ]
    return _union_all(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count(*) AS violations
            FROM {table} WHERE {condition} HAVING count(*) > 0"""
        for column, rule, condition in rules
    )


def _key_check_sql(
    table: str,
    first_key: str,
    second_key: str,
    batch_expr: str = "CAST(load_date AS VARCHAR)",
    rows: str = "*",
) -> str:
    return f"""
SELECT '{table}' AS table_name, batch, CAST(coalesce(sum(copies) FILTER (NOT whole), 0) AS BIGINT) AS null_key_rows,
       count(*) FILTER (whole) AS distinct_keys, count(*) FILTER (whole AND copies > 1) AS repeated_keys,
       count(*) FILTER (whole AND variants > 1) AS conflicting_keys, bool_and(whole AND copies = 1) AS passed
FROM (SELECT {batch_expr} AS batch, {first_key} IS NOT NULL AND {second_key} IS NOT NULL AS whole, count(*) AS copies,
             count(DISTINCT delivered) AS variants
      FROM (SELECT {rows} FROM {table}) delivered GROUP BY batch, {first_key}, {second_key})
GROUP BY batch
"""


def _orphan_keys_sql(
    table: str, column: str, parent_table: str, parent_column: str
) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_rk, count(*) AS row_count
FROM {table} child
WHERE {column} IS NOT NULL AND NOT EXISTS (FROM {parent_table} parent WHERE parent.{parent_column} = child.{column})
GROUP BY {column}
"""


def _column_profile_sql(table: str, string_columns: str, other_columns: str) -> str:
    string_stats = {
        column: f"count(*) FILTER ({column} = ''), max(length({column}))"
        for column in string_columns.split()
    }
    return _union_all(
        f"""SELECT '{table}', '{column}', count(*), count(*) - count({column}), count(DISTINCT {column}),
                   {string_stats.get(column, "NULL, NULL")} FROM {table}"""
        for column in f"{string_columns} {other_columns}".split()
    )


DATE_FORMATS = f"""
SELECT table_name, date_text,
       CASE WHEN coalesce(date_text, '') = '' THEN 'missing' WHEN parsed_date IS NULL THEN 'bad'
            WHEN date_text LIKE '____-%' THEN 'yyyy-MM-dd' WHEN date_text LIKE '%.%' THEN 'dd.MM.yyyy'
            ELSE 'dd-MM-yyyy' END AS date_format,
       parsed_date, count(*) AS row_count
FROM (SELECT *, {parse_date_expr("date_text")} AS parsed_date
      FROM (SELECT 'ft_posting_f' AS table_name, oper_date AS date_text FROM ft_posting_f
            UNION ALL SELECT 'ft_balance_f', on_date FROM ft_balance_f))
GROUP BY ALL
"""

SPOT_CHECKED_BALANCES = "SELECT * FROM ft_balance_f WHERE account_rk = 24656"

CONTRACT_VIOLATIONS = _union_all(
    [
        _contract_violations_sql("ft_balance_f", "on_date account_rk", "on_date"),
        _contract_violations_sql(
            "ft_posting_f", "oper_date credit_account_rk debet_account_rk", "oper_date"
        ),
        _contract_violations_sql(
            "md_account_d",
            "data_actual_date data_actual_end_date account_rk account_number char_type currency_rk currency_code",
            account_number=20,
            char_type=1,
            currency_code=3,
        ),
        _contract_violations_sql(
            "md_currency_d",
            "currency_rk data_actual_date",
            currency_code=3,
            code_iso_char=3,
        ),
        _contract_violations_sql(
            "md_exchange_rate_d", "currency_rk data_actual_date", code_iso_num=3
        ),
        _contract_violations_sql(
            "md_ledger_account_s",
            "ledger_account start_date",
            chapter=1,
            chapter_name=16,
            section_name=22,
            subsection_name=21,
            ledger1_account_name=47,
            ledger_account_name=153,
            characteristic=1,
        ),
    ]
)

_ROW_SOURCE = "CASE WHEN from_feed THEN 'feed' ELSE 'stored' END"

PRIMARY_KEY_CHECK = _union_all(
    [
        _key_check_sql(
            "ft_balance_f",
            "on_date",
            "account_rk",
            rows=f"* REPLACE ({parse_date_expr('on_date')} AS on_date)",
        ),
        _key_check_sql("md_account_d", "data_actual_date", "account_rk"),
        _key_check_sql("md_currency_d", "currency_rk", "data_actual_date"),
        _key_check_sql("md_exchange_rate_d", "currency_rk", "data_actual_date"),
        _key_check_sql("md_ledger_account_s", "ledger_account", "start_date"),
        _key_check_sql("rd_deal_info", "deal_rk", "effective_from_date", _ROW_SOURCE),
        _key_check_sql("rd_product", "product_rk", "effective_from_date", _ROW_SOURCE),
    ]
)

KEY_MULTIPLICITY = """
SELECT 'md_exchange_rate_d' AS table_name, currency_rk AS entity_rk, data_actual_date, count(*) AS row_count
FROM md_exchange_rate_d GROUP BY currency_rk, data_actual_date
UNION ALL
SELECT 'md_account_d', account_rk, data_actual_date, count(*) FROM md_account_d GROUP BY account_rk, data_actual_date
"""

UNAMBIGUOUS_RATES = """
SELECT * FROM md_exchange_rate_d
QUALIFY count(*) OVER (PARTITION BY currency_rk, data_actual_date) = 1
        OR currency_rk IS NULL OR data_actual_date IS NULL
"""

TIMELINE_VIOLATIONS = f"""
WITH versions AS (SELECT account_rk, data_actual_date, data_actual_end_date FROM ({MERGED_ACCOUNTS})),
followed AS (
    SELECT *, lead(data_actual_date) OVER (PARTITION BY account_rk ORDER BY data_actual_date) AS next_start
    FROM versions WHERE data_actual_date <= data_actual_end_date)
SELECT *, 'overlap' AS fault, CAST(data_actual_end_date - next_start + 1 AS INT) AS days
FROM followed WHERE next_start <= data_actual_end_date
UNION ALL
SELECT *, 'gap', CAST(next_start - data_actual_end_date - 1 AS INT) FROM followed
WHERE next_start - data_actual_end_date > 1
UNION ALL
SELECT *, NULL, 'reversed', NULL FROM versions WHERE data_actual_end_date < data_actual_date
"""

ORPHAN_IDS = _union_all(
    [
        _orphan_keys_sql(
            "ft_posting_f", "credit_account_rk", "md_account_d", "account_rk"
        ),
        _orphan_keys_sql(
            "ft_posting_f", "debet_account_rk", "md_account_d", "account_rk"
        ),
        _orphan_keys_sql("ft_balance_f", "account_rk", "md_account_d", "account_rk"),
        _orphan_keys_sql("md_account_d", "currency_rk", "md_currency_d", "currency_rk"),
        _orphan_keys_sql(
            "rd_account_balance", "account_rk", "rd_account", "account_rk"
        ),
        _orphan_keys_sql("rd_deal_info", "account_rk", "rd_account", "account_rk"),
        _orphan_keys_sql("rd_deal_info", "client_rk", "dm_client", "client_rk"),
        _orphan_keys_sql("rd_deal_info", "product_rk", "rd_product", "product_rk"),
        _orphan_keys_sql("rd_loan_holiday", "deal_rk", "rd_deal_info", "deal_rk"),
    ]
)

_PROFILES = _union_all(
    [
        _column_profile_sql(
            "ft_balance_f", "on_date", "account_rk currency_rk balance_out load_date"
        ),
        _column_profile_sql(
            "ft_posting_f",
            "oper_date",
            "credit_account_rk debet_account_rk credit_amount debet_amount booked_at",
        ),
        _column_profile_sql(
            "md_account_d",
            "account_number char_type currency_code",
            "data_actual_date data_actual_end_date account_rk currency_rk load_date",
        ),
        _column_profile_sql(
            "md_currency_d",
            "currency_code code_iso_char",
            "currency_rk data_actual_date data_actual_end_date load_date",
        ),
        _column_profile_sql(
            "md_exchange_rate_d",
            "code_iso_num",
            "data_actual_date data_actual_end_date currency_rk reduced_cource load_date",
        ),
        _column_profile_sql(
            "md_ledger_account_s",
            "chapter chapter_name section_name subsection_name ledger1_account_name ledger_account_name characteristic",
            "section_number ledger1_account ledger_account start_date end_date load_date",
        ),
    ]
)

COLUMN_PROFILE = f"""
SELECT * REPLACE (CAST(max_length AS INT) AS max_length)
FROM ({_PROFILES}) profile(table_name, column_name, row_count, null_count, distinct_count, empty_count, max_length)
"""

EXACT_KEY_CARDINALITY = _union_all(
    f"SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS distinct_keys FROM {table}"
    for table, key in (
        ("ft_posting_f", "ft_posting_f"),
        ("md_account_d", "(account_rk, data_actual_date)"),
        ("rd_deal_info", "(deal_rk, effective_from_date)"),
        ("rd_account_balance", "(account_rk, effective_date)"),
        ("dm_client", "(client_rk, effective_from_date)"),
    )
)
