"""DuckDB SQL that builds the detail tables from the raw extracts."""

from __future__ import annotations


def parse_date_expr(column: str) -> str:
    """Build SQL that parses ``column`` in one of three date formats, accepting only values that round-trip exactly."""
    parse_exprs = (
        f"CASE WHEN length({column}) = 10 AND year(try_strptime({column}, '{fmt}')) > 0"
        f" AND strftime(try_strptime({column}, '{fmt}'), '{fmt}') = {column} THEN try_strptime({column}, '{fmt}') END"
        for fmt in ("%Y-%m-%d", "%d.%m.%Y", "%d-%m-%Y")
    )
    return f"CAST(coalesce({', '.join(parse_exprs)}) AS DATE)"


def build_replay_ctes(
    deliveries_sql: str, valid: str, key: tuple[str, str], changed: str
) -> str:
    """Build a WITH clause that replays deliveries in order. ``replay.kept`` is the step whose row is stored."""
    key1, key2 = key
    return f"""
WITH RECURSIVE delivered AS ({deliveries_sql}),
accepted AS (
    SELECT * FROM (SELECT DISTINCT * FROM delivered)
    WHERE {key1} IS NOT NULL AND {key2} IS NOT NULL AND {valid}
    QUALIFY count(*) OVER (PARTITION BY {key1}, {key2}, load_date) = 1),
steps AS (SELECT *, row_number() OVER (PARTITION BY {key1}, {key2} ORDER BY load_date) AS step FROM accepted),
replay AS (
    SELECT {key1}, {key2}, load_date, step, step AS kept FROM steps WHERE step = 1
    UNION ALL
    SELECT r.{key1}, r.{key2}, n.load_date, n.step, CASE WHEN {changed} THEN n.step ELSE r.kept END
    FROM replay r
    JOIN steps o ON o.{key1} = r.{key1} AND o.{key2} = r.{key2} AND o.step = r.kept
    JOIN steps n ON n.{key1} = r.{key1} AND n.{key2} = r.{key2} AND n.step = r.step + 1),
stored AS (
    SELECT steps.* EXCLUDE (step) FROM steps
    SEMI JOIN (SELECT {key1}, {key2}, max(kept) AS step FROM replay GROUP BY ALL) USING ({key1}, {key2}, step))
"""


def max_length_predicate(**limits: int) -> str:
    return " AND ".join(
        f"({column} IS NULL OR length({column}) <= {limit})"
        for column, limit in limits.items()
    )


STORED_ROWS = "SELECT * EXCLUDE (load_date) FROM stored"

CLEAN_POSTINGS = f"""
SELECT * FROM (SELECT * REPLACE ({parse_date_expr("oper_date")} AS oper_date) FROM (SELECT DISTINCT * FROM ft_posting_f))
WHERE oper_date IS NOT NULL AND credit_account_rk IS NOT NULL AND debet_account_rk IS NOT NULL
"""

CONFORMED_BALANCES = f"""
SELECT {parse_date_expr("f.on_date")} AS on_date, account_rk, currency_rk, balance_out, load_date,
       CASE WHEN f.on_date <> '' AND {parse_date_expr("f.on_date")} IS NULL THEN 'on_date=' || f.on_date END AS unreadable
FROM ft_balance_f f
"""

BALANCE_REPLAY = build_replay_ctes(
    CONFORMED_BALANCES,
    valid="true",
    key=("on_date", "account_rk"),
    changed="""coalesce(o.currency_rk, 0) <> coalesce(n.currency_rk, 0)
        OR coalesce(o.balance_out, 0) <> coalesce(n.balance_out, 0)""",
)

ACCOUNT_REPLAY = build_replay_ctes(
    """SELECT * REPLACE (nullif(account_number, '') AS account_number, nullif(char_type, '') AS char_type,
                         nullif(currency_code, '') AS currency_code) FROM md_account_d""",
    valid="""data_actual_end_date IS NOT NULL AND currency_rk IS NOT NULL
        AND length(account_number) <= 20 AND length(char_type) <= 1 AND length(currency_code) <= 3""",
    key=("data_actual_date", "account_rk"),
    changed="true",
)

CURRENCY_REPLAY = build_replay_ctes(
    """SELECT * REPLACE (nullif(currency_code, '') AS currency_code, nullif(code_iso_char, '') AS code_iso_char)
       FROM md_currency_d""",
    valid=max_length_predicate(currency_code=3, code_iso_char=3),
    key=("currency_rk", "data_actual_date"),
    changed="""o.currency_code IS DISTINCT FROM n.currency_code OR o.code_iso_char IS DISTINCT FROM n.code_iso_char
        OR o.data_actual_end_date <> n.data_actual_end_date""",
)

RATE_REPLAY = build_replay_ctes(
    "SELECT * REPLACE (nullif(code_iso_num, '') AS code_iso_num) FROM md_exchange_rate_d",
    valid=max_length_predicate(code_iso_num=3),
    key=("data_actual_date", "currency_rk"),
    changed="""coalesce(o.reduced_cource, 0) <> coalesce(n.reduced_cource, 0)
        OR o.code_iso_num IS DISTINCT FROM n.code_iso_num OR o.data_actual_end_date <> n.data_actual_end_date""",
)

CHART_REPLAY = build_replay_ctes(
    """SELECT * REPLACE (
           nullif(chapter, '') AS chapter, nullif(chapter_name, '') AS chapter_name,
           nullif(section_name, '') AS section_name, nullif(subsection_name, '') AS subsection_name,
           nullif(ledger1_account_name, '') AS ledger1_account_name,
           nullif(ledger_account_name, '') AS ledger_account_name, nullif(characteristic, '') AS characteristic)
       FROM md_ledger_account_s""",
    valid=max_length_predicate(
        chapter=1,
        chapter_name=16,
        section_name=22,
        subsection_name=21,
        ledger1_account_name=47,
        ledger_account_name=153,
        characteristic=1,
    ),
    key=("ledger_account", "start_date"),
    changed="""o.chapter IS DISTINCT FROM n.chapter OR o.chapter_name IS DISTINCT FROM n.chapter_name
        OR o.section_name IS DISTINCT FROM n.section_name OR o.subsection_name IS DISTINCT FROM n.subsection_name
        OR o.ledger1_account_name IS DISTINCT FROM n.ledger1_account_name
        OR o.ledger_account_name IS DISTINCT FROM n.ledger_account_name
        OR o.characteristic IS DISTINCT FROM n.characteristic
        OR coalesce(o.section_number, 0) <> coalesce(n.section_number, 0)
        OR coalesce(o.ledger1_account, 0) <> coalesce(n.ledger1_account, 0) OR o.end_date <> n.end_date""",
)

MERGED_BALANCES = (
    f"{BALANCE_REPLAY} SELECT * EXCLUDE (load_date, unreadable) FROM stored"
)
MERGED_ACCOUNTS = f"{ACCOUNT_REPLAY} {STORED_ROWS}"
MERGED_CURRENCIES = f"{CURRENCY_REPLAY} {STORED_ROWS}"
MERGED_RATES = f"{RATE_REPLAY} {STORED_ROWS}"
MERGED_CHART = f"{CHART_REPLAY} {STORED_ROWS}"

BALANCE_LOAD_COUNTS = f"""
{BALANCE_REPLAY}
SELECT load_date, rows_read, rows_read - distinct_rows AS rows_repeated,
       distinct_rows - count(step) AS rows_rejected,
       count(*) FILTER (step = 1) AS rows_inserted,
       count(*) FILTER (step > 1 AND kept = step) AS rows_updated,
       count(*) FILTER (kept < step) AS rows_unchanged
FROM (SELECT load_date, count(*) AS rows_read, count(DISTINCT delivered) AS distinct_rows FROM delivered GROUP BY ALL)
LEFT JOIN replay USING (load_date)
GROUP BY load_date, rows_read, distinct_rows
"""


def _build_corrections_sql(
    table: str, replay_ctes: str, date_column: str, *columns: str
) -> str:
    old_values, new_values = (
        ", ".join(f"CAST({alias}.{column} AS VARCHAR)" for column in columns)
        for alias in "on"
    )
    return f"""
SELECT * FROM ({replay_ctes}
    SELECT '{table}' AS table_name, n.{date_column} AS key_date, n.account_rk, n.load_date,
           unnest({list(columns)}) AS column_name, unnest([{old_values}]) AS old_value, unnest([{new_values}]) AS new_value
    FROM steps o JOIN steps n ON n.account_rk = o.account_rk AND n.{date_column} = o.{date_column} AND n.step = o.step + 1)
WHERE old_value IS DISTINCT FROM new_value
"""


_ACCOUNT_ATTRIBUTES = (
    "data_actual_end_date",
    "account_number",
    "char_type",
    "currency_rk",
    "currency_code",
)

DELIVERY_CORRECTIONS = f"""
{_build_corrections_sql("ft_balance_f", BALANCE_REPLAY, "on_date", "currency_rk", "balance_out")}
UNION ALL {_build_corrections_sql("md_account_d", ACCOUNT_REPLAY, "data_actual_date", *_ACCOUNT_ATTRIBUTES)}
"""

QUARANTINED_ACCOUNTS = f"""
{ACCOUNT_REPLAY}
SELECT *, CASE WHEN data_actual_date IS NULL THEN 'missing:data_actual_date'
               WHEN data_actual_end_date IS NULL THEN 'missing:data_actual_end_date'
               WHEN account_rk IS NULL THEN 'missing:account_rk'
               WHEN account_number IS NULL THEN 'missing:account_number'
               WHEN length(account_number) > 20 THEN 'too_long:account_number'
               WHEN char_type IS NULL THEN 'missing:char_type'
               WHEN length(char_type) > 1 THEN 'too_long:char_type'
               WHEN currency_rk IS NULL THEN 'missing:currency_rk'
               WHEN currency_code IS NULL THEN 'missing:currency_code'
               WHEN length(currency_code) > 3 THEN 'too_long:currency_code'
               ELSE 'conflicting_key' END AS reject_reason
FROM (FROM delivered EXCEPT FROM accepted)
"""
