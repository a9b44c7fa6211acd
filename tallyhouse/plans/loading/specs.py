"""Specs for the six tables of the ledger's detail layer, including length limits and change detection rules."""

from __future__ import annotations

from tallyhouse.functions.accounting import AMOUNT
from tallyhouse.spec import ChangeDetection, Field, Partitioning, TableSpec, Validity

POSTINGS = TableSpec(
    "ds.ft_posting_f",
    (
        Field("oper_date", "date", required=True),
        Field("credit_account_rk", "bigint", required=True),
        Field("debet_account_rk", "bigint", required=True),
        Field("credit_amount", AMOUNT),
        Field("debet_amount", AMOUNT),
        Field("booked_at", "timestamp"),
    ),
    partitioning=Partitioning.by_day("oper_date"),
)

BALANCES = TableSpec(
    "ds.ft_balance_f",
    (
        Field("on_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("currency_rk", "bigint", change=ChangeDetection.NULL_AS_BLANK),
        Field("balance_out", AMOUNT, change=ChangeDetection.NULL_AS_BLANK),
    ),
    key=("on_date", "account_rk"),
    partitioning=Partitioning.by_day("on_date"),
)

ACCOUNTS = TableSpec(
    "ds.md_account_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("account_number", "string", required=True, max_length=20),
        Field("char_type", "string", required=True, max_length=1),
        Field("currency_rk", "bigint", required=True),
        Field("currency_code", "string", required=True, max_length=3),
    ),
    key=("data_actual_date", "account_rk"),
    partitioning=Partitioning.by_month("data_actual_date"),
)

CURRENCIES = TableSpec(
    "ds.md_currency_d",
    (
        Field("currency_rk", "bigint", required=True),
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date", change=ChangeDetection.BOTH_PRESENT),
        Field(
            "currency_code",
            "string",
            max_length=3,
            change=ChangeDetection.NULL_AS_BLANK,
        ),
        Field(
            "code_iso_char",
            "string",
            max_length=3,
            change=ChangeDetection.NULL_AS_BLANK,
        ),
    ),
    key=("currency_rk", "data_actual_date"),
)

EXCHANGE_RATES = TableSpec(
    "ds.md_exchange_rate_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date", change=ChangeDetection.BOTH_PRESENT),
        Field("currency_rk", "bigint", required=True),
        Field("reduced_cource", "decimal(12,6)", change=ChangeDetection.NULL_AS_BLANK),
        Field(
            "code_iso_num", "string", max_length=3, change=ChangeDetection.NULL_AS_BLANK
        ),
    ),
    key=("data_actual_date", "currency_rk"),
)

LEDGER_ACCOUNTS = TableSpec(
    "ds.md_ledger_account_s",
    (
        Field("chapter", "string", max_length=1, change=ChangeDetection.NULL_AS_BLANK),
        Field(
            "chapter_name",
            "string",
            max_length=16,
            change=ChangeDetection.NULL_AS_BLANK,
        ),
        Field("section_number", "int", change=ChangeDetection.NULL_AS_BLANK),
        Field(
            "section_name",
            "string",
            max_length=22,
            change=ChangeDetection.NULL_AS_BLANK,
        ),
        Field(
            "subsection_name",
            "string",
            max_length=21,
            change=ChangeDetection.NULL_AS_BLANK,
        ),
        Field("ledger1_account", "int", change=ChangeDetection.NULL_AS_BLANK),
        Field(
            "ledger1_account_name",
            "string",
            max_length=47,
            change=ChangeDetection.NULL_AS_BLANK,
        ),
        Field("ledger_account", "int", required=True),
        Field(
            "ledger_account_name",
            "string",
            max_length=153,
            change=ChangeDetection.NULL_AS_BLANK,
        ),
        Field(
            "characteristic",
            "string",
            max_length=1,
            change=ChangeDetection.NULL_AS_BLANK,
        ),
        Field("start_date", "date", required=True),
        Field("end_date", "date", change=ChangeDetection.BOTH_PRESENT),
    ),
    key=("ledger_account", "start_date"),
)

DELIVERED_TABLES = (BALANCES, ACCOUNTS, CURRENCIES, EXCHANGE_RATES, LEDGER_ACCOUNTS)
LEDGER_TABLES = (POSTINGS, *DELIVERED_TABLES)

ACCOUNT_VALIDITY = Validity("account_rk", "data_actual_date", "data_actual_end_date")
CURRENCY_VALIDITY = Validity("currency_rk", "data_actual_date", "data_actual_end_date")
RATE_VALIDITY = Validity("currency_rk", "data_actual_date", "data_actual_end_date")
CHART_VALIDITY = Validity("ledger_account", "start_date", "end_date")
