"""Specs for the loan tables that a refill merges into, including their change detection rules."""

from __future__ import annotations

from tallyhouse.functions.accounting import AMOUNT
from tallyhouse.spec import ChangeDetection, Field, Partitioning, TableSpec, Validity

DEALS = TableSpec(
    "rd.deal_info",
    (
        Field("deal_rk", "bigint", required=True),
        Field("deal_num", "string", change=ChangeDetection.NULL_AS_BLANK),
        Field("deal_name", "string", change=ChangeDetection.NULL_AS_BLANK),
        Field("deal_sum", AMOUNT, change=ChangeDetection.NULL_AS_BLANK),
        Field("client_rk", "bigint", change=ChangeDetection.NULL_AS_BLANK),
        Field("account_rk", "bigint", change=ChangeDetection.NULL_AS_BLANK),
        Field("agreement_rk", "bigint", change=ChangeDetection.NULL_AS_BLANK),
        Field("deal_start_date", "date"),
        Field("department_rk", "bigint", change=ChangeDetection.NULL_AS_BLANK),
        Field("product_rk", "bigint", change=ChangeDetection.NULL_AS_BLANK),
        Field("deal_type_cd", "string", change=ChangeDetection.NULL_AS_BLANK),
        Field("effective_from_date", "date", required=True),
        Field("effective_to_date", "date"),
    ),
    key=("deal_rk", "effective_from_date"),
    partitioning=Partitioning.by_day("effective_from_date"),
    greatest_wins="deal_start_date",
)

PRODUCTS = TableSpec(
    "rd.product",
    (
        Field("product_rk", "bigint", required=True),
        Field("product_name", "string", change=ChangeDetection.NULL_AS_BLANK),
        Field("effective_from_date", "date", required=True),
        Field("effective_to_date", "date"),
    ),
    key=("product_rk", "effective_from_date"),
    greatest_wins="product_name",
)

# The name is part of the key, so a renamed currency becomes a new row.
CURRENCY_NAMES = TableSpec(
    "dm.dict_currency",
    (
        Field("currency_cd", "string", required=True),
        Field("currency_name", "string", required=True),
        Field("effective_from_date", "date"),
        Field("effective_to_date", "date"),
    ),
    key=("currency_cd", "currency_name"),
)

HOLIDAYS_TABLE = "rd.loan_holiday"

DEAL_VALIDITY = Validity("deal_rk", "effective_from_date", "effective_to_date")
PRODUCT_VALIDITY = Validity("product_rk", "effective_from_date", "effective_to_date")
