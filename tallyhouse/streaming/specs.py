"""Specifications of the tables maintained by the streaming jobs."""

from __future__ import annotations

from dataclasses import replace

from tallyhouse.functions.accounting import AMOUNT, TOTAL
from tallyhouse.operators.merge import DELIVERY_DATE_COLUMN
from tallyhouse.plans.loading.specs import ACCOUNTS
from tallyhouse.spec import Field, Partitioning, TableSpec

LIVE_TURNOVER = TableSpec(
    "live.account_turnover",
    (
        Field("on_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("credit_amount", TOTAL),
        Field("debet_amount", TOTAL),
    ),
    key=("on_date", "account_rk"),
    partitioning=Partitioning.by_day("on_date"),
)

# Duplicate postings share a booking time, so a batch only needs the digests for its own booking dates.
COUNTED_POSTINGS = TableSpec(
    "live.counted_postings",
    (Field("booked_on", "date"), Field("digest", "binary")),
    partitioning=Partitioning.by_day("booked_on"),
)

ACTIVITY_KEY = ("on_date", "hour_start", "side", "ledger_account", "currency_code")

LEDGER_ACTIVITY = TableSpec(
    "live.ledger_activity",
    (
        Field("on_date", "date"),
        Field("hour_start", "timestamp"),
        Field("side", "string"),
        Field("ledger_account", "string"),
        Field("currency_code", "string"),
        Field("legs", "bigint"),
        Field("amount", TOTAL),
    ),
    partitioning=Partitioning.by_month("on_date"),
)

# Each row stores its delivery date so that an older, late-arriving delivery cannot overwrite it.
LIVE_ACCOUNTS = replace(
    ACCOUNTS,
    name="live.md_account_d",
    fields=(*ACCOUNTS.fields, Field(DELIVERY_DATE_COLUMN, "date")),
)

SEEN_BALANCES = TableSpec(
    "live.seen_balances",
    (
        Field("account_rk", "bigint"),
        Field("effective_date", "date"),
        Field("account_in_sum", AMOUNT),
        Field("account_out_sum", AMOUNT),
    ),
    partitioning=Partitioning.by_month("effective_date"),
)

BREAK_ALERTS = TableSpec(
    "live.balance_break_alerts",
    (
        Field("account_rk", "bigint"),
        Field("prev_date", "date"),
        Field("account_out_sum", AMOUNT),
        Field("cur_date", "date"),
        Field("account_in_sum", AMOUNT),
    ),
    partitioning=Partitioning.by_month("cur_date"),
)
