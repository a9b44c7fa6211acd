"""Account statements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.accounting import AMOUNT, cast_to_total
from tallyhouse.operators.skew import running_total
from tallyhouse.plans.loading.postings import explode_posting_legs


def build_statement_lines(
    postings: DataFrame, hot_accounts: Sequence[int]
) -> DataFrame:
    """Return each posting leg with its counterparty and the account's running total of debits minus credits.

    Lines are ordered by operating day, then booking time; ties share the same ``running_net``. To handle
    skew, ``hot_accounts`` are summed in parallel one-minute buckets instead of in one task per account.
    """
    lines = explode_posting_legs(postings, "oper_date", "booked_at").selectExpr(
        "account_rk",
        "oper_date",
        "booked_at",
        "side",
        "counter_account_rk",
        f"CAST(coalesce(amount, 0) AS {AMOUNT}) AS amount",
    )
    lines_with_totals = running_total(
        lines,
        key="account_rk",
        order=["oper_date", "booked_at"],
        value="if(side = 'debet', amount, -amount)",
        hot=hot_accounts,
        slice_by=["oper_date", "floor(unix_seconds(booked_at) / 60)"],
    )
    return lines_with_totals.selectExpr(
        *lines.columns, f"{cast_to_total('running_total')} AS running_net"
    )
