"""Point-in-time account and exchange rate dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.accounting import extract_ledger_account
from tallyhouse.functions.sql import aliased_columns
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.versions import (
    SPAN_COLUMNS,
    build_timeline,
    resolve_daily_versions,
)
from tallyhouse.period import Period
from tallyhouse.plans.loading.detail import DetailLayer
from tallyhouse.plans.loading.specs import ACCOUNT_VALIDITY, RATE_VALIDITY

ACCOUNT_ATTRIBUTES = ("account_number", "char_type", "currency_rk", "currency_code")
VERSION_COLUMNS = ("data_actual_date", *ACCOUNT_ATTRIBUTES)
LEDGER_ACCOUNT_EXPR = extract_ledger_account("account_number")

# The home currency has no exchange rate, so amounts without a rate are left unconverted.
DEFAULT_RATE = 1


class Dimensions(NamedTuple):
    """A period's account timeline and daily exchange rates, used as lookups by both daily marts."""

    spans: DataFrame
    rates: DataFrame

    @classmethod
    def of(cls, detail: DetailLayer, period: Period) -> Dimensions:
        return cls(
            build_account_timeline(detail.accounts, period, *VERSION_COLUMNS),
            get_daily_rates(detail.rates, period.days()),
        )


def build_account_timeline(
    accounts: DataFrame, period: Period, *columns: str, **derived_exprs: str
) -> DataFrame:
    """Build account validity spans within ``period``, selecting ``columns`` and the aliased ``derived_exprs``."""
    spans = build_timeline(accounts, ACCOUNT_VALIDITY, ACCOUNT_ATTRIBUTES, period)
    return spans.select(
        "account_rk", *SPAN_COLUMNS, *columns, *aliased_columns(**derived_exprs)
    )


def get_daily_rates(rates: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return ``reduced_cource`` per ``currency_rk`` and ``on_date`` for the ``days`` that have a valid rate version."""
    return resolve_daily_versions(rates, RATE_VALIDITY, days).select(
        "currency_rk", "on_date", "reduced_cource"
    )


def with_exchange_rate(
    df: DataFrame,
    rates: DataFrame,
    currency_col: str = "currency_rk",
    date_col: str = "on_date",
    output_col: str = "rate",
) -> DataFrame:
    """Add the rate from :func:`get_daily_rates`, using ``DEFAULT_RATE`` if missing and null if the currency is null."""
    joined_df = join_lookup(
        df, rates, {currency_col: "currency_rk", date_col: "on_date"}
    )
    rate_expr = f"if({currency_col} IS NOT NULL, coalesce(reduced_cource, {DEFAULT_RATE}), NULL)"
    return joined_df.selectExpr(
        "* EXCEPT (reduced_cource)", f"{rate_expr} AS {output_col}"
    )
