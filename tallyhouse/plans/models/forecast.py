"""Forecast daily posting counts per ledger account to help detect incomplete feeds.

A forecast is the bank-wide median count for that weekday times the ledger account's share of it. The
median includes days without postings and is robust to public holidays and spikes. A low-volume account
has too few postings to estimate its own weekly seasonality, so its weekday share is shrunk towards its
overall share.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from statistics import median

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import literal, aliased_columns, explode_records, record
from tallyhouse.operators.versions import join_as_of
from tallyhouse.period import Period
from tallyhouse.plans.ledger.dimensions import (
    LEDGER_ACCOUNT_EXPR,
    build_account_timeline,
)
from tallyhouse.sources.scratch import materialize

# At this many expected postings on a weekday, account-level and bank-wide seasonality have equal weight.
PRIOR_POSTINGS = 200


def count_daily_debits(
    postings: DataFrame, accounts: DataFrame, end_date: date
) -> DataFrame:
    """Count ``postings`` per ``on_date`` and ``ledger_account`` of the debit account, up to ``end_date``."""
    account_counts = postings.groupBy(
        "debet_account_rk", *aliased_columns(on_date="oper_date")
    ).agg(*aliased_columns(postings="count(*)"))
    timeline = build_account_timeline(
        accounts, Period(date.min, end_date), ledger_account=LEDGER_ACCOUNT_EXPR
    )
    joined = join_as_of(
        account_counts, timeline, {"debet_account_rk": "account_rk"}, "on_date", "inner"
    )
    return joined.groupBy("ledger_account", "on_date").agg(
        *aliased_columns(postings="sum(postings)")
    )


def forecast_counts(counts: DataFrame, horizon: Period) -> DataFrame:
    """Return the ``forecast`` and ``actual`` count for each day of ``horizon``, training only on days before it."""
    counts = materialize(counts, "counts")
    history = counts.filter(f"on_date < {literal(horizon.first)}")
    # Only one total per calendar day is collected to the driver.
    daily_totals = dict(
        history.groupBy("on_date")
        .agg(*aliased_columns(postings="sum(postings)"))
        .collect()
    )
    counts_by_weekday = _collect_counts_by_weekday(daily_totals, horizon.eve)
    total_postings = sum(daily_totals.values())

    def forecast_expr(day: date) -> str:
        if not (weekday_counts := counts_by_weekday[day.weekday()]):
            return "0D"
        share = f"(level / {total_postings}D)"
        seasonal_factor = f"(weekdays[{day.weekday()}] + {PRIOR_POSTINGS}) / ({share} * {sum(weekday_counts)} + {PRIOR_POSTINGS})"
        return f"{median(weekday_counts)}D * {share} * {seasonal_factor}"

    weekday_sums = [
        f"sum(if(weekday(on_date) = {weekday}, postings, 0))" for weekday in range(7)
    ]
    profile_columns = aliased_columns(
        level="sum(postings)", weekdays=f"array({', '.join(weekday_sums)})"
    )
    forecast_records = explode_records(
        record(on_date=literal(day), forecast=forecast_expr(day))
        for day in horizon.days()
    )
    forecasts = (
        history.groupBy("ledger_account")
        .agg(*profile_columns)
        .select("ledger_account", forecast_records)
    )
    with_actuals = forecasts.join(counts, ["ledger_account", "on_date"], "left")
    return with_actuals.selectExpr(
        "ledger_account", "on_date", "coalesce(postings, 0) AS actual", "forecast"
    )


def _collect_counts_by_weekday(
    daily_totals: Mapping[date, int], end_date: date
) -> list[list[int]]:
    """Group the daily totals through ``end_date`` by weekday, Monday first, filling missing days with zero.

    Only months with postings are included, so one mistyped year cannot add centuries of empty days.
    """
    start_date = min(daily_totals, default=end_date)
    days = [
        day
        for month in set(map(Period.month_of, daily_totals))
        for day in month.days()
        if start_date <= day <= end_date
    ]
    return [
        [daily_totals.get(day, 0) for day in days if day.weekday() == weekday]
        for weekday in range(7)
    ]
