"""Accounting controls: reconciliation and data quality checks to review before month-end reporting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from tallyhouse.functions.accounting import (
    AMOUNT,
    cast_to_total,
    to_home_currency,
    is_home_currency,
    movement,
    total,
)
from tallyhouse.functions.sql import (
    is_in,
    literal,
    aliased_columns,
    explode_records,
    record,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.versions import (
    SPAN_COLUMNS,
    explode_spans_by_day,
    join_as_of,
    get_latest_versions,
)
from tallyhouse.period import ALL_TIME, Period
from tallyhouse.plans.ledger.dimensions import (
    LEDGER_ACCOUNT_EXPR,
    build_account_timeline,
    get_daily_rates,
    with_exchange_rate,
)
from tallyhouse.plans.ledger.marts import aggregate_daily_postings
from tallyhouse.plans.loading.detail import DetailLayer
from tallyhouse.plans.loading.postings import SIDES
from tallyhouse.plans.loading.specs import (
    ACCOUNT_VALIDITY,
    CHART_VALIDITY,
    CURRENCY_VALIDITY,
)


def reconcile_reported_balances(detail: DetailLayer, period: Period) -> DataFrame:
    """Return accounts whose reported closing balance differs from the opening balance plus net turnover."""

    def reported_balance_expr(day: date) -> str:
        return f"CAST(coalesce(max(if(on_date = {literal(day)}, balance_out, NULL)), 0) AS {AMOUNT})"

    aggs = aliased_columns(
        opening=reported_balance_expr(period.eve),
        reported=reported_balance_expr(period.last),
        reports="count(*)",
    )
    reported_balances = (
        detail.balances([period.eve, period.last])
        .groupBy("account_rk")
        .agg(*aggs)
        .filter("reports = 2")
    )

    spans = build_account_timeline(detail.accounts, period, "char_type")
    daily_turnover = join_as_of(
        aggregate_daily_postings(detail.postings(period)),
        spans,
        ["account_rk"],
        "on_date",
        "inner",
    )
    net_turnover = daily_turnover.groupBy("account_rk").agg(
        *aliased_columns(
            net=total(movement("char_type", "debet_amount", "credit_amount"))
        )
    )

    reconciliation = reported_balances.join(
        net_turnover, "account_rk", "left"
    ).selectExpr(
        "account_rk",
        "opening",
        f"{cast_to_total('coalesce(net, 0)')} AS net_turnover",
        "reported",
        f"{cast_to_total('reported - opening - coalesce(net, 0)')} AS difference",
    )
    return reconciliation.filter("difference <> 0")


def find_unbalanced_postings(
    detail: DetailLayer, days: Sequence[date], tolerance: Decimal
) -> DataFrame:
    """Return postings on ``days`` whose debit and credit legs differ in home currency by more than ``tolerance``.

    Postings with an account that has no valid version on the posting date cannot be converted and are skipped.
    """
    postings = detail.postings().filter(is_in("oper_date", days))
    rates = get_daily_rates(detail.rates, days)
    period = Period(min(days), max(days)) if days else ALL_TIME
    for side in SIDES:
        spans = build_account_timeline(
            detail.accounts, period, **{f"{side}_currency": "currency_rk"}
        )
        postings = join_as_of(
            postings, spans, {f"{side}_account_rk": "account_rk"}, "oper_date", "inner"
        )
        postings = with_exchange_rate(
            postings, rates, f"{side}_currency", "oper_date", f"{side}_rate"
        )
    conversion_exprs = {
        f"{side}_rub": to_home_currency(f"coalesce({side}_amount, 0)", f"{side}_rate")
        for side in SIDES
    }
    converted_postings = postings.select(
        "oper_date",
        "credit_account_rk",
        "debet_account_rk",
        "booked_at",
        *aliased_columns(**conversion_exprs),
    )
    differences = converted_postings.select(
        "*", *aliased_columns(difference=cast_to_total("debet_rub - credit_rub"))
    )
    return differences.filter(f"abs(difference) > {tolerance}")


def find_missing_rates(detail: DetailLayer, period: Period) -> DataFrame:
    """Return the dates and currencies for which foreign-currency accounts have no valid exchange rate."""
    spans = build_account_timeline(
        detail.accounts, period, "currency_rk", "currency_code"
    )
    fx_spans = spans.filter(f"NOT {is_home_currency('currency_code')}")
    # Pre-aggregate account counts per span to limit the row count when exploding by day.
    span_counts = fx_spans.groupBy("currency_rk", *SPAN_COLUMNS).agg(
        *aliased_columns(accounts="count(*)")
    )
    required_rates = (
        explode_spans_by_day(span_counts)
        .groupBy("on_date", "currency_rk")
        .agg(*aliased_columns(accounts="sum(accounts)"))
    )
    rates = get_daily_rates(detail.rates, period.days()).selectExpr(
        "*", "true AS quoted"
    )
    problem_expr = """CASE WHEN quoted IS NULL THEN 'no_version'
                      WHEN reduced_cource IS NULL THEN 'null_rate'
                      WHEN reduced_cource <= 0 THEN 'not_positive' END"""
    rate_coverage = required_rates.join(rates, ["on_date", "currency_rk"], "left")
    return rate_coverage.select(
        "on_date", "currency_rk", *aliased_columns(problem=problem_expr), "accounts"
    ).filter("problem IS NOT NULL")


def find_turnover_outside_validity(detail: DetailLayer, period: Period) -> DataFrame:
    """Return turnover excluded from balances and Form 101 because its account had no valid version.

    The ``reason`` is ``unknown_account``, ``not_yet_open``, ``closed`` or ``between_versions``.
    """
    spans = build_account_timeline(detail.accounts, period)
    unmatched_turnover = join_as_of(
        aggregate_daily_postings(detail.postings(period)),
        spans,
        ["account_rk"],
        "on_date",
        "left_anti",
    )
    valid_versions = detail.accounts.filter("data_actual_date <= data_actual_end_date")
    lifetime_aggs = aliased_columns(
        opened="min(data_actual_date)", closed="max(data_actual_end_date)"
    )
    lifetimes = valid_versions.groupBy("account_rk").agg(*lifetime_aggs)
    reason_expr = """CASE WHEN opened IS NULL THEN 'unknown_account'
                     WHEN on_date < opened THEN 'not_yet_open'
                     WHEN on_date > closed THEN 'closed'
                     ELSE 'between_versions' END"""
    turnover_aggs = aliased_columns(
        days="count(*)",
        credit_amount=total("credit_amount"),
        debet_amount=total("debet_amount"),
    )
    return (
        unmatched_turnover.join(lifetimes, "account_rk", "left")
        .groupBy("account_rk", *aliased_columns(reason=reason_expr))
        .agg(*turnover_aggs)
    )


def find_classification_conflicts(detail: DetailLayer, day: date) -> DataFrame:
    """Return accounts that conflict with the chart of accounts or the currency table on ``day``.

    These accounts are misclassified in Form 101. ``stated`` is the account's value and ``expected``
    is the reference table's value, if any.
    """
    as_of_period = Period.day(day)
    chart = get_latest_versions(detail.chart, CHART_VALIDITY, as_of_period).selectExpr(
        "CAST(ledger_account AS STRING) AS ledger_account",
        "struct(characteristic) AS chart",
    )
    currencies = get_latest_versions(
        detail.currencies, CURRENCY_VALIDITY, as_of_period
    ).selectExpr("currency_rk", "struct(currency_code) AS currency")
    accounts = join_lookup(
        get_latest_versions(detail.accounts, ACCOUNT_VALIDITY, as_of_period),
        currencies,
        ["currency_rk"],
    )
    accounts = join_lookup(accounts, chart, {LEDGER_ACCOUNT_EXPR: "ledger_account"})

    def build_check(
        conflict: str, actual: str, expected: str = "NULL", condition: str | None = None
    ) -> str:
        condition = condition or f"{actual} <> {expected}"
        return record(
            conflict=literal(conflict),
            stated=f"string({actual})",
            expected=expected,
            found=condition,
        )

    checks = [
        build_check("not_in_chart", LEDGER_ACCOUNT_EXPR, condition="chart IS NULL"),
        build_check("other_type", "char_type", "chart.characteristic"),
        build_check("unknown_currency", "currency_rk", condition="currency IS NULL"),
        build_check("other_currency_code", "currency_code", "currency.currency_code"),
    ]
    return (
        accounts.select("account_rk", explode_records(checks))
        .filter("found")
        .drop("found")
    )
