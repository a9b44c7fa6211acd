"""Analytical reports on the ledger marts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.accounting import (
    ACTIVE,
    PASSIVE,
    cast_to_total,
    is_home_currency,
    movement,
    total,
)
from tallyhouse.functions.sql import is_in, literal, aliased_columns
from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.operators.versions import join_as_of, get_latest_versions
from tallyhouse.period import Period
from tallyhouse.plans.ledger.dimensions import (
    LEDGER_ACCOUNT_EXPR,
    build_account_timeline,
)
from tallyhouse.plans.loading.postings import SIDES, explode_posting_legs
from tallyhouse.plans.loading.specs import ACCOUNT_VALIDITY


def aggregate_ledger_correspondence(
    postings: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Aggregate the period's postings by the ledger account and currency of their debit and credit sides."""
    for side in SIDES:
        side_exprs = {
            f"{side}_ledger": LEDGER_ACCOUNT_EXPR,
            f"{side}_currency": "currency_code",
        }
        spans = build_account_timeline(accounts, period, **side_exprs)
        postings = join_as_of(
            postings, spans, {f"{side}_account_rk": "account_rk"}, "oper_date"
        )
    aggs = aliased_columns(
        postings="count(*)",
        debet_amount=total("debet_amount"),
        credit_amount=total("credit_amount"),
    )
    return postings.groupBy(
        "debet_ledger", "debet_currency", "credit_ledger", "credit_currency"
    ).agg(*aggs)


def compute_net_positions(account_days: DataFrame) -> DataFrame:
    """Compute active minus passive balances per day and currency, in both account and home currency."""
    is_active = f"char_type = '{ACTIVE}'"
    aggs = aliased_columns(
        accounts="count(*)",
        active_sum=total("balance_out", where=is_active),
        passive_sum=total("balance_out", where=f"NOT {is_active}"),
        net_position_rub=total(f"if({is_active}, balance_out_rub, -balance_out_rub)"),
    )
    classified_balances = account_days.filter(is_in("char_type", (ACTIVE, PASSIVE)))
    positions = classified_balances.groupBy("on_date", "currency_code").agg(*aggs)
    net_position_expr = f"{cast_to_total('active_sum - passive_sum')} AS net_position"
    return positions.selectExpr(
        "* EXCEPT (net_position_rub)", net_position_expr, "net_position_rub"
    )


def compute_fx_revaluation(account_days: DataFrame, period: Period) -> DataFrame:
    """Compute the FX gain or loss of each foreign-currency account that is valid throughout the period.

    Revaluation is the change in home-currency balance minus net turnover.
    """
    is_opening_date, is_closing_date = (
        f"on_date = {literal(day)}" for day in (period.eve, period.last)
    )
    aggs = aliased_columns(
        currency_code=f"max(if({is_closing_date}, currency_code, NULL))",
        opening_rub=total("balance_out_rub", where=is_opening_date),
        net_turnover_rub=total(
            movement("char_type", "debet_amount_rub", "credit_amount_rub")
        ),
        closing_rub=total("balance_out_rub", where=is_closing_date),
        days="count(*)",
    )
    account_totals = account_days.groupBy("account_rk").agg(*aggs)
    fx_accounts = account_totals.filter(
        f"days = {len(period.with_eve().days())} AND NOT {is_home_currency('currency_code')}"
    )
    revaluation_expr = cast_to_total("closing_rub - opening_rub - net_turnover_rub")
    return fx_accounts.selectExpr(
        "* EXCEPT (days)", f"{revaluation_expr} AS revaluation_rub"
    )


def compute_balance_statistics(balances: DataFrame, period: Period) -> DataFrame:
    """Compute each account's average, minimum and maximum daily balance and count its negative-balance days."""
    aggs = aliased_columns(
        days_valid="count(*)",
        avg_balance="CAST(sum(balance_out) AS DOUBLE) / count(*)",
        avg_balance_rub="CAST(sum(balance_out_rub) AS DOUBLE) / count(*)",
        min_balance="min(balance_out)",
        max_balance="max(balance_out)",
        days_negative="count_if(balance_out < 0)",
        first_negative_date="min(if(balance_out < 0, on_date, NULL))",
    )
    return balances.filter(period.covers("on_date")).groupBy("account_rk").agg(*aggs)


def get_top_accounts(
    turnover: DataFrame, accounts: DataFrame, period: Period, top_n: int
) -> DataFrame:
    """Return the ``top_n`` accounts by turnover per ledger account, with each one's share of its total."""
    turnover_expr = total(
        "coalesce(credit_amount_rub, 0) + coalesce(debet_amount_rub, 0)"
    )
    account_totals = (
        turnover.groupBy("account_rk")
        .agg(*aliased_columns(turnover_rub=turnover_expr))
        .filter("turnover_rub > 0")
    )
    latest_accounts = get_latest_versions(accounts, ACCOUNT_VALIDITY, period)
    accounts_with_ledger = account_totals.join(
        latest_accounts.select(
            "account_rk", *aliased_columns(ledger_account=LEDGER_ACCOUNT_EXPR)
        ),
        "account_rk",
    )
    ledger_totals = accounts_with_ledger.groupBy("ledger_account").agg(
        *aliased_columns(ledger_total="sum(turnover_rub)")
    )
    top_accounts = top_n_per_key(
        accounts_with_ledger,
        ["ledger_account"],
        ["turnover_rub DESC", "account_rk"],
        top_n,
    )
    share_cols = aliased_columns(
        share="CAST(turnover_rub AS DOUBLE) / CAST(ledger_total AS DOUBLE)"
    )
    top_with_totals = top_accounts.join(ledger_totals, "ledger_account")
    return top_with_totals.select(
        "ledger_account", "place", "account_rk", "turnover_rub", *share_cols
    )


def find_dormant_accounts(
    postings: DataFrame, accounts: DataFrame, day: date, min_idle_days: int
) -> DataFrame:
    """Return accounts open on ``day`` that have had no postings for at least ``min_idle_days`` days.

    Inactivity is measured from the last posting, or from the opening date if there is none.
    """
    legs = explode_posting_legs(
        postings.filter(f"oper_date <= {literal(day)}"), "oper_date"
    )
    last_postings = legs.groupBy("account_rk").agg(
        *aliased_columns(last_posting_date="max(oper_date)")
    )
    is_valid = f"{literal(day)} BETWEEN data_actual_date AND data_actual_end_date"
    aggs = aliased_columns(
        opened="min(data_actual_date)",
        account_number=f"max_by(account_number, data_actual_date) FILTER (WHERE {is_valid})",
    )
    open_accounts = (
        accounts.groupBy("account_rk").agg(*aggs).filter("account_number IS NOT NULL")
    )
    idle_days_cols = aliased_columns(
        idle_days=f"datediff({literal(day)}, coalesce(last_posting_date, opened))"
    )
    account_activity = open_accounts.join(last_postings, "account_rk", "left").select(
        "*", *idle_days_cols
    )
    return account_activity.filter(f"idle_days >= {min_idle_days}").drop("opened")
