"""Daily turnover and balances per account, computed for a whole period in a single query plan."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.accounting import (
    cast_to_total,
    to_home_currency,
    movement,
    total,
)
from tallyhouse.functions.sql import literal, aliased_columns
from tallyhouse.operators.joins import lookup_with_default
from tallyhouse.operators.skew import repartition_for_explode
from tallyhouse.operators.versions import (
    SPAN_COLUMNS,
    explode_spans_by_day,
    join_as_of,
    get_latest_versions,
)
from tallyhouse.period import Period
from tallyhouse.plans.ledger.dimensions import (
    VERSION_COLUMNS,
    Dimensions,
    get_daily_rates,
    with_exchange_rate,
)
from tallyhouse.plans.loading.detail import DetailLayer
from tallyhouse.plans.loading.postings import SIDES, explode_posting_legs
from tallyhouse.plans.loading.specs import ACCOUNT_VALIDITY
from tallyhouse.sources.scratch import materialize

BALANCE_COLUMNS = ("on_date", "account_rk", "balance_out", "balance_out_rub")


def aggregate_daily_postings(
    postings: DataFrame, pool_by: Dimensions | None = None
) -> DataFrame:
    """Sum ``credit_amount`` and ``debet_amount`` per ``on_date`` and account, in the account's currency.

    Aggregating before any window limits skew: even a high-volume account is reduced to one row per day.
    With ``pool_by`` dimensions, accounts needing no conversion may be reduced to one row per month and span.
    """
    amount_exprs = {
        f"{side}_amount": f"if(side = '{side}', coalesce(amount, 0), 0)"
        for side in SIDES
    }
    legs = explode_posting_legs(postings, "oper_date").select(
        *aliased_columns(on_date="oper_date"),
        "account_rk",
        *aliased_columns(**amount_exprs),
    )
    if pool_by:
        legs = _bucket_legs_by_month(legs, pool_by)
    return legs.groupBy("on_date", "account_rk").agg(
        *aliased_columns(**{column: total(column) for column in amount_exprs})
    )


def account_turnover(
    detail: DetailLayer, period: Period, dimensions: Dimensions | None = None
) -> DataFrame:
    """Build the turnover mart by adding home-currency amounts to :func:`aggregate_daily_postings`.

    An account without a valid version that day keeps its row, with null ``_rub`` columns.
    """
    spans, rates = dimensions or Dimensions.of(detail, period)
    turnover = join_as_of(
        aggregate_daily_postings(detail.postings(period)),
        spans,
        ["account_rk"],
        "on_date",
    )
    return with_exchange_rate(turnover, rates).selectExpr(
        "on_date",
        "account_rk",
        "credit_amount",
        f"{to_home_currency('credit_amount', 'rate')} AS credit_amount_rub",
        "debet_amount",
        f"{to_home_currency('debet_amount', 'rate')} AS debet_amount_rub",
    )


def account_days(
    dimensions: Dimensions,
    opening: DataFrame,
    turnover: DataFrame,
    quiet_days: Sequence[date] | None = None,
) -> DataFrame:
    """Return each account's closing balance for every day on which it is valid.

    The balance starts from the account's ``balance_out`` in ``opening``, or from 0. Turnover on a day
    without a valid version is ignored. In addition to :data:`BALANCE_COLUMNS`, each row has the version's
    attributes and the day's turnover in home currency (null if there is none).

    Running balances are computed over days with turnover only, then exploded to the much larger daily grain.
    If ``quiet_days`` is given, the output is limited to those days, days with turnover and span start dates.
    """
    balance_expr = cast_to_total(
        "if(on_date < moved_on, balance_after - movement, balance_after)"
    )
    intervals = _build_balance_intervals(dimensions.spans, opening, turnover)
    date_exprs = (
        None
        if quiet_days is None
        else ["valid_from", "moved_on", *map(literal, quiet_days)]
    )
    daily_balances = explode_spans_by_day(intervals, date_exprs).selectExpr(
        "*", f"{balance_expr} AS balance_out"
    )
    return with_exchange_rate(daily_balances, dimensions.rates).selectExpr(
        "on_date",
        "account_rk",
        "balance_out",
        f"{to_home_currency('balance_out', 'rate')} AS balance_out_rub",
        f"if(on_date = moved_on, {to_home_currency('credit_amount', 'rate')}, NULL) AS credit_amount_rub",
        f"if(on_date = moved_on, {to_home_currency('debet_amount', 'rate')}, NULL) AS debet_amount_rub",
        *VERSION_COLUMNS,
    )


def build_account_days_from_reported(
    detail: DetailLayer,
    period: Period,
    quiet_days: Sequence[date] | None = None,
    pooled: bool = False,
) -> DataFrame:
    """Build :func:`account_days` for ``period`` and the day before it, from that day's reported balances.

    If ``pooled``, there may be fewer rows, and only monthly turnover and month-end balances are meaningful.
    """
    dimensions, opening = Dimensions.of(detail, period.with_eve()), detail.balances(
        [period.eve]
    )
    if pooled:
        # Materialize the dimensions because both the monthly bucketing and the balances read them.
        dimensions = Dimensions(*(materialize(df, "dimension") for df in dimensions))
    turnover = aggregate_daily_postings(
        detail.postings(period), pool_by=dimensions if pooled else None
    )
    return account_days(dimensions, opening, turnover, quiet_days)


def compute_next_day_balances(
    detail: DetailLayer, previous_balances: DataFrame, day: date
) -> DataFrame:
    """Compute the balances for ``day`` from its postings and the previous day's balances."""
    legs = explode_posting_legs(detail.postings(Period.day(day))).drop(
        "counter_account_rk"
    )
    entries = legs.unionByName(
        previous_balances.selectExpr(
            "'opening' AS side", "account_rk", "balance_out AS amount"
        )
    )
    aggregations = aliased_columns(
        **{
            side: total("amount", where=f"side = '{side}'")
            for side in ("opening", *SIDES)
        }
    )
    accounts = get_latest_versions(detail.accounts, ACCOUNT_VALIDITY, Period.day(day))
    balance_expr = cast_to_total(
        f"coalesce(opening + {movement('char_type', 'debet', 'credit')}, opening, 0)"
    )
    closing_balances = accounts.join(
        entries.groupBy("account_rk").agg(*aggregations), "account_rk", "left"
    ).selectExpr(
        f"{literal(day)} AS on_date",
        "account_rk",
        f"{balance_expr} AS balance_out",
        "currency_rk",
    )
    return with_exchange_rate(
        closing_balances, get_daily_rates(detail.rates, [day])
    ).selectExpr(
        "on_date",
        "account_rk",
        "balance_out",
        f"{to_home_currency('balance_out', 'rate')} AS balance_out_rub",
    )


def _bucket_legs_by_month(legs: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Set ``on_date`` to the later of the month start and span start for legs that need no conversion.

    Converted turnover is rounded per day, so it must stay at daily grain. Where the rate is always 1,
    nothing is rounded, and the account type is constant within a span, so the days can be pre-aggregated.
    """
    converted_currencies = (
        dimensions.rates.filter("reduced_cource <> 1")
        .selectExpr("currency_rk", "false AS at_par")
        .distinct()
    )
    spans = lookup_with_default(
        dimensions.spans, converted_currencies, ["currency_rk"], "at_par", True
    )
    # The join shuffles every leg, so skip it when most accounts must stay at daily grain anyway.
    if spans.selectExpr("count_if(NOT at_par) > count_if(at_par)").first()[0]:
        return legs
    at_par_spans = spans.filter("at_par").selectExpr(
        "account_rk", *SPAN_COLUMNS, "valid_from AS at_par_since"
    )
    bucket_date_expr = "if(at_par_since IS NULL, on_date, greatest(at_par_since, trunc(on_date, 'month')))"
    return (
        join_as_of(legs, at_par_spans, ["account_rk"], "on_date")
        .withColumn("on_date", expr(bucket_date_expr))
        .drop("at_par_since")
    )


def _build_balance_intervals(
    spans: DataFrame, opening: DataFrame, turnover: DataFrame
) -> DataFrame:
    """Split account validity spans into intervals that each contain at most one day with turnover.

    On that day, ``moved_on``, the balance changes by ``movement`` to ``balance_after``. An interval ends
    before the next such day, and a span's first interval also covers any leading days without turnover.
    """
    spans_with_opening = spans.join(
        opening.selectExpr("account_rk", "balance_out AS opening"), "account_rk", "left"
    )
    movements = turnover.selectExpr(
        "account_rk AS moved_rk", "on_date AS moved_on", "credit_amount", "debet_amount"
    )
    join_condition = expr(
        "moved_rk = account_rk AND moved_on BETWEEN valid_from AND valid_to"
    )
    net_movement = cast_to_total(
        f"coalesce({movement('char_type', 'debet_amount', 'credit_amount')}, 0)"
    )
    # Use a sort-merge join: both sides scale with the account count, and the window below reuses its partitioning.
    span_movements = spans_with_opening.join(
        repartition_for_explode(movements, "moved_rk").hint("merge"),
        join_condition,
        "left",
    ).withColumn("movement", expr(net_movement))

    window_spec = "PARTITION BY account_rk ORDER BY valid_from, moved_on"
    running_balance = cast_to_total(
        f"coalesce(opening, 0) + sum(movement) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    )
    return span_movements.selectExpr(
        "* EXCEPT (valid_from, valid_to)",
        f"if(lag(valid_from) OVER ({window_spec}) = valid_from, moved_on, valid_from) AS valid_from",
        f"least(lead(moved_on) OVER ({window_spec}) - 1, valid_to) AS valid_to",
        f"{running_balance} AS balance_after",
    )
