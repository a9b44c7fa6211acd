"""Payment holiday reports. A holiday's inclusive end is its actual finish date, falling back to the planned one."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.accounting import cast_to_total, total
from tallyhouse.functions.sql import (
    PRECEDING_ROWS_FRAME,
    literal,
    aliased_columns,
    explode_records,
    record,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.versions import (
    explode_spans_by_day,
    get_latest_versions,
    build_timeline,
)
from tallyhouse.period import Period
from tallyhouse.plans.clients.history import get_segments_as_of
from tallyhouse.plans.loans.specs import DEAL_VALIDITY, DEALS

HOLIDAY_START_COLUMN = "loan_holiday_start_date"
HOLIDAY_END_EXPR = "coalesce(loan_holiday_fact_finish_date, loan_holiday_finish_date)"
RULES = ("reversed", "overrun", "overlap", "no_deal_version")

_DEAL_START_WINDOW = "PARTITION BY deal_rk ORDER BY starts"
_PREVIOUS_MAX_END_EXPR = f"max(ends) OVER ({_DEAL_START_WINDOW} {PRECEDING_ROWS_FRAME})"


def merge_holiday_intervals(holidays: DataFrame, period: Period) -> DataFrame:
    """Return each deal's holidays as disjoint ``starts`` to ``ends`` intervals, clipped to ``period``."""
    clipped = holidays.filter(f"{HOLIDAY_START_COLUMN} <= {HOLIDAY_END_EXPR}").select(
        "deal_rk",
        *aliased_columns(
            starts=f"greatest({HOLIDAY_START_COLUMN}, {literal(period.first)})",
            ends=f"least({HOLIDAY_END_EXPR}, {literal(period.last)})",
        ),
    )
    longest_per_start = (
        clipped.filter("starts <= ends")
        .groupBy("deal_rk", "starts")
        .agg(*aliased_columns(ends="max(ends)"))
    )
    disjoint = longest_per_start.selectExpr(
        "deal_rk", f"greatest(starts, {_PREVIOUS_MAX_END_EXPR} + 1) AS starts", "ends"
    )
    return disjoint.filter("starts <= ends")


def aggregate_daily_loans_on_holiday(
    deals: DataFrame, holidays: DataFrame, period: Period
) -> DataFrame:
    """Return the count and total amount of loans on holiday per day and deal type.

    Each interval emits a positive delta on its first day and a negative delta the day after its last.
    Only the running totals are exploded into days, which avoids a row per loan per day.
    """
    spans = build_timeline(deals, DEAL_VALIDITY, ["deal_type_cd", "deal_sum"], period)
    overlap_condition = "starts <= valid_to AND valid_from <= ends"
    holiday_spans = (
        merge_holiday_intervals(holidays, period)
        .join(spans, "deal_rk")
        .filter(overlap_condition)
    )
    deltas = explode_records(
        [
            record(day="greatest(starts, valid_from)", deals="1", amount="deal_sum"),
            record(day="least(ends, valid_to) + 1", deals="-1", amount="-deal_sum"),
        ]
    )
    grouped_deltas = holiday_spans.select("deal_type_cd", deltas).groupBy(
        "deal_type_cd", "day"
    )
    day_window = "OVER (PARTITION BY deal_type_cd ORDER BY day)"
    running_totals = grouped_deltas.agg(
        *aliased_columns(deals="sum(deals)", amount=total("amount"))
    ).select(
        "deal_type_cd",
        *aliased_columns(
            deals=f"sum(deals) {day_window}",
            deal_sum=cast_to_total(f"sum(amount) {day_window}"),
            valid_from="day",
            valid_to=f"lead(day) {day_window} - 1",
        ),
    )
    return explode_spans_by_day(running_totals.filter("deals > 0")).select(
        "on_date", "deal_type_cd", "deals", "deal_sum"
    )


def count_rule_violations(holidays: DataFrame, deals: DataFrame) -> DataFrame:
    """Count the distinct holidays that violate each rule, per deal.

    A holiday is ``reversed`` if it ends before it starts, an ``overrun`` if it ends after the last
    allowed day, and an ``overlap`` if it shares a day with another. ``no_deal_version`` means it matches
    no deal version, so the mart would omit it. Overlaps are detected with a sweep over start dates
    rather than a pairwise comparison.
    """
    version_keys = (
        deals.select(*DEALS.key).distinct().selectExpr("*", "true AS has_version")
    )
    joined = join_lookup(
        holidays.filter("deal_rk IS NOT NULL").distinct(), version_keys, DEALS.key
    )
    is_valid_interval = f"{HOLIDAY_START_COLUMN} <= {HOLIDAY_END_EXPR}"
    counts_by_start = joined.groupBy(
        "deal_rk",
        *aliased_columns(
            starts=f"if({is_valid_interval}, {HOLIDAY_START_COLUMN}, NULL)"
        ),
    ).agg(
        *aliased_columns(
            ends=f"max(if({is_valid_interval}, {HOLIDAY_END_EXPR}, NULL))",
            sound=f"count_if({is_valid_interval})",
            reversed=f"count_if(NOT {is_valid_interval})",
            overrun=f"count_if({HOLIDAY_END_EXPR} > loan_holiday_last_possible_date)",
            no_deal_version="count_if(has_version IS NULL)",
        )
    )
    has_overlap = f"sound > 1 OR {_PREVIOUS_MAX_END_EXPR} >= starts OR lead(starts) OVER ({_DEAL_START_WINDOW}) <= ends"
    with_overlaps = counts_by_start.selectExpr(
        "*", f"if({has_overlap}, sound, 0) AS overlap"
    )
    counts = with_overlaps.select(
        "deal_rk",
        explode_records(record(rule=literal(rule), broken=rule) for rule in RULES),
    )
    return (
        counts.filter("broken > 0")
        .groupBy("deal_rk", "rule")
        .agg(*aliased_columns(holidays="sum(broken)"))
    )


def compute_client_exposure(
    deals: DataFrame, holidays: DataFrame, clients: DataFrame, day: date
) -> DataFrame:
    """Return each client's segment, loan count, total loan amount and amount on holiday as of ``day``."""
    active_holidays = holidays.filter(
        f"{literal(day)} BETWEEN {HOLIDAY_START_COLUMN} AND {HOLIDAY_END_EXPR}"
    ).selectExpr("deal_rk", "true AS paused")
    current_deals = get_latest_versions(deals, DEAL_VALIDITY, Period.day(day)).filter(
        "client_rk IS NOT NULL"
    )
    aggregations = aliased_columns(
        deals="count(*)",
        deal_sum=total("deal_sum"),
        holiday_sum=total("deal_sum", where="paused"),
    )
    exposure = (
        current_deals.join(active_holidays.distinct(), "deal_rk", "left")
        .groupBy("client_rk")
        .agg(*aggregations)
    )
    with_segments = exposure.join(get_segments_as_of(clients, day), "client_rk", "left")
    return with_segments.select(
        "client_rk", "segment_cd", "deals", "deal_sum", "holiday_sum"
    )
