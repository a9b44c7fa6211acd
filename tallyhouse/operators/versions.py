"""Slowly changing dimensions: resolve which version of an account, rate or product is effective on a date.

Inputs have one row per entity and start date, so an entity has at most one version per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import (
    PRECEDING_ROWS_FRAME,
    is_in,
    literal,
    literals,
    aliased_columns,
)
from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.operators.joins import JoinKeys, join_lookup
from tallyhouse.period import ALL_TIME, Period
from tallyhouse.spec import Validity

SPAN_COLUMNS = ("valid_from", "valid_to")


def build_timeline(
    versions: DataFrame,
    validity: Validity,
    columns: Sequence[str],
    period: Period = ALL_TIME,
) -> DataFrame:
    """Split each entity's versions into non-overlapping spans from ``valid_from`` to ``valid_to``.

    Each span has the entity, start date and ``columns`` of the latest-starting version valid during it.
    A long version resumes when a later, shorter one ends. Since spans never overlap, facts can be
    joined to the timeline without fan-out or re-aggregation.
    """
    entity, start = validity.entity, validity.start
    clipped = _clip_to_period(versions, validity, period)
    if period.first == period.last:
        return _get_latest_per_entity(
            clipped.select(entity, start, *columns, *SPAN_COLUMNS), validity
        )
    entity_window = f"OVER (PARTITION BY {entity})"
    change_dates = f"array_union(collect_set(valid_from) {entity_window}, collect_set(valid_to + 1) {entity_window})"
    span_boundaries = (
        "sort_array(filter(changes, day -> day BETWEEN valid_from AND valid_to + 1))"
    )
    spans = (
        _close_superseded_versions(clipped, validity)
        .selectExpr("*", f"{change_dates} AS changes")
        .selectExpr("*", f"{span_boundaries} AS cuts")
        .selectExpr("*", "posexplode(slice(cuts, 1, size(cuts) - 1)) AS (piece, cut)")
        .selectExpr(
            entity,
            start,
            *columns,
            "cut AS valid_from",
            "cuts[piece + 1] - 1 AS valid_to",
        )
    )
    return _get_latest_per_entity(spans, validity, "valid_from")


def get_latest_versions(
    versions: DataFrame, validity: Validity, period: Period
) -> DataFrame:
    """Return each entity's latest-starting version among those that overlap the period."""
    return _get_latest_per_entity(
        _clip_to_period(versions, validity, period).drop(*SPAN_COLUMNS), validity
    )


def explode_versions_by_month(
    versions: DataFrame, validity: Validity, period: Period
) -> DataFrame:
    """Explode each version into one row per month (``month_start``) in which it is valid within the period."""
    months = "sequence(trunc(valid_from, 'month'), valid_to, INTERVAL 1 MONTH)"
    return (
        _clip_to_period(versions, validity, period)
        .selectExpr("*", f"explode({months}) AS month_start")
        .drop(*SPAN_COLUMNS)
    )


def join_as_of(
    facts: DataFrame, spans: DataFrame, on: JoinKeys, date_expr: str, how: str = "left"
) -> DataFrame:
    """Join each fact to the :func:`build_timeline` span that contains ``date_expr``."""
    return join_lookup(
        facts, spans, on, how, where=f"{date_expr} BETWEEN valid_from AND valid_to"
    ).drop(*SPAN_COLUMNS)


def explode_spans_by_day(
    spans: DataFrame, date_exprs: Sequence[str] | None = None
) -> DataFrame:
    """Explode each span into one row per day (``on_date``), optionally limited to the dates in ``date_exprs``."""
    days = "sequence(valid_from, valid_to)"
    if date_exprs is not None:
        dates_in_span = (
            f"if({date_expr} BETWEEN valid_from AND valid_to, {date_expr}, NULL)"
            for date_expr in date_exprs
        )
        days = f"array_except(array({', '.join(dates_in_span)}), array(CAST(NULL AS date)))"
    return spans.selectExpr("*", f"explode({days}) AS on_date")


def resolve_daily_versions(
    versions: DataFrame, validity: Validity, days: Sequence[date]
) -> DataFrame:
    """Return the effective version of each entity for each ``on_date`` in ``days``.

    For dimensions with few entities and many versions, such as exchange rates, this turns the lookup
    into an equi-join.
    """
    period = Period(min(days), max(days)) if days else ALL_TIME
    # Limit the explode: open-ended versions use only the requested dates, and short ones their own date range.
    requested_dates = f"CAST(array({literals(days)}) AS array<date>)"
    candidate_dates = f"if(datediff(valid_to, valid_from) < {len(days)}, sequence(valid_from, valid_to), {requested_dates})"
    exploded = _clip_to_period(versions, validity, period).selectExpr(
        "*", f"explode({candidate_dates}) AS on_date"
    )
    daily_versions = exploded.filter(
        f"on_date BETWEEN valid_from AND valid_to AND {is_in('on_date', days)}"
    )
    return _get_latest_per_entity(
        daily_versions.drop(*SPAN_COLUMNS), validity, "on_date"
    )


def find_timeline_errors(versions: DataFrame, validity: Validity) -> DataFrame:
    """Find versions that end before they start, overlap the next version or leave a gap before it.

    ``days`` is the length of the overlap or gap. Reversed versions are ignored when computing ``next_start``.
    """
    entity, start = validity.entity, validity.start
    end = f"coalesce({validity.end}, {literal(date.max)})"
    valid_start = f"if({start} <= {end}, {start}, NULL)"
    next_start = f"if({start} <= {end}, min({valid_start}) OVER ({_later_versions_window(validity)}), NULL)"
    error_type = f"""CASE WHEN {end} < {start} THEN 'reversed'
                     WHEN next_start <= {end} THEN 'overlap'
                     WHEN next_start > {end} + 1 THEN 'gap' END"""
    with_next_start = versions.select(
        entity, start, validity.end, *aliased_columns(next_start=next_start)
    )
    classified = with_next_start.select(
        "*",
        *aliased_columns(
            fault=error_type, days=f"abs(datediff(next_start, {end}) - 1)"
        ),
    )
    return classified.filter("fault IS NOT NULL")


def _clip_to_period(
    versions: DataFrame, validity: Validity, period: Period
) -> DataFrame:
    """Return versions that overlap the period, with the overlap's bounds as ``valid_from`` and ``valid_to``."""
    has_started = f"{validity.start} <= {literal(period.last)}"
    has_not_ended = (
        f"({validity.end} IS NULL OR {validity.end} >= {literal(period.first)})"
    )
    clipped = versions.filter(
        f"{validity.entity} IS NOT NULL AND {has_started} AND {has_not_ended}"
    ).selectExpr(
        "*",
        f"greatest({validity.start}, {literal(period.first)}) AS valid_from",
        f"least({validity.end}, {literal(period.last)}) AS valid_to",
    )
    return clipped.filter("valid_from <= valid_to")


def _close_superseded_versions(clipped: DataFrame, validity: Validity) -> DataFrame:
    """End-date each version where it is permanently superseded by a later one that ends no earlier.

    This avoids splitting a long history of open-ended versions at every subsequent start date.
    """
    successor = f"max(struct(valid_to, -unix_date(valid_from) AS head_start, valid_from)) OVER ({_later_versions_window(validity)})"
    effective_end = "if(rival.valid_to >= valid_to, least(valid_to, rival.valid_from - 1), valid_to)"
    with_successor = clipped.selectExpr("*", f"{successor} AS rival")
    closed = with_successor.selectExpr(
        "* EXCEPT (valid_to, rival)", f"{effective_end} AS valid_to"
    )
    return closed.filter("valid_from <= valid_to")


def _later_versions_window(validity: Validity) -> str:
    """Return a window spec over the entity's versions that start after the current one."""
    newest_first = f"PARTITION BY {validity.entity} ORDER BY {validity.start} DESC"
    return f"{newest_first} {PRECEDING_ROWS_FRAME}"


def _get_latest_per_entity(
    versions: DataFrame, validity: Validity, *extra_keys: str
) -> DataFrame:
    return top_n_per_key(
        versions, [validity.entity, *extra_keys], [f"{validity.start} DESC"], 1
    ).drop("place")
