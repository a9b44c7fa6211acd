"""Client segment history. Ties on client and start date are resolved by taking the highest segment code."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import all_not_null, literal, aliased_columns

CLIENT_VERSION_KEY = ("client_rk", "effective_from_date")
OPEN_END_DATE = date(2999, 12, 31)

_CLIENT_DATE_WINDOW = "OVER (PARTITION BY client_rk ORDER BY effective_from_date)"


def get_segments_as_of(clients: DataFrame, day: date) -> DataFrame:
    """Return each client's ``segment_cd`` from the version valid on ``day``."""
    valid_versions = clients.filter(
        f"{literal(day)} BETWEEN effective_from_date AND coalesce(effective_to_date, {literal(day)})"
    )
    return valid_versions.groupBy("client_rk").agg(
        *aliased_columns(
            segment_cd="max(struct(effective_from_date, segment_cd)).segment_cd"
        )
    )


def build_segment_history(clients: DataFrame) -> DataFrame:
    """Merge each client's consecutive versions with the same segment into one validity interval.

    Each interval ends the day before the next starts. Source end dates are ignored, since versions
    often arrive open-ended.
    """
    grouped_versions = clients.filter(all_not_null(CLIENT_VERSION_KEY)).groupBy(
        *CLIENT_VERSION_KEY
    )
    numbered_versions = grouped_versions.agg(
        *aliased_columns(segment_cd="max(segment_cd)")
    ).selectExpr(
        "*",
        f"row_number() {_CLIENT_DATE_WINDOW} AS number",
        f"lag(segment_cd) {_CLIENT_DATE_WINDOW} AS previous",
        "count(*) OVER (PARTITION BY client_rk) AS last_number",
    )
    return numbered_versions.filter(
        "number = 1 OR NOT segment_cd <=> previous"
    ).selectExpr(
        *CLIENT_VERSION_KEY,
        f"coalesce(lead(effective_from_date) {_CLIENT_DATE_WINDOW} - 1, {literal(OPEN_END_DATE)}) AS effective_to_date",
        "segment_cd",
        f"coalesce(lead(number) {_CLIENT_DATE_WINDOW}, last_number + 1) - number AS versions",
    )
