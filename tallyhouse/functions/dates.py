"""Feed date parsing and UTC timestamp truncation."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date

from tallyhouse.functions.sql import literal

# Date formats accepted in feeds. Each consists of yyyy, MM and dd in any order, with separators.
DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "dd-MM-yyyy")

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_ISO_ORDER = ("yyyy", "MM", "dd")


def parse_date(text: str, formats: Sequence[str] = DATE_FORMATS) -> str:
    """Parse ``text`` strictly, returning null unless it is a valid date in one of ``formats``.

    Spark's built-in parsers accept padding, short fields and trailing times. These indicate that a
    feed's format has changed, so they are treated as invalid here.
    """
    patterns_by_expr = defaultdict(list)
    for fmt in formats:
        patterns_by_expr[_reorder_to_iso(text, fmt)].append(_format_to_regex(fmt))
    branches = (
        rf"WHEN {text} RLIKE r'^(?:{'|'.join(patterns)})\z' THEN {iso_expr}"
        for iso_expr, patterns in patterns_by_expr.items()
    )
    return f"try_cast(CASE {' '.join(branches)} END AS DATE)"


def detect_date_format(text: str, formats: Sequence[str] = DATE_FORMATS) -> str:
    """Return the date format of ``text``, ``missing`` if it is null or empty, or ``bad`` if it cannot be parsed."""
    branches = " ".join(
        f"WHEN {parse_date(text, [fmt])} IS NOT NULL THEN {literal(fmt)}"
        for fmt in formats
    )
    return (
        f"CASE WHEN coalesce({text}, '') = '' THEN 'missing' {branches} ELSE 'bad' END"
    )


def format_date_variants(
    days: Iterable[date], formats: Sequence[str] = DATE_FORMATS
) -> list[str]:
    """Render each date in every format. Unlike parsing, filtering on these strings allows predicate pushdown."""
    return [
        fmt.replace("yyyy", f"{day.year:04}")
        .replace("MM", f"{day.month:02}")
        .replace("dd", f"{day.day:02}")
        for day in days
        for fmt in formats
    ]


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY}) AS INT))"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / {SECONDS_PER_HOUR}) * {SECONDS_PER_HOUR})"


def _format_to_regex(fmt: str) -> str:
    return re.sub("MM|dd", "[0-9]{2}", re.escape(fmt)).replace(
        "yyyy", "(?!0000)[0-9]{4}"
    )


def _reorder_to_iso(text: str, fmt: str) -> str:
    if fmt == "-".join(_ISO_ORDER):
        return text
    parts = (
        f"substr({text}, {fmt.index(part) + 1}, {len(part)})" for part in _ISO_ORDER
    )
    return f"concat_ws('-', {', '.join(parts)})"
