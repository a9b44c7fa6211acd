"""Detect and repair breaks, where an opening balance differs from the previous calendar day's closing balance.

Null accounts, dates or balances never count as breaks, nor do mismatches across missing days.
Window functions run on one row per account and day, so their partition size is bounded by the number
of days, regardless of how many rows an account has.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.accounting import cast_to_total, total
from tallyhouse.functions.sql import all_not_null, aliased_columns
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.skew import join_many_to_many, repeat_rows

ACCOUNT_DAY_KEY = ("account_rk", "effective_date")
OPENING_COLUMN = "account_in_sum"
CLOSING_COLUMN = "account_out_sum"
SUM_COLUMNS = (OPENING_COLUMN, CLOSING_COLUMN)
PAIR_COLUMNS = ("account_rk", "prev_date", CLOSING_COLUMN, "cur_date", OPENING_COLUMN)

_ACCOUNT_DATE_WINDOW = "OVER (PARTITION BY account_rk ORDER BY effective_date)"


class Trust(Enum):
    """The side of a break that is treated as the source of truth."""

    CLOSING_SUM = CLOSING_COLUMN
    OPENING_SUM = OPENING_COLUMN


def join_consecutive_days(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Join closing balances in ``previous`` to the next day's opening balances in ``current``.

    Skewed account-days are deduplicated first; ``pairs`` is the number of row pairs each match represents.
    """
    closings = previous.filter(all_not_null(ACCOUNT_DAY_KEY)).selectExpr(
        "account_rk", "effective_date + 1 AS cur_date", CLOSING_COLUMN
    )
    openings = current.filter(all_not_null(ACCOUNT_DAY_KEY)).selectExpr(
        "account_rk", "effective_date AS cur_date", OPENING_COLUMN
    )
    matched = join_many_to_many(closings, openings, ["account_rk", "cur_date"])
    return matched.selectExpr("*", "cur_date - 1 AS prev_date").select(
        *PAIR_COLUMNS, "pairs"
    )


def find_mismatched_pairs(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the pairs from :func:`join_consecutive_days` whose closing and opening balances differ."""
    return join_consecutive_days(previous, current).filter(
        f"{CLOSING_COLUMN} <> {OPENING_COLUMN}"
    )


def get_adjacent_day_pairs(balances: DataFrame) -> DataFrame:
    """Return one row for each pair of an account's rows that are exactly one day apart."""
    return repeat_rows(join_consecutive_days(balances, balances), "pairs").select(
        *PAIR_COLUMNS
    )


def list_breaks(balances: DataFrame, trusted_side: Trust) -> DataFrame:
    """Return one row per mismatched row pair, with the trusted balance as ``correct_sum``."""
    breaks = repeat_rows(find_mismatched_pairs(balances, balances), "pairs")
    return breaks.selectExpr(*PAIR_COLUMNS, f"{trusted_side.value} AS correct_sum")


def find_days_with_breaks(balances: DataFrame) -> DataFrame:
    """Return one row per account and day that opens with a break, with each side's min and max balance.

    Unlike :func:`list_breaks`, the output does not grow with the number of conflicting rows per day.
    """
    daily = aggregate_daily_max_sums(
        balances,
        lowest_in=f"min({OPENING_COLUMN})",
        lowest_out=f"min({CLOSING_COLUMN})",
    )
    balance_bounds = {
        "lowest_closing": _previous_day_expr("lowest_out"),
        "highest_closing": _previous_day_expr(CLOSING_COLUMN),
        "lowest_opening": "lowest_in",
        "highest_opening": OPENING_COLUMN,
    }
    with_bounds = daily.select(
        "account_rk",
        *aliased_columns(
            prev_date="effective_date - 1", cur_date="effective_date", **balance_bounds
        ),
    )
    return with_bounds.filter(
        "lowest_closing < highest_opening OR lowest_opening < highest_closing"
    )


def repair_breaks(balances: DataFrame, *passes: Trust) -> DataFrame:
    """Return all rows, overwriting the untrusted side of each break with the trusted side, one pass at a time.

    If the adjacent day has several balances, the maximum is used. Null balances stay null, and a
    pass never modifies its source column, so corrections do not cascade. The passes run on daily
    aggregates, and only the changed days are joined back to the input rows.
    """
    original_bounds = {
        f"delivered_{name}": f"array(min({name}), max({name}))" for name in SUM_COLUMNS
    }
    daily = aggregate_daily_max_sums(balances, **original_bounds)
    targets = set()
    for trusted_side in passes:
        target, source = (
            (OPENING_COLUMN, _previous_day_expr(CLOSING_COLUMN))
            if trusted_side is Trust.CLOSING_SUM
            else (CLOSING_COLUMN, _next_day_expr(OPENING_COLUMN))
        )
        daily = daily.withColumn(f"new_{target}", expr(source)).withColumn(
            target, _apply_correction(target)
        )
        targets.add(target)

    has_changed = " OR ".join(
        f"new_{name} <> delivered_{name}[{index}]"
        for name in sorted(targets)
        for index in (0, 1)
    )
    corrections = daily.filter(has_changed or "false").select(
        *ACCOUNT_DAY_KEY, *(f"new_{name}" for name in sorted(targets))
    )
    repaired = join_lookup(balances, corrections, ACCOUNT_DAY_KEY).withColumns(
        {name: _apply_correction(name) for name in targets}
    )
    return repaired.select(*balances.columns)


def repair_preserving_movements(balances: DataFrame) -> DataFrame:
    """Repair breaks by carrying corrections forward while preserving each day's net movement.

    Returns one row per account and day with complete data. Each run of consecutive days starts from
    its first opening balance. ``drift`` is the adjustment applied to a day's closing balance.
    """
    grouped = balances.filter(
        all_not_null([*ACCOUNT_DAY_KEY, OPENING_COLUMN, CLOSING_COLUMN])
    ).groupBy(*ACCOUNT_DAY_KEY)
    daily = grouped.agg(
        *aliased_columns(kept=f"max(struct({CLOSING_COLUMN}, {OPENING_COLUMN}))")
    ).select(*ACCOUNT_DAY_KEY, "kept.*")
    runs = daily.selectExpr(
        "*", f"effective_date - row_number() {_ACCOUNT_DATE_WINDOW} AS run"
    )
    run_window = "OVER (PARTITION BY account_rk, run ORDER BY effective_date ROWS UNBOUNDED PRECEDING)"
    drift = cast_to_total(
        f"first({OPENING_COLUMN}) {run_window} + sum({CLOSING_COLUMN} - {OPENING_COLUMN}) {run_window} - {CLOSING_COLUMN}"
    )
    adjusted_balances = {
        column: cast_to_total(f"{column} + drift") for column in SUM_COLUMNS
    }
    return runs.select("*", *aliased_columns(drift=drift)).select(
        *ACCOUNT_DAY_KEY, *aliased_columns(**adjusted_balances), "drift"
    )


def forward_fill_missing_days(balances: DataFrame) -> DataFrame:
    """Return every day in each account's date range, filling missing days with the last known closing balance."""
    daily = aggregate_daily_max_sums(balances).selectExpr(
        "*",
        f"last({CLOSING_COLUMN}) IGNORE NULLS {_ACCOUNT_DATE_WINDOW} AS carried",
        f"coalesce(lead(effective_date) {_ACCOUNT_DATE_WINDOW} - 1, effective_date) AS until",
    )
    date_spine = daily.selectExpr(
        "*", "explode(sequence(effective_date, until)) AS day"
    )
    is_filled = "day > effective_date"
    balance_exprs = {
        column: f"if({is_filled}, carried, {column})" for column in SUM_COLUMNS
    }
    return date_spine.select(
        "account_rk",
        *aliased_columns(effective_date="day", **balance_exprs, filled=is_filled),
    )


def summarize_breaks(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Summarize the days compared, break counts and break amounts per month and department."""
    gaps = aggregate_daily_max_sums(balances).select(
        "account_rk",
        *aliased_columns(
            month_start="trunc(effective_date, 'month')",
            gap=f"abs({OPENING_COLUMN} - {_previous_day_expr(CLOSING_COLUMN)})",
        ),
    )
    monthly_aggs = aliased_columns(
        days="count(*)",
        breaks="count_if(gap > 0)",
        total_gap="sum(gap)",
        largest_gap="max(gap)",
    )
    monthly = (
        gaps.filter("gap IS NOT NULL")
        .groupBy("account_rk", "month_start")
        .agg(*monthly_aggs)
    )
    departments = accounts.groupBy("account_rk").agg(
        *aliased_columns(department_rk="min(department_rk)")
    )
    summary_aggs = aliased_columns(
        days_compared="sum(days)",
        breaks="sum(breaks)",
        accounts_broken="count_if(breaks > 0)",
        total_gap=total("total_gap"),
        largest_gap=cast_to_total("max(largest_gap)"),
    )
    return (
        monthly.join(departments, "account_rk", "left")
        .groupBy("month_start", "department_rk")
        .agg(*summary_aggs)
    )


def aggregate_daily_max_sums(balances: DataFrame, **extra_aggs: str) -> DataFrame:
    """Compute the maximum opening and closing balance, plus any ``extra_aggs``, per account and day."""
    max_aggs = {column: f"max({column})" for column in SUM_COLUMNS}
    return (
        balances.filter(all_not_null(ACCOUNT_DAY_KEY))
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(*aliased_columns(**extra_aggs, **max_aggs))
    )


def _apply_correction(column: str) -> Column:
    return expr(f"if({column} IS NOT NULL, coalesce(new_{column}, {column}), NULL)")


def _previous_day_expr(column: str) -> str:
    return f"if(lag(effective_date) {_ACCOUNT_DATE_WINDOW} = effective_date - 1, lag({column}) {_ACCOUNT_DATE_WINDOW}, NULL)"


def _next_day_expr(column: str) -> str:
    return f"if(lead(effective_date) {_ACCOUNT_DATE_WINDOW} = effective_date + 1, lead({column}) {_ACCOUNT_DATE_WINDOW}, NULL)"
