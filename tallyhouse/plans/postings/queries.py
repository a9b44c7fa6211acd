"""Posting reports computed from a directory of extracts.

Deduplication is skipped where duplicates cannot change the result, which avoids shuffling every posting.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.sketches import (
    estimate_decimal_quantiles,
    estimate_frequent_items,
    estimate_rolling_distinct,
)
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.period import Period
from tallyhouse.plans.ledger.queries import JANUARY
from tallyhouse.plans.loading.postings import (
    clean_postings,
    filter_by_period,
    explode_posting_legs,
    filter_valid_postings,
    with_parsed_date,
)
from tallyhouse.plans.loading.specs import POSTINGS
from tallyhouse.plans.postings.monitoring import (
    sample_for_audit,
    summarize_late_postings,
)
from tallyhouse.plans.postings.network import find_mutual_payment_groups, trace_funds
from tallyhouse.plans.postings.statement import build_statement_lines
from tallyhouse.sources.extracts import read_extract

VERY_LARGE_AMOUNT = Decimal(1_000_000)
TRACEABLE_AMOUNT = Decimal(10_000)


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statement lines for every account, with the running net movement."""
    raw_postings = _read_raw_postings(spark, data_dir)
    return build_statement_lines(
        clean_postings(raw_postings),
        find_hot_keys(explode_posting_legs(raw_postings), "account_rk"),
    )


def late_posting_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late postings and affected accounts per operating day."""
    return summarize_late_postings(clean_postings(_read_raw_postings(spark, data_dir)))


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected by payments in both directions."""
    return find_mutual_payment_groups(
        filter_valid_postings(_read_raw_postings(spark, data_dir))
    )


def funds_trace(
    spark: SparkSession, data_dir: str, period: Period = JANUARY, max_hops: int = 5
) -> DataFrame:
    """Find every account that funds from the period's very large postings could have reached."""
    postings = filter_valid_postings(
        filter_by_period(_read_raw_postings(spark, data_dir), period)
    )
    return trace_funds(postings, VERY_LARGE_AMOUNT, TRACEABLE_AMOUNT, max_hops)


def posting_audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of every very large posting and about ``1 / one_in`` of the rest."""
    return sample_for_audit(
        _read_raw_postings(spark, data_dir), VERY_LARGE_AMOUNT, one_in, seed
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts with postings per day and per trailing seven-day window."""
    legs = explode_posting_legs(
        filter_valid_postings(_read_raw_postings(spark, data_dir)), "oper_date"
    )
    return estimate_rolling_distinct(legs, "oper_date", "account_rk", days=7).toDF(
        "on_date", "active_day", "active_week"
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and upper quantiles of raw credit amounts; a sudden shift indicates a bad feed."""
    postings = with_parsed_date(_read_raw_postings(spark, data_dir))
    return estimate_decimal_quantiles(
        postings, "oper_date", "credit_amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def approx_hot_accounts(
    spark: SparkSession, data_dir: str, min_share: float = 0.0075
) -> DataFrame:
    """Estimate the most frequent accounts (heavy hitters) on each side of the raw feed.

    With the default ``min_share``, every account with at least 1% of a side's rows is listed and none under 0.5%.
    """
    return estimate_frequent_items(
        explode_posting_legs(_read_raw_postings(spark, data_dir)),
        "side",
        "account_rk",
        min_share,
    )


def _read_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, POSTINGS.table)
