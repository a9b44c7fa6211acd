"""Operational monitoring and audit sampling for the posting feed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.sql import identifiers, aliased_columns
from tallyhouse.plans.loading.postings import clean_postings
from tallyhouse.plans.loading.specs import POSTINGS


def summarize_late_postings(postings: DataFrame) -> DataFrame:
    """Summarize, per operating day, the postings booked after it. Mart days with late postings need a reload."""
    booked_on = utc_date("booked_at")
    delays = postings.select(
        "*",
        *aliased_columns(
            delay=f"datediff({booked_on}, oper_date)",
            next_month=f"{booked_on} > last_day(oper_date)",
        ),
    )
    # Only late postings emit account keys, so partial aggregation collapses the on-time majority before the shuffle.
    late_legs_expr = "posexplode_outer(if(delay > 0, array(credit_account_rk, debet_account_rk), NULL)) AS (leg, account_rk)"
    metrics = aliased_columns(
        postings="count_if(leg IS NULL OR leg = 0)",
        late_postings="count_if(leg = 0)",
        accounts_affected="count(DISTINCT account_rk)",
        after_month_end="count_if(leg = 0 AND next_month)",
        max_delay_days="greatest(max(delay), 0)",
    )
    return (
        delays.selectExpr("oper_date", "delay", "next_month", late_legs_expr)
        .groupBy("oper_date")
        .agg(*metrics)
    )


def sample_for_audit(
    raw_postings: DataFrame, amount_threshold: Decimal, one_in: int, seed: int
) -> DataFrame:
    """Select every posting of at least ``amount_threshold`` and sample the rest with probability ``1 / one_in``.

    Sampling uses a hash of the row and the seed, so the result does not depend on row order,
    partitioning or retries. ``weight`` is the number of postings that a sampled row represents.
    """
    is_large = f"coalesce(abs(credit_amount) >= {amount_threshold}, false)"
    is_sampled = (
        f"pmod(xxhash64({seed}L, {identifiers(POSTINGS.columns)}), {one_in}) = 0"
    )
    sampled = clean_postings(raw_postings.filter(f"{is_large} OR {is_sampled}"))
    stratum_columns = aliased_columns(
        stratum=f"if({is_large}, 'large', 'other')",
        weight=f"if({is_large}, 1, {one_in})",
    )
    return sampled.select(*POSTINGS.columns, *stratum_columns)
