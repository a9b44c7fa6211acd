"""Graph analysis with accounts as nodes and postings as edges."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import aliased_columns
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.operators.quality import with_labels
from tallyhouse.sources.scratch import materialize


def find_mutual_payment_groups(postings: DataFrame) -> DataFrame:
    """Find the connected components of accounts linked by payments in both directions."""
    payer = "debet_account_rk"
    payee = "credit_account_rk"
    pairs = postings.groupBy(
        *aliased_columns(a=f"least({payer}, {payee})", b=f"greatest({payer}, {payee})")
    )
    mutual_pairs = pairs.agg(
        *aliased_columns(is_mutual=f"min({payer}) < max({payer})")
    ).filter("is_mutual")
    edges = materialize(mutual_pairs.select("a", "b"), "links")
    degrees = (
        edges.selectExpr("explode(array(a, b)) AS node")
        .groupBy("node")
        .agg(*aliased_columns(links="count(*)"))
    )
    return degrees.join(connected_components(edges), "node").withColumnRenamed(
        "node", "account_rk"
    )


def trace_funds(
    postings: DataFrame,
    min_source_amount: Decimal,
    min_onward_amount: Decimal,
    max_hops: int,
) -> DataFrame:
    """Find the accounts that funds from postings of at least ``min_source_amount`` could have reached.

    Funds propagate through postings of at least ``min_onward_amount`` booked strictly after their
    arrival. An earlier arrival never rules out a path, so each hop keeps only the earliest arrival
    per account, and the paths themselves are never enumerated.
    """
    large_postings = postings.filter(
        f"credit_amount >= {min(min_source_amount, min_onward_amount)}"
    )
    projected = large_postings.select(
        "debet_account_rk", "credit_account_rk", "credit_amount", "booked_at"
    )
    transfers = materialize(projected, "transfers")
    onward_transfers = transfers.filter(f"credit_amount >= {min_onward_amount}")

    def get_earliest_arrivals(hop_transfers: DataFrame) -> DataFrame:
        return hop_transfers.groupBy(
            *aliased_columns(account_rk="credit_account_rk")
        ).agg(*aliased_columns(reached_at="min(booked_at)"))

    frontiers = [
        get_earliest_arrivals(transfers.filter(f"credit_amount >= {min_source_amount}"))
    ]
    while len(frontiers) < max_hops:
        hop_transfers = join_lookup(
            onward_transfers,
            frontiers[-1],
            {"debet_account_rk": "account_rk"},
            "left_semi",
            "booked_at > reached_at",
        )
        frontiers.append(get_earliest_arrivals(hop_transfers))
    arrivals = union_all(
        with_labels(frontier, hop=hop)
        for hop, frontier in enumerate(frontiers, start=1)
    )
    return arrivals.groupBy("account_rk").agg(
        *aliased_columns(min_hops="min(hop)", first_reached_at="min(reached_at)")
    )
