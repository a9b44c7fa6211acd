"""Tests for connected components and funds tracing. Document and phone numbers are synthetic."""

from decimal import Decimal
from random import Random
from unittest.mock import patch

from tallyhouse.operators import graph
from tallyhouse.plans.clients.identity import resolve_identity_groups
from tallyhouse.plans.postings.network import trace_funds
from tests.support import jan_timestamp, bag, make_df, session_settings

# Limit each task to a few edges to simulate a graph that is too large for one machine.
SMALL_TASK_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def reference_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def test_connected_components_converges_quickly_on_chain_star_and_random_edges(spark):
    rng = Random(0)
    chain_edges = [(node, node + 1) for node in range(1000)]
    star_edges = [(2**63 - 1, node) for node in range(2000, 2600)]
    random_edges = [
        (-rng.randrange(1, 600), -rng.randrange(1, 600)) for _ in range(300)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, (5000, 5000), (0, 1)]
    with session_settings(spark, SMALL_TASK_SETTINGS), patch.object(
        graph, "_leaders", wraps=graph._leaders
    ) as leaders_spy:
        components_df = graph.connected_components(
            make_df(spark, "a bigint, b bigint", edges), links_in_memory=16
        )
        assert bag(components_df) == bag(reference_connected_components(edges))
    assert 1 < leaders_spy.call_count < 20


def test_identity_resolution_links_documents_and_phones_transitively_and_ignores_placeholders(
    spark,
):
    clients = [
        (1, "zz-01", None),
        (2, "ZZ 01", "+0 (11)"),
        (3, None, "011"),
        (4, "011", "000"),
        (5, None, "000"),
        *((client, None, "777") for client in (6, 7, 8, 9)),
    ]
    clients_df = make_df(
        spark, "client_rk bigint, document_no string, phone string", clients
    )
    groups_df = resolve_identity_groups(clients_df, most_holders=3)
    assert bag(groups_df) == bag(
        [
            (1, 1, 3),
            (2, 1, 3),
            (3, 1, 3),
            *((client, client, 1) for client in range(4, 10)),
        ]
    )


def test_trace_funds_follows_time_order_and_finds_earliest_arrival_via_longer_path(
    spark,
):
    transfers = [
        (0, 1, 100, jan_timestamp(2)),
        (1, 2, 10, jan_timestamp(9)),
        (1, 3, 10, jan_timestamp(3)),
        (3, 2, 10, jan_timestamp(4)),
        (2, 4, 10, jan_timestamp(5)),
    ]
    excluded_transfers = [
        (1, 5, 10, jan_timestamp(2)),
        (1, 6, 9, jan_timestamp(3)),
        (1, 7, None, jan_timestamp(3)),
        (4, 8, 10, jan_timestamp(6)),
    ]
    schema = "debet_account_rk bigint, credit_account_rk bigint, credit_amount decimal(18,2), booked_at timestamp"
    reached_df = trace_funds(
        make_df(spark, schema, transfers + excluded_transfers),
        Decimal(100),
        Decimal(10),
        max_hops=4,
    )
    assert bag(reached_df) == bag(
        [
            (1, 1, jan_timestamp(2)),
            (2, 2, jan_timestamp(4)),
            (3, 2, jan_timestamp(3)),
            (4, 4, jan_timestamp(5)),
        ]
    )
