"""Connected components of a graph given as an edge list.

The algorithm is randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each iteration assigns every node a pseudo-random rank and merges it into its leader, the
lowest-ranked node known to be reachable from it. The graph shrinks by a constant factor per iteration,
so even a single long path needs only a logarithmic number of iterations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions.sql import aliased_columns, explode_records, record
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import materialize

MAX_EDGES_IN_MEMORY = 2_000_000

Batches = Iterator[pa.RecordBatch]


def connected_components(
    links: DataFrame, links_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return one row per ``node`` in the edges ``(a, b)``, with its component's smallest id and size.

    The output columns are ``node``, ``group_rk`` and ``group_size``. Ids must be non-null bigints.
    ``links_in_memory`` is a soft limit on the number of edges a task buffers at a time.
    """
    leader_mappings: list[DataFrame] = []
    while not leader_mappings or not links.isEmpty():
        leader_mappings.append(
            materialize(
                _leaders(links, len(leader_mappings), links_in_memory), "leaders"
            )
        )
        links = materialize(_contract_edges(links, leader_mappings[-1]), "links")

    # Composing the leader mappings in reverse order keeps all but the final join small.
    members_df = reduce(
        lambda later_df, earlier_df: _compose_leader_mappings(earlier_df, later_df),
        reversed(leader_mappings),
    )
    if len(leader_mappings) > 1:
        members_df = materialize(members_df, "members")
    components_df = members_df.groupBy("leader").agg(
        *aliased_columns(group_rk="min(node)", group_size="count(*)")
    )
    return join_lookup(members_df, components_df, ["leader"], "inner").drop("leader")


def _leaders(links: DataFrame, seed: int, links_in_memory: int) -> DataFrame:
    bidirectional_df = links.select(
        explode_records([record(a="a", b="b"), record(a="b", b="a")])
    )
    # Rebalancing co-locates a node's edges in one partition, but splits a high-degree node across several.
    ranked_df = bidirectional_df.hint("rebalance", "a").select(
        "a",
        "b",
        *aliased_columns(rank_a=f"xxhash64(a, {seed})", rank_b=f"xxhash64(b, {seed})"),
    )
    local_leaders_df = ranked_df.mapInArrow(
        _make_local_leader_finder(links_in_memory),
        "node bigint, leader bigint, rank bigint",
    )
    return local_leaders_df.groupBy("node").agg(
        *aliased_columns(leader="min_by(leader, rank)")
    )


def _contract_edges(links: DataFrame, leaders_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        links = links.join(
            leaders_df.selectExpr(
                f"node AS {endpoint}", f"leader AS leader_{endpoint}"
            ),
            endpoint,
        )
    cross_edges_df = links.filter("leader_a <> leader_b")
    return cross_edges_df.select(
        *aliased_columns(
            a="least(leader_a, leader_b)", b="greatest(leader_a, leader_b)"
        )
    ).distinct()


def _compose_leader_mappings(earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
    final_leaders_df = later_df.selectExpr("node AS leader", "leader AS final_leader")
    return earlier_df.join(final_leaders_df, "leader", "left").selectExpr(
        "node", "coalesce(final_leader, leader) AS leader"
    )


def _make_local_leader_finder(links_in_memory: int) -> Callable[[Batches], Batches]:
    """Build a partition function that maps each node to the lowest-ranked node reachable via the buffered edges.

    It is a closure so that Spark serialises it by value and executors do not need this package installed.
    """

    def find_local_leaders(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, rank_a, rank_b = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        ranks = np.concatenate([rank_a, rank_b])[first_indices]
        rank_order = np.argsort(ranks)
        nodes = nodes[rank_order]
        ranks = ranks[rank_order]
        endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)

        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch(
            {"node": nodes, "leader": nodes[parent], "rank": ranks[parent]}
        )

    def process_partition(batches: Batches) -> Batches:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += batch.num_rows
            if num_edges >= links_in_memory:
                yield find_local_leaders(buffer)
                buffer, num_edges = [], 0
        if num_edges:
            yield find_local_leaders(buffer)

    return process_partition
