"""Cluster near-duplicates in oversized LSH buckets with one comparison per text instead of one per pair.

Each text in an oversized bucket is compared with a *hub*, the most central text that it shares a bucket with.
Texts that meet the similarity threshold form the hub's *cluster*. Jaccard distance satisfies the triangle
inequality, so two texts within half the distance threshold of the same hub are guaranteed to match; within
the full threshold they are at least in the same connected component. Any hub gives correct results, but a
central one leaves the fewest pairs to compare.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import aliased_columns
from tallyhouse.llm.minhash import MinHashConfig
from tallyhouse.llm.tasks import Batches, split_batches
from tallyhouse.operators.joins import join_lookup, filter_by_keys
from tallyhouse.sources.scratch import materialize

CLUSTER_SCHEMA = "node bigint, hub bigint, copies bigint"


def choose_hubs(members_df: DataFrame) -> DataFrame:
    """Assign a ``hub`` to each ``node``, given one row per node and ``bucket`` with the bucket's ``size``.

    A node's centrality is the total size of its buckets. Each node has at most one row per band.
    """
    centrality_df = members_df.select(
        "bucket", "node", *aliased_columns(reach="sum(size) OVER (PARTITION BY node)")
    )
    bucket_hubs_df = centrality_df.groupBy("bucket").agg(
        *aliased_columns(best="max(struct(reach, node))")
    )
    return (
        join_lookup(members_df, bucket_hubs_df, ["bucket"], "inner")
        .groupBy("node")
        .agg(*aliased_columns(hub="max(best).node"))
    )


def build_hub_clusters(
    nodes_df: DataFrame, minhash: MinHashConfig, closeness: float
) -> DataFrame:
    """Return the nodes whose ``text`` has an exact similarity of at least ``closeness`` to their hub's text.

    ``nodes_df`` must include the hubs as nodes. It is read three times, so it should be materialized.
    """
    hubs_df = materialize(
        filter_by_keys(
            nodes_df.selectExpr("node AS hub", "text AS hub_text"), nodes_df, ["hub"]
        ),
        "hubs",
    )
    return join_lookup(nodes_df, hubs_df, ["hub"], "inner").mapInArrow(
        partial(_filter_similar_to_hub, minhash, closeness), CLUSTER_SCHEMA
    )


def build_cluster_links(clusters_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its hub as ``leader`` and the document count of the rest of its cluster as ``links``."""
    sizes_df = clusters_df.groupBy("hub").agg(*aliased_columns(size="sum(copies)"))
    return join_lookup(clusters_df, sizes_df, ["hub"], "inner").select(
        "node", *aliased_columns(leader="hub", links="size - copies")
    )


def find_largest_clusters(members_df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Return the highest-weight cluster in each ``bucket`` as a ``settled`` struct of ``weight``, ``size`` and ``hub``."""
    cluster_stats_df = (
        members_df.join(clusters_df, "node")
        .groupBy("bucket", "hub")
        .agg(*aliased_columns(weight="sum(weight)", size="count(*)"))
    )
    return cluster_stats_df.groupBy("bucket").agg(
        *aliased_columns(settled="max(struct(weight, size, hub))")
    )


def _filter_similar_to_hub(
    minhash: MinHashConfig, closeness: float, batches: Batches
) -> Batches:
    for batch in split_batches(batches):
        is_similar = minhash.similarities(batch["text"], batch["hub_text"]) >= closeness
        yield batch.select(["node", "hub", "copies"]).filter(is_similar)
