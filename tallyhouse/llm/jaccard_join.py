"""Jaccard similarity self-join on word shingles, and clustering of the resulting near-duplicate documents.

1. Identical texts are deduplicated into one node with one MinHash signature.
2. Nodes that match on a signature band share an LSH bucket. In a hot bucket, texts similar to the same
   hub are pre-clustered ("settled") without pairwise comparison; see :mod:`tallyhouse.llm.crowds`.
3. Large buckets are split into blocks. Each pair of blocks forms a tile unless both are pre-clustered, so
   no task holds more than two blocks of a bucket. A small bucket is a single tile.
4. Within a tile, signatures are compared incrementally, and a pair is pruned as soon as a match becomes
   implausible. Each pair is counted exactly once, in the first band it shares.
5. Texts are fetched for the remaining candidate pairs, which are verified on their shingles.

Pairs are never materialized as rows: a tile emits one link count and one spanning edge per member. A text just
outside a hub cluster is still compared with every text in its buckets, in tiles distributed across executors.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.sql import aliased_columns
from tallyhouse.llm.arrays import (
    from_binary,
    mix64,
    lengths_to_offsets,
    slices_by_weight,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    to_binary,
)
from tallyhouse.llm.bloom import split_by_bloom_filter
from tallyhouse.llm.crowds import (
    choose_hubs,
    build_cluster_links,
    build_hub_clusters,
    find_largest_clusters,
)
from tallyhouse.llm.minhash import VALUE_TYPE, MinHashConfig
from tallyhouse.llm.tasks import (
    TEXT_EXPR,
    Batches,
    Columns,
    group_offsets,
    select_id_and_text,
    unique_column_name,
    rebatch_by_key,
    with_text_columns,
)
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.skew import repartition_for_explode
from tallyhouse.sources.scratch import materialize

BLOCK_TEXTS = 1024
SHINGLES_PER_BLOCK_TEXT = 512
# A bucket is hot when its text count exceeds this fraction of a block.
HOT_BUCKET_FRACTION = 1 / 4
# Buckets with fewer blocks than this use smaller blocks, since a tile's cost is quadratic in its text count.
FINE_BLOCKS = 16
PAIRS_PER_BATCH = 1 << 18
VERIFY_BATCH_BYTES = 1 << 19

DIGEST_EXPR = f"substr(unhex(sha2({TEXT_EXPR}, 256)), 1, 16)"
TILE_KEY = ("bucket", "tile")
CANDIDATE_SCHEMA = "bucket bigint, tile bigint, place bigint, node bigint, copies bigint, partners binary"
LINK_SCHEMA = "node bigint, leader bigint, links bigint"


def find_similarity_classes(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their shingle sets meets the threshold. Words are
    split on whitespace and not normalised. A text shorter than one shingle is linked only to texts with the
    same words, so all texts without words are linked to each other. ``n_links`` is the number of other rows
    linked to a row. ``class_id`` is the smallest id in its connected component, or null if all are null.
    """
    digests = docs.selectExpr("doc_id", f"{DIGEST_EXPR} AS digest")
    classes = _cluster_distinct_texts(
        docs, minhash, block_texts, closeness=(1 + minhash.threshold) / 2
    )
    return join_lookup(
        digests, classes.select("digest", "class_id", "n_links"), ["digest"]
    ).drop("digest")


def deduplicate_by_similarity(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep the row with the smallest id in each class of :func:`find_similarity_classes`, with all its columns.

    Null ids sort last, and ties go to the smaller text digest. Remaining ties are broken arbitrarily.
    """
    classes = materialize(
        _cluster_distinct_texts(
            docs, minhash, block_texts, closeness=minhash.threshold
        ),
        "classes",
    )
    # Most documents have no duplicates, so the Bloom filter lets them skip the shuffle.
    maybe_linked, unlinked = split_by_bloom_filter(
        docs, DIGEST_EXPR, classes.filter("is_linked").select("digest")
    )
    return unlinked.union(
        _join_representative_docs(
            maybe_linked, classes.filter("leads").select("row_key")
        )
    )


def _cluster_distinct_texts(
    docs: DataFrame, minhash: MinHashConfig, block_texts: int, closeness: float
) -> DataFrame:
    """Return ``class_id``, ``n_links``, ``is_linked`` and ``leads`` (class representative flag) per distinct text.

    Texts with similarity of at least ``closeness`` to the same hub are treated as linked. Classes are exact
    when ``closeness >= threshold``, and ``n_links`` is exact when ``closeness >= (1 + threshold) / 2``.
    """
    texts = _build_text_signatures(docs, minhash)
    members = _bucket_members(texts, minhash)
    sizes = members.groupBy("bucket").agg(
        *aliased_columns(size="count(*)", load="sum(weight)")
    )
    buckets = materialize(sizes.filter("size > 1"), "buckets")
    hot_buckets = buckets.filter(f"size > {int(block_texts * HOT_BUCKET_FRACTION)}")
    hub_clusters, largest_clusters = _cluster_hot_buckets(
        docs, texts, hot_buckets, minhash, closeness
    )
    layout = _block_layout(
        buckets.join(largest_clusters, "bucket", "left"), block_texts
    )
    candidate_members, _ = split_by_bloom_filter(
        members.drop("weight"), "bucket", buckets.select("bucket")
    )
    tiles = _assign_tiles(
        join_lookup(candidate_members, layout, ["bucket"], "inner"), texts, hub_clusters
    )
    links = _verified_links(docs, texts, tiles, minhash).union(
        build_cluster_links(hub_clusters)
    )

    components = connected_components(
        links.filter("node <> leader").selectExpr("node AS a", "leader AS b").distinct()
    )
    linked_nodes = components.join(
        links.groupBy("node").agg(*aliased_columns(links="sum(links)")), "node", "left"
    )
    nodes = materialize(
        texts.drop("signature").join(linked_nodes, "node", "left"), "nodes"
    )
    representative_expr = "min(struct(first_id IS NULL, first_id, digest))"
    representatives = (
        nodes.filter("group_rk IS NOT NULL")
        .groupBy("group_rk")
        .agg(*aliased_columns(leader=representative_expr))
    )
    return join_lookup(
        nodes, representatives, {"coalesce(group_rk, node)": "group_rk"}
    ).select(
        "digest",
        "row_key",
        *aliased_columns(
            class_id="coalesce(leader.first_id, first_id)",
            n_links="copies - 1 + coalesce(links, 0)",
            is_linked="copies > 1 OR group_rk IS NOT NULL",
            leads="coalesce(leader.digest = digest, true)",
        ),
    )


def _build_text_signatures(docs: DataFrame, minhash: MinHashConfig) -> DataFrame:
    with_digests = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "text", f"{DIGEST_EXPR} AS digest"
    )
    with_signatures = with_text_columns(
        with_digests,
        partial(_compute_signatures, minhash),
        "shingles bigint, signature binary",
    )
    texts = with_signatures.groupBy("digest").agg(
        *aliased_columns(
            first_id="min(doc_id)",
            copies="count(*)",
            shingles="first(shingles)",
            signature="first(signature)",
        )
    )
    # Materialize the non-deterministic node ids before use so that task retries cannot change them.
    with_node_ids = texts.select(
        "*",
        *aliased_columns(
            node="monotonically_increasing_id()", row_key=_row_key("digest", "first_id")
        ),
    )
    return materialize(with_node_ids, "texts")


def _row_key(digest: str, doc_id: str) -> str:
    """Build a join key that distinguishes a text's first row from its duplicates and so avoids skew on repeated texts."""
    return f"concat({digest}, binary(coalesce(string(bigint({doc_id})), '')))"


def _join_representative_docs(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one document per ``row_key`` in ``texts``, with the remaining columns of both inputs."""
    join_key = unique_column_name(docs, "row_key")
    keyed_docs = docs.withColumn(join_key, expr(_row_key(DIGEST_EXPR, "doc_id")))
    return (
        keyed_docs.join(texts.withColumnRenamed("row_key", join_key), join_key)
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def _with_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace ``row_key`` in ``nodes`` with the ``text`` of the matching document."""
    nodes = materialize(nodes, "wanted")
    candidate_docs, _ = split_by_bloom_filter(
        select_id_and_text(docs),
        _row_key(DIGEST_EXPR, "doc_id"),
        nodes.select("row_key"),
    )
    return _join_representative_docs(candidate_docs, nodes).drop("doc_id")


def _bucket_members(texts: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return one row per ``node`` and band, with its LSH ``bucket`` and ``weight`` (size in multiples of a typical text)."""
    band_bytes = minhash.band_rows * VALUE_TYPE.itemsize
    bands = texts.selectExpr(
        "node",
        "shingles",
        "signature",
        f"explode(sequence(0, {minhash.bands - 1})) AS band",
    )
    # Encode the band in the bucket id so it can be recovered as bucket % bands.
    band_hash = f"pmod(xxhash64(substr(signature, band * {band_bytes} + 1, {band_bytes})), {2**63 // minhash.bands - 1})"
    weight = f"ceil(shingles / {SHINGLES_PER_BLOCK_TEXT})"
    return bands.select(
        "node",
        *aliased_columns(bucket=f"{band_hash} * {minhash.bands} + band", weight=weight),
    )


def _cluster_hot_buckets(
    docs: DataFrame,
    texts: DataFrame,
    hot_buckets: DataFrame,
    minhash: MinHashConfig,
    closeness: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the hub clusters among the members of ``hot_buckets``, and the largest cluster in each hot bucket."""
    members = _bucket_members(texts, minhash)
    sizes = hot_buckets.select("bucket", "size")
    if sizes.isEmpty():
        hub_clusters = texts.selectExpr("node", "node AS hub", "copies").limit(0)
    else:
        members = materialize(
            join_lookup(members, materialize(sizes, "crowded"), ["bucket"], "inner"),
            "members",
        )
        hot_texts = _with_texts(
            docs, texts["node", "row_key", "copies"].join(choose_hubs(members), "node")
        )
        hub_clusters = materialize(
            build_hub_clusters(materialize(hot_texts, "crowd"), minhash, closeness),
            "circles",
        )
    return hub_clusters, find_largest_clusters(members, hub_clusters)


def _block_layout(buckets: DataFrame, block_texts: int) -> DataFrame:
    """Count the open and settled (pre-clustered) blocks of each bucket that still has pairs to compare."""

    def build_block_count_expr(size: str, weight: str) -> str:
        fine_blocks = f"sqrt(({size}) * {FINE_BLOCKS} / {block_texts})"
        return (
            f"least({size}, ceil(greatest(({weight}) / {block_texts}, {fine_blocks})))"
        )

    size = "coalesce(settled.size, 0)"
    weight = "coalesce(settled.weight, 0)"
    counts = aliased_columns(
        open_blocks=build_block_count_expr(f"size - {size}", f"load - {weight}"),
        settled_blocks=build_block_count_expr(size, weight),
    )
    return buckets.select(
        "bucket", *aliased_columns(settled_hub="settled.hub"), *counts
    ).filter("open_blocks > 0")


def _assign_tiles(
    members: DataFrame, texts: DataFrame, hub_clusters: DataFrame
) -> DataFrame:
    """Return one row for each tile a node belongs to. ``across`` flags tiles that pair two different blocks.

    Open blocks are numbered first, and settled blocks are paired only with open ones. ``circle`` is the
    hub cluster id; a node outside all hub clusters gets a unique id.
    """
    signatures = texts["node", "copies", "signature"].join(
        hub_clusters["node", "hub"], "node", "left"
    )
    is_settled = "hub = settled_hub"
    n_blocks = "(open_blocks + settled_blocks)"
    node_hash = "xxhash64(node)"
    block = f"if({is_settled}, open_blocks + pmod({node_hash}, settled_blocks), pmod({node_hash}, open_blocks))"
    paired_block = (
        f"explode(sequence(0, if({is_settled}, open_blocks, {n_blocks}) - 1))"
    )
    exploded = members.join(signatures, "node").selectExpr(
        "*", f"{block} AS block", f"{paired_block} AS mate"
    )
    tile_cols = aliased_columns(
        tile=f"least(block, mate) * {n_blocks} + greatest(block, mate)",
        across="int(block <> mate)",
    )
    return exploded.select(
        "bucket",
        *tile_cols,
        "block",
        "node",
        *aliased_columns(circle="coalesce(hub, ~node)"),
        "copies",
        "signature",
    )


def _verified_links(
    docs: DataFrame, texts: DataFrame, tiles: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Prune each tile's pairs by MinHash signature, then verify the remaining candidates against their texts."""
    tiles = repartition_for_explode(tiles, *TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "block", "node"
    )
    candidates = materialize(
        tiles.mapInArrow(partial(_prune_candidates, minhash), CANDIDATE_SCHEMA),
        "candidates",
    )
    candidate_nodes = texts.join(candidates, "node", "left_semi").select(
        "row_key", "node"
    )
    candidate_texts = repartition_for_explode(
        candidates.join(_with_texts(docs, candidate_nodes), "node"), *TILE_KEY
    ).sortWithinPartitions(*TILE_KEY, "place")
    return materialize(
        candidate_texts.mapInArrow(partial(_verify_candidates, minhash), LINK_SCHEMA),
        "links",
    )


def _compute_signatures(minhash: MinHashConfig, texts: pa.Array) -> Columns:
    shingles, offsets = minhash.shingles(texts)
    signatures = to_binary(
        minhash.signatures(shingles, offsets).ravel(),
        np.arange(len(offsets)) * minhash.length,
    )
    return {"shingles": np.diff(offsets), "signature": signatures}


def _prune_candidates(minhash: MinHashConfig, batches: Batches) -> Batches:
    """Yield tile members that are in a candidate pair. ``partners`` holds the in-tile positions of later paired rows."""
    for batch in rebatch_by_key(batches, TILE_KEY):
        rows = np.arange(batch.num_rows)
        tile_offsets = group_offsets(batch, TILE_KEY)
        block_offsets = group_offsets(batch, (*TILE_KEY, "block"))
        tile_start = tile_offsets[offsets_to_row_indices(tile_offsets)]
        tile_end = tile_offsets[offsets_to_row_indices(tile_offsets) + 1]
        first_partner = np.where(
            batch["across"].to_numpy(),
            block_offsets[offsets_to_row_indices(block_offsets) + 1],
            rows + 1,
        )
        pair_counts = tile_end - first_partner

        signatures = from_binary(batch["signature"], VALUE_TYPE)[0].reshape(
            batch.num_rows, -1
        )
        band_keys = _band_keys(minhash, signatures)
        bucket_bands = batch["bucket"].to_numpy() % minhash.bands
        cluster_ids = batch["circle"].to_numpy()
        counts = np.zeros_like(rows)
        partners = []
        is_partner = np.zeros(len(rows), bool)
        for chunk in slices_by_weight(pair_counts, PAIRS_PER_BATCH):
            left = np.repeat(rows[chunk], pair_counts[chunk])
            right = concat_ranges(first_partner[chunk], pair_counts[chunk])
            is_new = _is_first_shared_band(band_keys, bucket_bands, left, right) & (
                cluster_ids[left] != cluster_ids[right]
            )
            left, right = minhash.plausible(signatures, left[is_new], right[is_new])
            counts += np.bincount(left, minlength=len(rows))
            partners.append((right - tile_start[right]).astype(np.int32))
            is_partner[right] = True

        columns = {name: batch[name] for name in TILE_KEY} | {
            "place": rows - tile_start
        }
        columns |= {"node": batch["node"], "copies": batch["copies"]}
        columns["partners"] = to_binary(
            np.concatenate(partners), lengths_to_offsets(counts)
        )
        yield pa.record_batch(columns).filter(is_partner | (counts > 0))


def _band_keys(minhash: MinHashConfig, signatures: np.ndarray) -> np.ndarray:
    """Hash each band of each signature."""
    keys = np.zeros((minhash.bands, len(signatures)), np.uint64)
    for row in range(minhash.band_rows):
        keys = mix64(keys + signatures[:, row :: minhash.band_rows].T)
    return np.ascontiguousarray(keys)


def _is_first_shared_band(
    band_keys: np.ndarray, bucket_bands: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose first matching band is their bucket's band."""
    mask = np.zeros(len(left), bool)
    pairs = np.arange(len(left))
    bands = bucket_bands[left]
    for band, keys in enumerate(band_keys):
        is_match = keys[left] == keys[right]
        mask[pairs[is_match & (bands == band)]] = True
        remaining = np.flatnonzero(~is_match & (bands > band))
        pairs = pairs[remaining]
        bands = bands[remaining]
        left = left[remaining]
        right = right[remaining]
    return mask


def _verify_candidates(minhash: MinHashConfig, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, TILE_KEY):
        tile_offsets = group_offsets(batch, TILE_KEY)
        for chunk in slices_by_weight(
            np.diff(from_binary(batch["text"])[1][tile_offsets]), VERIFY_BATCH_BYTES
        ):
            yield _verify_tiles(
                minhash, batch[tile_offsets[chunk.start] : tile_offsets[chunk.stop]]
            )


def _verify_tiles(minhash: MinHashConfig, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each linked member's count of linked documents and its component representative within the tile."""
    shingles, offsets = minhash.shingle_sets(batch["text"])
    sizes = np.diff(offsets)
    copies = batch["copies"].to_numpy()
    nodes = batch["node"].to_numpy()
    tile_keys = offsets_to_row_indices(group_offsets(batch, TILE_KEY)) << 32
    keys = tile_keys + batch["place"].to_numpy()
    partner_positions, partner_offsets = from_binary(batch["partners"], np.int32)

    link_counts = np.zeros_like(copies)
    roots = np.arange(len(nodes))
    in_row = np.zeros(len(shingles), bool)
    for row in np.flatnonzero(np.diff(partner_offsets)):
        partners = np.searchsorted(
            keys,
            tile_keys[row]
            + partner_positions[partner_offsets[row] : partner_offsets[row + 1]],
        )
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        in_row[row_shingles] = True
        intersection = row_sums(
            in_row[shingles[concat_ranges(offsets[partners], sizes[partners])]],
            lengths_to_offsets(sizes[partners]),
        )
        in_row[row_shingles] = False
        matches = partners[
            intersection / (sizes[row] + sizes[partners] - intersection)
            >= minhash.threshold
        ]
        link_counts[matches] += copies[row]
        link_counts[row] += copies[matches].sum()
        merge_mask = np.zeros(len(nodes), bool)
        merge_mask[roots[matches]] = True
        roots[merge_mask[roots]] = roots[row]
    return pa.record_batch(
        {"node": nodes, "leader": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)
