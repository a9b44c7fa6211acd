"""Byte-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Each pass counts the exact bytes below a set of candidate boundaries (probes), and adds probes only where
a splitter is still out of tolerance. The passes read only keys and sizes. Documents are shuffled once.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, expr, lit, row_number, struct

from tallyhouse.functions.sql import literals, aliased_columns
from tallyhouse.llm.tasks import columns_except, prepare_workers
from tallyhouse.operators.skew import get_shuffle_parallelism
from tallyhouse.sources.scratch import materialize

SIZE_EXPR = "coalesce(octet_length(text), 0) + 1L"
# Interleaves sources while keeping identical texts adjacent.
TEXT_HASH_SORT_KEY = ("xxhash64(coalesce(text, ''))", "doc_id")

PROBES_PER_SPLITTER = 32
# With very many splitters each gets fewer probes, and the search takes more passes instead.
PROBES_PER_PASS = 1 << 18
# Approximate per-row processing overhead, expressed in bytes and added to the row's size.
ROW_COST = 100
TASK_TOLERANCE = 0.2

SIGN_BIT = 1 << 63


class Bin(NamedTuple):
    """A histogram bin between two probes. Each key packs both key parts into an unsigned 128-bit integer."""

    low: int
    high: int
    rows: int
    size: int


class Splitter(NamedTuple):
    """A range boundary. Keys greater than or equal to ``key`` belong to the next range."""

    key: int
    rows_below: int


def shard_by_bytes(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.01,
    key: tuple[str, str] = TEXT_HASH_SORT_KEY,
) -> DataFrame:
    """Sort documents by two bigint expressions and add ``size``, ``shard`` and a consecutive per-shard ``slot``.

    ``size`` is the text's UTF-8 byte length plus one. Each boundary is within ``tolerance`` times the mean
    shard size of its target, or else is the nearest boundary between two keys. Rows with the same first key
    part stay together unless the tolerance requires splitting them. Rows with the same full key always stay
    together, in adjacent slots. Null key parts sort first. Small inputs may leave some shards empty.

    A shard spans multiple partitions, each sorted by slot.
    """
    prepare_workers(docs.sparkSession)
    major, minor = (f"coalesce(bigint({key_expr}), {-SIGN_BIT}L)" for key_expr in key)
    payload = struct(*columns_except(docs, "size", "shard", "slot")).alias("doc")
    keyed_df = docs.select(
        payload, *aliased_columns(major=major, minor=minor, size=SIZE_EXPR)
    )
    shard_splitters, task_splitters = find_splitters(
        materialize(keyed_df.drop("doc"), "keys"), num_shards, tolerance
    )

    bounds = sorted({*shard_splitters, *task_splitters})
    shard_ids = [0, *(bisect_right(shard_splitters, bound) for bound in bounds)]
    shard_offsets = [0, *(splitter.rows_below for splitter in shard_splitters)]
    slot_offsets = [
        0,
        *(
            bound.rows_below - shard_offsets[shard]
            for bound, shard in zip(bounds, shard_ids[1:])
        ),
    ]

    partitioned_df = keyed_df.withColumn(
        "part", _bin_index([bound.key for bound in bounds])
    ).repartitionById(len(bounds) + 1, "part")
    row_idx = (
        row_number().over(Window.partitionBy("part").orderBy("major", "minor")) - 1
    )
    shard = expr(f"array({literals(shard_ids)})[part]")
    slot_offset = expr(f"bigint(array({literals(slot_offsets)})[part])")
    return partitioned_df.select(
        "doc.*", "size", shard.alias("shard"), (slot_offset + row_idx).alias("slot")
    )


def find_splitters(
    keys_df: DataFrame, num_shards: int, tolerance: float
) -> tuple[list[Splitter], list[Splitter]]:
    """Return the shard splitters and the task splitters, which delimit about one task's worth of work each."""
    num_tasks = get_shuffle_parallelism(keys_df)
    probes = []
    while bins := _build_histogram(keys_df, probes):
        shard_edges, unresolved_shards = _nearest_edges(
            [bin_.size for bin_ in bins], num_shards, tolerance
        )
        task_edges, unresolved_tasks = _nearest_edges(
            [bin_.size + ROW_COST * bin_.rows for bin_ in bins],
            num_tasks,
            TASK_TOLERANCE,
        )
        unresolved = unresolved_shards + unresolved_tasks
        num_probes = max(
            2, min(PROBES_PER_SPLITTER, PROBES_PER_PASS // (unresolved.total() or 1))
        )
        new_probes = [
            probe
            for i, count in unresolved.items()
            for probe in _probes_within(bins[i], count * num_probes)
        ]
        if not new_probes:
            rows_below = [0, *accumulate(bin_.rows for bin_ in bins)]
            splitters = [
                Splitter(bin_.low, offset) for bin_, offset in zip(bins, rows_below)
            ]
            return tuple(
                [splitters[edge] for edge in edges if edge < len(bins)]
                for edges in (shard_edges, task_edges)
            )
        # Merge bins that are far from any splitter to keep the histogram small.
        nearby_bins = {
            i
            for edge in (*shard_edges, *task_edges)
            for i in (edge - 1, edge, edge + 1)
        }
        probes = sorted(
            {*new_probes, *(bins[i].low for i in nearby_bins if 0 < i < len(bins))}
        )
    return [], []


def _build_histogram(keys_df: DataFrame, probes: Sequence[int]) -> list[Bin]:
    """Return the non-empty bins between the probes, each bounded by its actual minimum and maximum key."""
    key_expr = "struct(major, minor)"
    histogram_df = keys_df.groupBy(_bin_index(probes).alias("bin")).agg(
        *aliased_columns(
            low=f"min({key_expr})",
            high=f"max({key_expr})",
            rows="count(*)",
            size="sum(size)",
        )
    )
    return sorted(
        Bin(_pack_key(*row.low), _pack_key(*row.high), row.rows, row.size)
        for row in histogram_df.collect()
    )


def _nearest_edges(
    weights: Sequence[int], num_ranges: int, tolerance: float
) -> tuple[list[int], Counter[int]]:
    """Return the bin edge nearest to each ideal split point, and per-bin counts of splits out of tolerance."""
    cum_weights = [0, *accumulate(weights)]
    mean_weight = cum_weights[-1] / num_ranges
    edges = []
    unresolved = Counter()
    for target in (mean_weight * i for i in range(1, num_ranges)):
        bin_idx = bisect_right(cum_weights, target) - 1
        edges.append(
            min(bin_idx, bin_idx + 1, key=lambda edge: abs(cum_weights[edge] - target))
        )
        if abs(cum_weights[edges[-1]] - target) > tolerance * mean_weight:
            unresolved[bin_idx] += 1
    return edges, unresolved


def _probes_within(bin_: Bin, num_probes: int) -> set[int]:
    """Return evenly spaced probes in a bin, splitting on the major key if it varies. Empty for a single-key bin."""
    unit = 1 << 64 if bin_.low >> 64 != bin_.high >> 64 else 1
    low, high = bin_.low // unit, bin_.high // unit
    return {
        (high - (high - low) * i // num_probes) * unit
        for i in range(num_probes)
        if high > low
    }


def _pack_key(major: int, minor: int) -> int:
    return (major + SIGN_BIT) << 64 | (minor + SIGN_BIT)


def _bin_index(probes: Sequence[int]) -> Column:
    """Return the number of sorted probes at or below each row's key, using binary search on big-endian bytes."""
    if not probes:
        return lit(0)
    bounds = np.array([probe.to_bytes(16) for probe in probes], "S16")

    @arrow_udf("int")
    def bucketize(major: pa.Array, minor: pa.Array) -> pa.Array:
        unsigned = (
            np.stack([major.to_numpy(), minor.to_numpy()], axis=1).view(np.uint64)
            ^ SIGN_BIT
        )
        return pa.array(
            np.searchsorted(
                bounds, unsigned.astype(">u8").view("S16").ravel(), "right"
            ),
            pa.int32(),
        )

    return bucketize("major", "minor")
