"""Deduplicate passages across the corpus, keeping the first occurrence, without shuffling every word window.

Documents are partitioned once into blocks of bounded size, which are then read in three passes:

1. Each block builds a count-min sketch of its windows. The sketches are merged per shard, and each block
   receives a bitmap of its cells that reached 2. The sketch grows with the corpus and is never broadcast.
2. Only windows with an estimated count of 2 are grouped by a wide fingerprint. The sketch never undercounts,
   so no duplicate is missed. A block emits each window once, so even the most common passage is not a hot key.
3. Each block receives the positions of its windows that have an earlier occurrence, and removes their words.

Blocks and shards exchange packed arrays, a few bytes per window, instead of a row per window.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import explode, expr

from tallyhouse.functions.sql import aliased_columns
from tallyhouse.llm.arrays import (
    coverage_mask,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    to_binary,
)
from tallyhouse.llm.count_min import CountMinSketch
from tallyhouse.llm.tasks import select_id_and_text, prepare_workers
from tallyhouse.llm.words import Words, window_hashes
from tallyhouse.operators.skew import get_shuffle_parallelism

WINDOW_WORDS = 20
SMALLEST_BLOCK, LARGEST_BLOCK = 3 << 20, 60 << 20
ROW_BYTES = 32
SKETCH_DEPTH = 2
# At six bytes per word, the false positive rate for unique windows is about 1 in 170.
CELLS_PER_BYTE = 2
BLOCKS_PER_SHARD = 2

SKETCH_SCHEMA = "shard int, block int, counters binary"
SKETCH_RESPONSE_SCHEMA = "block int, shard int, cells bigint, reached_two binary"
CANDIDATE_SCHEMA = """bucket int, block int,
    high array<bigint>, low array<int>, rank array<bigint>, row array<int>, start array<int>, lost array<bigint>"""
DUPLICATES_SCHEMA = "block int, lost array<bigint>"
RESULT_SCHEMA = (
    "doc_id bigint, copies bigint, n_words bigint, n_removed bigint, text string"
)

MAX_RANK = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    window_size: int = WINDOW_WORDS,
    block_bytes: int | None = None,
    cells_per_byte: float = CELLS_PER_BYTE,
) -> DataFrame:
    """Remove repeated passages and return each document's ``doc_id``, ``n_words``, ``n_removed`` and remaining ``text``.

    Words are split on whitespace and not normalised. A word and its trailing whitespace are removed if it
    lies in a window of ``window_size`` words that also occurs in a document with a smaller id, or at an earlier
    position in one with the same id. Null ids sort last. Identical rows are therefore not deduplicated against
    each other, and texts shorter than a window are unchanged. Windows are matched on the original input only.

    The sizing parameters affect only performance. A task needs about 40 times ``block_bytes`` of memory. By
    default, the block size scales from 3 to 60 MB with the square root of the corpus size, so that the array
    sent from each block to each shard stays large.
    """
    prepare_workers(docs.sparkSession)
    texts = select_id_and_text(docs)
    total_bytes = (
        texts.agg(expr(f"sum(octet_length(text) + {ROW_BYTES}L)")).first()[0] or 1
    )
    block_bytes = block_bytes or min(
        max(16 * math.isqrt(total_bytes), SMALLEST_BLOCK), LARGEST_BLOCK
    )
    n_blocks = max(
        -(-total_bytes // block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    n_shards = -(-n_blocks // BLOCKS_PER_SHARD)
    width = int(total_bytes * cells_per_byte) + 1
    sketch = CountMinSketch(SKETCH_DEPTH, width, -(-SKETCH_DEPTH * width // n_shards))

    def repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
        # Keys are consecutive and evenly loaded, so round-robin assignment balances better than hash partitioning.
        return rows.repartitionById(min(get_shuffle_parallelism(docs), n_blocks), key)

    def group_by_key(rows: DataFrame, key: str) -> GroupedData:
        return repartition_by_key(rows, key).groupBy(key)

    partitioned = repartition_by_key(
        texts.select(
            "*",
            *aliased_columns(block=f"int(pmod(xxhash64(doc_id, text), {n_blocks}))"),
        ),
        "block",
    )
    # All three passes reuse this shuffle. Duplicate rows are collapsed into a count so that they cannot skew a block.
    blocks = (
        partitioned.groupBy("block", "doc_id", "text")
        .agg(*aliased_columns(copies="count(*)"))
        .groupBy("block")
    )

    counters = blocks.applyInArrow(
        lambda block: _build_block_sketch(sketch, _Block(block, window_size)),
        SKETCH_SCHEMA,
    )
    responses = group_by_key(counters, "shard").applyInArrow(
        lambda partials: _merge_sketches(sketch, partials), SKETCH_RESPONSE_SCHEMA
    )
    candidates = blocks.cogroup(group_by_key(responses, "block")).applyInArrow(
        lambda block, block_responses: _emit_candidates(
            sketch, n_shards, _Block(block, window_size), block_responses
        ),
        CANDIDATE_SCHEMA,
    )
    duplicates = group_by_key(candidates, "bucket").applyInArrow(
        lambda bucket: _resolve_duplicates(bucket), DUPLICATES_SCHEMA
    )
    deduplicated = blocks.cogroup(group_by_key(duplicates, "block")).applyInArrow(
        lambda block, block_duplicates: _remove_duplicate_windows(
            _Block(block, window_size), block_duplicates
        ),
        RESULT_SCHEMA,
    )
    return deduplicated.withColumn("copies", explode(expr("sequence(1, copies)"))).drop(
        "copies"
    )


class _Block:
    """A block's documents and their word windows, sorted so that row indices are stable across passes."""

    def __init__(self, rows: pa.Table, window_size: int) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = np.int32(rows["block"][0].as_py())
        self.window = window_size
        self.words = Words.of(self.rows["text"])

    def hashes(self, seed: int = 0) -> np.ndarray:
        return window_hashes(self.words.hashes(seed), self.window)[
            self.words.windows(self.window)[0]
        ]


def _build_block_sketch(sketch: CountMinSketch, block: _Block) -> pa.Table:
    shards, counters = sketch.sketch(block.hashes())
    return pa.table(
        {
            "shard": np.int32(shards),
            "block": np.full(len(shards), block.number),
            "counters": counters,
        }
    )


def _merge_sketches(sketch: CountMinSketch, partials: pa.Table) -> pa.Table:
    """Merge a shard's partial sketches and return, for each block, a bitmap of its cells that reached 2."""
    reached_two, offsets = sketch.merge(partials["counters"])
    byte_offsets = lengths_to_offsets(-(-np.diff(offsets) // 8))
    bits = np.zeros(8 * byte_offsets[-1], bool)
    bits[concat_ranges(8 * byte_offsets[:-1], np.diff(offsets))] = reached_two
    response = {
        "cells": np.diff(offsets),
        "reached_two": to_binary(np.packbits(bits), byte_offsets),
    }
    return pa.table({"block": partials["block"], "shard": partials["shard"]} | response)


def _emit_candidates(
    sketch: CountMinSketch, n_buckets: int, block: _Block, responses: pa.Table
) -> pa.Table:
    """Emit the block's first occurrence of each candidate window, by bucket. Later occurrences are listed in ``lost``.

    A fingerprint has 128 bits: ``high``, ``low``, and another 32 that determine the bucket.
    """
    responses = responses.sort_by("shard")
    packed, byte_offsets = from_binary(responses["reached_two"])
    reached_two = np.unpackbits(packed).view(bool)[
        concat_ranges(8 * byte_offsets[:-1], responses["cells"].to_numpy())
    ]
    hashes = block.hashes()
    candidate_indices = np.flatnonzero(sketch.may_repeat(hashes, reached_two))

    offsets = block.words.windows(block.window)[1]
    rows = offsets_to_row_indices(offsets)[candidate_indices]
    secondary_hashes = block.hashes(seed=1)[candidate_indices]
    candidates = {
        "high": hashes[candidate_indices].view(np.int64),
        "low": secondary_hashes.astype(np.int32),
        "rank": block.rows["doc_id"].fill_null(MAX_RANK).to_numpy()[rows],
        "row": rows.astype(np.int32),
        "start": (candidate_indices - offsets[rows]).astype(np.int32),
    }
    is_duplicate = _has_earlier_occurrence(candidates)
    buckets = ((secondary_hashes >> 32) % n_buckets).astype(np.int32)
    order = np.argsort(buckets, kind="stable")
    bucket_offsets = np.append(
        np.flatnonzero(run_start_mask(buckets[order])), len(order)
    )

    def group_by_bucket(values: np.ndarray, mask: np.ndarray) -> pa.Array:
        return _to_filtered_list_array(values[order], mask[order], bucket_offsets)

    key_columns = {
        "bucket": buckets[order[bucket_offsets[:-1]]],
        "block": np.full(len(bucket_offsets) - 1, block.number),
    }
    candidate_columns = {
        name: group_by_bucket(values, ~is_duplicate)
        for name, values in candidates.items()
    }
    return pa.table(
        key_columns
        | candidate_columns
        | {"lost": group_by_bucket(_encode_positions(candidates), is_duplicate)}
    )


def _resolve_duplicates(bucket: pa.Table) -> pa.Table:
    """Return each block's duplicate positions, combining cross-block duplicates with those it found locally."""
    candidates = {
        name: pc.list_flatten(bucket[name]).to_numpy()
        for name in ("high", "low", "rank", "row", "start")
    }
    offsets = lengths_to_offsets(pc.list_value_length(bucket["high"]).to_numpy())
    positions = _to_filtered_list_array(
        _encode_positions(candidates), _has_earlier_occurrence(candidates), offsets
    )
    cross_block = pa.table({"block": bucket["block"], "lost": positions})
    duplicates = pa.concat_tables(
        [cross_block, bucket.select(["block", "lost"]).cast(cross_block.schema)]
    )
    return duplicates.filter(pc.greater(pc.list_value_length(duplicates["lost"]), 0))


def _remove_duplicate_windows(block: _Block, duplicates: pa.Table) -> pa.Table:
    words = block.words
    positions = pc.list_flatten(duplicates["lost"]).to_numpy()
    is_removed = coverage_mask(
        words.offsets[positions >> 32] + (positions & 0xFFFFFFFF),
        block.window,
        len(words),
    )
    removed = np.flatnonzero(is_removed)
    text_ends = words.text_offsets[1:] - 1
    next_starts = np.append(words.starts, len(words.data))[removed + 1]
    widths = (
        np.minimum(
            next_starts, text_ends[offsets_to_row_indices(words.offsets)[removed]]
        )
        - words.starts[removed]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(words.starts[removed], widths)] = keep_mask[text_ends] = (
        False
    )
    remaining_text = to_binary(
        words.data[keep_mask],
        lengths_to_offsets(row_sums(keep_mask, words.text_offsets)),
    ).cast(pa.string())
    counts = {"n_words": words.counts, "n_removed": row_sums(is_removed, words.offsets)}
    return pa.table(
        {"doc_id": block.rows["doc_id"], "copies": block.rows["copies"]}
        | counts
        | {"text": remaining_text}
    )


def _has_earlier_occurrence(candidates: dict[str, np.ndarray]) -> np.ndarray:
    """Return a mask of the candidates that are not the first occurrence of their fingerprint."""
    group_ids = (
        pa.array(candidates["high"])
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    group_ids = (
        pa.array(group_ids << 32 | candidates["low"].view(np.uint32))
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_duplicate = np.zeros(len(group_ids), bool)
    for values in (candidates["rank"], candidates["start"].astype(np.int64)):
        group_min = np.full(len(group_ids), MAX_RANK)
        np.minimum.at(group_min, group_ids[~is_duplicate], values[~is_duplicate])
        is_duplicate |= values > group_min[group_ids]
    return is_duplicate


def _encode_positions(candidates: dict[str, np.ndarray]) -> np.ndarray:
    """Pack each window's row index in its block and word offset in that row into one 64-bit integer."""
    return candidates["row"].astype(np.int64) << 32 | candidates["start"]


def _to_filtered_list_array(
    values: np.ndarray, mask: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build a list array of each row's values where ``mask`` is true."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(mask)[offsets].astype(np.int32), values[mask]
    )
