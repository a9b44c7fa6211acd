"""Sliding-window SimHash fingerprints (Charikar, 2002) and exact search within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, slices_by_weight, concat_ranges

BITS = 64
BLOCK_TYPE = np.dtype("<u2")
BLOCK_BITS = 8 * BLOCK_TYPE.itemsize
BLOCKS = BITS // BLOCK_BITS
WINDOWS_PER_BATCH = 4096
COMPARISONS_PER_BATCH = 1 << 20


def sliding_fingerprints(hashes: np.ndarray, widths: list[int]) -> list[np.ndarray]:
    """For each width, return the fingerprint (bitwise majority vote) of every sliding window of hashes.

    Per-bit votes are prefix sums, so each window costs one subtraction regardless of its width. Several
    sums are packed into a 64-bit word; their carries cancel out in the subtraction.
    """
    max_width = max(widths, default=1)
    vote_dtype = np.min_scalar_type(max_width)
    fingerprints = [
        np.empty(max(len(hashes) - width + 1, 0), np.uint64) for width in widths
    ]
    for start in range(0, len(hashes), batch_size := max(WINDOWS_PER_BATCH, max_width)):
        bits = np.unpackbits(
            hashes[start : start + batch_size + max_width - 1].view(np.uint8),
            bitorder="little",
        )
        lanes = bits.astype(vote_dtype, copy=False).reshape(-1, BITS).view(np.uint64)
        prefix_sums = np.zeros((len(lanes) + 1, lanes.shape[1]), np.uint64)
        np.cumsum(lanes, axis=0, out=prefix_sums[1:])
        for width, output in zip(widths, fingerprints):
            batch = output[start : start + batch_size]
            votes = (
                prefix_sums[width : width + len(batch)] - prefix_sums[: len(batch)]
            ).view(vote_dtype)
            batch[:] = np.packbits(votes > width // 2, bitorder="little").view(
                np.uint64
            )
    return fingerprints


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints within Hamming distance ``radius`` differ by at most ``radius // 4`` bits in at least one of
    their four blocks. Each block's table indexes a fingerprint under every value within that distance, so
    there are no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        block_values = np.arange(1 << BLOCK_BITS, dtype=BLOCK_TYPE)
        flip_masks = block_values[np.bitwise_count(block_values) <= radius // BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            buckets = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(buckets, minlength=len(block_values))
            entries = (np.argsort(buckets, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, fingerprint index) pairs within the Hamming radius."""
        matches = set()
        for query_indices, candidates in self._sharing_a_block(queries):
            is_match = (
                np.bitwise_count(
                    queries[query_indices] ^ self._fingerprints.take(candidates)
                )
                <= self._radius
            )
            matches.update(
                zip(query_indices[is_match].tolist(), candidates[is_match].tolist())
            )
        return matches

    def _sharing_a_block(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for block, (has_entries, offsets, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            query_indices = np.flatnonzero(has_entries.take(block))
            buckets = block[query_indices].astype(np.int64)
            starts = offsets[buckets]
            sizes = offsets[buckets + 1] - offsets[buckets]
            for batch in slices_by_weight(sizes, COMPARISONS_PER_BATCH):
                yield np.repeat(query_indices[batch], sizes[batch]), entries[
                    concat_ranges(starts[batch], sizes[batch])
                ]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(BLOCK_TYPE).reshape(-1, BLOCKS).T
