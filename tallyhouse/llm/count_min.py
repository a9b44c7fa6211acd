"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) for widths that do not fit on one machine.

Cells are sharded. Each partition stores only its nonzero cells and sends each shard the corresponding
partial sketch. Counters saturate at 2, since the sketch is only used to detect possible duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    from_binary,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    to_binary,
)
from tallyhouse.llm.words import GOLDEN_RATIO

UNIT_BITS = 15
CONTINUATION_BIT = 1 << UNIT_BITS
MAX_SHARD_CELLS = 1 << 2 * UNIT_BITS - 1


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch of ``depth`` rows by ``width`` counters in row-major order, with ``shard_cells`` cells per shard."""

    depth: int
    width: int
    shard_cells: int

    def __post_init__(self) -> None:
        if not 0 < self.shard_cells <= MAX_SHARD_CELLS:
            raise ValueError(f"a shard holds from 1 to {MAX_SHARD_CELLS} cells")

    def cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        column_indices = (
            mix64(hashes + np.uint64(row * GOLDEN_RATIO % 2**64)) % self.width
        )
        return column_indices.view(np.int64) + row * self.width

    def sketch(self, hashes: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Build one partition's sketch, returning the IDs of its non-empty shards and their encoded counters."""
        cells = np.concatenate(
            [np.sort(self.cells(hashes, row)) for row in range(self.depth)]
        )
        run_starts = np.flatnonzero(run_start_mask(cells))
        is_saturated = np.diff(run_starts, append=len(cells)) > 1
        shard_ids, positions = np.divmod(cells[run_starts], self.shard_cells)
        shard_starts = np.flatnonzero(run_start_mask(shard_ids))
        deltas = np.diff(positions, prepend=0)
        deltas[shard_starts] = positions[shard_starts]
        return shard_ids[shard_starts], _encode_varints(
            deltas << 1 | is_saturated, np.append(shard_starts, len(deltas))
        )

    def merge(self, partial_sketches: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Merge a shard's partial sketches. Return a mask of input cells whose sum reached 2, and per-sketch offsets."""
        entries, offsets = _decode_varints(partial_sketches)
        positions = lengths_to_offsets(entries >> 1)
        positions = positions[1:] - np.repeat(positions[offsets[:-1]], np.diff(offsets))
        hits = np.sort(
            np.concatenate([positions, positions[entries & 1 == 1]], dtype=np.int32)
        )
        is_saturated = np.zeros(self.shard_cells, bool)
        is_saturated[hits[~run_start_mask(hits)]] = True
        return is_saturated[positions], offsets

    def may_repeat(self, hashes: np.ndarray, is_saturated: np.ndarray) -> np.ndarray:
        """Flag items whose counters all reached 2, given the merged mask for the partition's cells in cell order."""
        is_candidate = np.ones(len(hashes), bool)
        offset = 0
        for row in range(self.depth):
            unique_cells, inverse = np.unique(
                self.cells(hashes, row), return_inverse=True
            )
            is_candidate &= is_saturated[offset:][inverse]
            offset += len(unique_cells)
        return is_candidate


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode rows of integers as 16-bit units. Large values get an extra leading unit with the continuation bit set."""
    large_indices = np.flatnonzero(values >= CONTINUATION_BIT)
    units = np.insert(
        (values % CONTINUATION_BIT).astype(np.uint16),
        large_indices,
        values[large_indices] >> UNIT_BITS | CONTINUATION_BIT,
    )
    return to_binary(units, offsets + np.searchsorted(large_indices, offsets))


def _decode_varints(encoded: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    units, offsets = from_binary(encoded, np.uint16)
    prefix_indices = np.flatnonzero(units >= CONTINUATION_BIT)
    values = units.astype(np.int32)
    values[prefix_indices + 1] |= (
        values[prefix_indices] ^ CONTINUATION_BIT
    ) << UNIT_BITS
    return np.delete(values, prefix_indices), offsets - np.searchsorted(
        prefix_indices, offsets
    )
