"""Vectorised word splitting and hashing for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import (
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)

LANE_BYTES = 8
LANES_HASHED_TOGETHER = 4
GOLDEN_RATIO = 0x9E3779B97F4A7C15
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(LANE_BYTES + 1)], np.uint64
)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching a character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


def byte_class_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


NOT_WHITE_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


class LaneReader:
    """Reads up to eight bytes of UTF-8 from any position as one integer.

    The bytes are inverted. UTF-8 never contains 0xFF, so the zero padding of a short read cannot collide with text.
    """

    def __init__(self, data: np.ndarray) -> None:
        padded = np.concatenate([~data, np.zeros(LANE_BYTES, np.uint8)])
        self._lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._lanes[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts, as offsets into ``data``, which holds each text followed by one space."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, word_bytes: bytes = NOT_WHITE_SPACE
    ) -> Words:
        """Split non-null texts into runs of ``word_bytes``."""
        data, text_offsets = from_binary(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        starts, ends = find_true_runs(byte_class_mask(data, word_bytes))
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.starts[index] : self.ends[index]].tobytes()

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        reader = LaneReader(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            reader.read(self.starts, lengths)
            + np.uint64((seed + 1) * GOLDEN_RATIO % 2**64)
        )
        remaining = np.flatnonzero(lengths > LANE_BYTES)
        for byte_offset in range(
            LANE_BYTES, LANES_HASHED_TOGETHER * LANE_BYTES, LANE_BYTES
        ):
            hashes[remaining] = mix64(
                hashes[remaining]
                ^ reader.read(
                    self.starts[remaining] + byte_offset,
                    lengths[remaining] - byte_offset,
                )
            )
            remaining = remaining[lengths[remaining] > byte_offset + LANE_BYTES]
        hashes[remaining] = np.array(
            [xxhash.xxh3_64_intdigest(self[index], seed) for index in remaining],
            np.uint64,
        )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``size``-word sliding window within a text, and the per-text offsets."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` hashes, indexed by start position. The span doubles each iteration."""
    span = 1
    while span < size:
        step = min(span, size - span)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO + hashes[step:])
        span += step
    return hashes
