"""Vectorized CRC-32C (Castagnoli) for batches of messages, which the standard library does not provide.

CRCs are linear, so messages can be split into fixed-size blocks that are checksummed in parallel. Each
block's remainder is then advanced past the remaining blocks of its message, and the results are XORed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets

# The reflected Castagnoli polynomial, and the constant that TFRecord files add to a rotated checksum.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8

ALL_ONES = 0xFFFFFFFF
BLOCK_DOUBLINGS = 4
BLOCK_BYTES = 4 << BLOCK_DOUBLINGS


def crc32c(messages: Sequence[bytes | memoryview]) -> np.ndarray:
    if not messages:
        return np.empty(0, np.uint32)
    # Leading zero padding leaves a zero register unchanged; the preamble then sets the CRC's initial value.
    prefixes = [
        bytes(-(len(message) + 4) % BLOCK_BYTES) + _preamble() for message in messages
    ]
    padded = b"".join(part for pair in zip(prefixes, messages) for part in pair)
    block_counts = np.array(
        [
            (len(prefix) + len(message)) // BLOCK_BYTES
            for prefix, message in zip(prefixes, messages)
        ]
    )
    offsets = lengths_to_offsets(block_counts)

    remainders = np.zeros(offsets[-1], np.uint32)
    for word in np.frombuffer(padded, "<u4").reshape(offsets[-1], -1).T:
        remainders = _advance(remainders ^ word, 0)
    remaining_blocks = np.repeat(offsets[1:] - 1, block_counts) - np.arange(offsets[-1])
    for bit in range(int(remaining_blocks.max()).bit_length()):
        block_indices = np.flatnonzero(remaining_blocks >> bit & 1)
        remainders[block_indices] = _advance(
            remainders[block_indices], BLOCK_DOUBLINGS + bit
        )
    return ~np.bitwise_xor.reduceat(remainders, offsets[:-1])


def masked_crc32c(messages: Sequence[bytes | memoryview]) -> np.ndarray:
    """Return masked checksums, which are safe to embed in data that is itself checksummed."""
    checksums = crc32c(messages)
    return (checksums >> 15 | checksums << 17) + np.uint32(MASK_DELTA)


def _advance(registers: np.ndarray, doublings: int) -> np.ndarray:
    """Advance the CRC registers by ``4 << doublings`` zero bytes."""
    low, high = _tables(doublings)
    return low.take(registers & 0xFFFF) ^ high.take(registers >> 16)


@cache
def _tables(doublings: int) -> np.ndarray:
    if doublings:
        return _advance(_tables(doublings - 1), doublings - 1)
    registers = np.arange(1 << 16, dtype=np.uint32) << np.array([[0], [16]], np.uint32)
    for _ in range(32):
        registers = registers >> 1 ^ (registers & 1) * np.uint32(POLYNOMIAL)
    return registers


@cache
def _preamble() -> bytes:
    """Run the CRC in reverse to find the four bytes that set a zero register to all ones."""
    register = ALL_ONES
    for _ in range(32):
        register = (register ^ POLYNOMIAL) << 1 | 1 if register >> 31 else register << 1
    return register.to_bytes(4, "little")
