"""Word shingling, MinHash signatures and Bayesian early pruning of candidate pairs.

Pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
)
from tallyhouse.llm.words import GOLDEN_RATIO, Words, window_hashes

# Only 16 bits of each MinHash value are stored. A collision can delay pruning a pair, but never drops one.
VALUE_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold, LSH banding and pruning settings.

    A pair exactly at the threshold shares no band with probability ``(1 - threshold ** band_rows) ** bands``,
    which is 1 in 8 million for the defaults. A pair is pruned once its posterior probability of reaching
    the threshold falls below ``tolerance``. This is checked after every ``step`` signature values.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 5
    tolerance: float = 1e-7
    step: int = 20

    @property
    def length(self) -> int:
        return self.bands * self.band_rows

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes, including duplicates, and per-text offsets. Short texts are padded to one shingle."""
        words = Words.of(texts)
        padded_offsets = lengths_to_offsets(
            np.maximum(words.counts, self.shingle_words)
        )
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        counts = np.diff(padded_offsets) - self.shingle_words + 1
        return window_hashes(padded, self.shingle_words)[
            concat_ranges(padded_offsets[:-1], counts)
        ], lengths_to_offsets(counts)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as dictionary-encoded ids, and the per-text offsets."""
        hashes, offsets = self.shingles(texts)
        keys = np.sort(
            offsets_to_row_indices(offsets) << 32
            | pa.array(hashes).dictionary_encode().indices.to_numpy()
        )
        keys = keys[run_start_mask(keys)]
        return keys & 0xFFFFFFFF, np.searchsorted(keys, np.arange(len(offsets)) << 32)

    def similarities(self, texts: pa.Array, other_texts: pa.Array) -> np.ndarray:
        """Compute the exact element-wise Jaccard similarity of ``texts`` and ``other_texts``."""
        shingles, offsets = self.shingle_sets(pa.concat_arrays([texts, other_texts]))
        keys = np.sort(offsets_to_row_indices(offsets) % len(texts) << 32 | shingles)
        union_sizes = np.bincount(keys[run_start_mask(keys)] >> 32)
        return (np.bincount(keys >> 32) - union_sizes) / union_sizes

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one MinHash signature row per text. Each permutation multiplies the hashes by an odd number."""
        values = (shingles >> 32).astype(np.uint32) | 1
        permuted = np.empty(len(shingles), np.uint32)
        min_hashes = np.empty((self.length, len(offsets) - 1), np.uint32)
        factors = (
            mix64(np.arange(1, self.length + 1, dtype=np.uint64) * GOLDEN_RATIO).astype(
                np.uint32
            )
            | 1
        )
        for factor, out_row in zip(factors, min_hashes):
            np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), offsets[:-1], out=out_row
            )
        return (min_hashes >> 1 ^ min_hashes >> 17).T.astype(VALUE_TYPE, order="C")

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures incrementally and return the row index pairs that may still reach the threshold."""
        matches = np.zeros(len(left), np.int64)
        for start in range(0, self.length, self.step):
            values = np.ascontiguousarray(signatures[:, start : start + self.step])
            matches += np.count_nonzero(
                values.take(left, axis=0) == values.take(right, axis=0), axis=1
            )
            is_candidate = matches >= fewest_matches(
                start + values.shape[1], self.threshold, self.tolerance
            )
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right


def probability_above_threshold(
    threshold: float, matches: int, n_compared: int
) -> float:
    """Return the posterior probability that the similarity is at least ``threshold``, under a uniform prior.

    The posterior is a beta distribution with integer parameters, so its tail is a binomial sum.
    """
    trials = n_compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


@cache
def fewest_matches(n_compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum matches out of ``n_compared`` needed to avoid pruning. A perfect match is never pruned."""
    passing_counts = (
        matches
        for matches in range(n_compared)
        if probability_above_threshold(threshold, matches, n_compared) >= tolerance
    )
    return next(passing_counts, n_compared)
