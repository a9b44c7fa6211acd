"""Benchmark decontamination: detect benchmark items in documents, including reformatted or lightly edited copies.

A sliding window roughly the length of an item is applied at every word of every document. Its SimHash is
looked up in an index of item fingerprints, and each candidate is verified exactly against the passage the
full item would cover. Items of similar length share a window width and are indexed by their first and last
window of that width, so a verbatim copy always has a window at Hamming distance 0. Documents are not
shuffled. A benchmark too large to broadcast is searched block by block.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, expr, sort_array

from tallyhouse.llm.arrays import lengths_to_offsets, to_string_list
from tallyhouse.llm.simhash import HammingIndex, sliding_fingerprints
from tallyhouse.llm.tasks import (
    TEXT_EXPR,
    Columns,
    columns_except,
    unique_column_name,
    with_text_columns,
)
from tallyhouse.llm.words import Words, byte_class, window_hashes
from tallyhouse.sources.scratch import materialize

LEAKS_TYPE = "array<struct<item_id: bigint, first_word: bigint, n_words: bigint, similarity: double>>"
LETTERS_AND_DIGITS = byte_class(rb"[0-9a-z\x80-\xFF]")
NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]"

BLOCK_BYTES = 32 << 20
# Estimated index size of an item: a cost per byte of text, plus a fixed cost for its block table entries.
INDEX_BYTES_PER_BYTE = 4
INDEX_BYTES_PER_ITEM = 4500


@dataclass(frozen=True)
class MatchConfig:
    """Parameters for matching passages to benchmark items.

    Words are case-folded runs of letters and digits. Shingles are weighted by the byte length of their words,
    which down-weights short common words. A passage is a leak if a window's fingerprint is within Hamming
    distance ``radius`` of the item's and their weighted Jaccard similarity is at least ``threshold``. Window
    widths grow by a factor of ``width_step``; a value of 1 gives every item length its own width.
    """

    shingle_words: int = 2
    radius: int = 11
    threshold: float = 0.6
    width_step: float = 1.2

    def width_for(self, n_shingles: int) -> int:
        width = 1
        while (
            next_width := max(width + 1, round(width * self.width_step))
        ) <= n_shingles:
            width = next_width
        return width


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``leaks``: the best matching passage for each ``benchmark`` row (``item_id``, ``text``) found in a document.

    Each leak has the ``item_id``, the passage's ``first_word`` and ``n_words``, and its ``similarity``. Ties
    go to the earliest passage, and the array is sorted. Uncontaminated documents get an empty array.
    Benchmark rows are deduplicated, and items shorter than one shingle never match.
    The index is broadcast in blocks of about ``block_bytes``.
    """
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", f"{TEXT_EXPR} AS text"
    ).distinct()
    index_bytes_expr = (
        f"sum(octet_length(text) * {INDEX_BYTES_PER_BYTE}L + {INDEX_BYTES_PER_ITEM})"
    )
    n_blocks = -(-(items.agg(expr(index_bytes_expr)).first()[0] or 0) // block_bytes)

    docs = docs.select(
        *columns_except(docs, "leaks"), array().cast(LEAKS_TYPE).alias("leaks")
    )
    matches_col = unique_column_name(docs, "found")
    for block in range(n_blocks):
        if block:
            docs = materialize(docs, "searched")
        index = ItemIndex(
            items.filter(
                f"pmod(xxhash64(item_id, text), {n_blocks}) = {block}"
            ).toArrow(),
            matching,
        )
        search_batch = partial(
            _find_batch_leaks,
            docs.sparkSession.sparkContext.broadcast(index),
            matches_col,
        )
        with_matches = with_text_columns(
            docs, search_batch, f"{matches_col} {LEAKS_TYPE}"
        )
        docs = with_matches.withColumn(
            "leaks", sort_array(concat("leaks", matches_col))
        ).drop(matches_col)
    return docs


@dataclass(frozen=True)
class Shingles:
    """Shingle hashes and weights by word position for a batch of texts, with each text's offset and shingle count."""

    hashes: np.ndarray
    weights: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> Shingles:
        casefolded = pa.array(
            [text.casefold() for text in to_string_list(texts)], pa.string()
        )
        words = Words.of(
            pc.replace_substring_regex(casefolded, NON_ASCII_SEPARATORS, " "),
            LETTERS_AND_DIGITS,
        )
        byte_offsets = lengths_to_offsets(words.ends - words.starts)
        weights = byte_offsets[size:] - byte_offsets[:-size]
        return cls(
            window_hashes(words.hashes(), size),
            weights,
            words.offsets[:-1],
            words.counts - size + 1,
        )

    def bag(self, start: int, end: int) -> Counter[int]:
        bag: Counter[int] = Counter()
        for shingle, weight in zip(
            self.hashes[start:end].tolist(), self.weights[start:end].tolist()
        ):
            bag[shingle] += weight
        return bag


class ItemIndex:
    """Search index over a block of benchmark items, with one Hamming index per window width."""

    def __init__(self, items: pa.Table, matching: MatchConfig) -> None:
        self._matching = matching
        self._item_ids = items["item_id"].to_pylist()
        self._items = Shingles.of(
            items["text"].combine_chunks(), matching.shingle_words
        )
        # Maps each width to its indexed windows, as (item index, shingle offset within the item).
        self._stretches: dict[int, list[tuple[int, int]]] = {}
        for item, count in enumerate(self._items.counts.tolist()):
            if count > 0:
                width = matching.width_for(count)
                self._stretches.setdefault(width, []).extend(
                    (item, offset) for offset in {0, count - width}
                )
        self._indexes = [
            HammingIndex(self._fingerprints(width), matching.radius)
            for width in self._stretches
        ]

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """Return the best verified passage per matched item for each text."""
        docs = Shingles.of(texts, self._matching.shingle_words)
        best = [{} for _ in range(len(texts))]
        for doc, item, start in sorted(set(self._candidates(docs))):
            doc_offset = docs.firsts[doc]
            item_offset = self._items.firsts[item]
            length = self._items.counts[item]
            start, end = max(start, 0), min(start + length, docs.counts[doc])
            passage_bag = docs.bag(doc_offset + start, doc_offset + end)
            item_bag = self._items.bag(item_offset, item_offset + length)
            intersection = (passage_bag & item_bag).total()
            similarity = intersection / (
                passage_bag.total() + item_bag.total() - intersection
            )
            if similarity >= self._matching.threshold and similarity > best[doc].get(
                item, {}
            ).get("similarity", -1):
                best[doc][item] = {
                    "item_id": self._item_ids[item],
                    "first_word": start,
                    "n_words": end - start + self._matching.shingle_words - 1,
                    "similarity": similarity,
                }
        return [list(by_item.values()) for by_item in best]

    def _fingerprints(self, width: int) -> np.ndarray:
        starts = (
            self._items.firsts[item] + offset for item, offset in self._stretches[width]
        )
        hashes = np.concatenate(
            [self._items.hashes[start : start + width] for start in starts]
        )
        return sliding_fingerprints(hashes, [width])[0][::width].copy()

    def _candidates(self, docs: Shingles) -> Iterator[tuple[int, int, int]]:
        """Yield candidate matches as (text index, item index, word offset at which the item would start)."""
        fingerprints_by_width = sliding_fingerprints(docs.hashes, list(self._stretches))
        for (width, item_windows), index, fingerprints in zip(
            self._stretches.items(), self._indexes, fingerprints_by_width
        ):
            for window, entry in index.search(fingerprints):
                doc = int(docs.firsts.searchsorted(window, "right")) - 1
                start, (item, offset) = (
                    window - int(docs.firsts[doc]),
                    item_windows[entry],
                )
                if start + width <= docs.counts[doc]:
                    yield doc, item, start - offset


def _find_batch_leaks(
    index: Broadcast[ItemIndex], output_col: str, texts: pa.Array
) -> Columns:
    return {output_col: index.value.leaks(texts)}
