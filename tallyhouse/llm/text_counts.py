"""Word, symbol and repetition counts that do not require a vocabulary."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    coverage_mask,
    offsets_to_row_indices,
    row_sums,
    to_string_list,
)
from tallyhouse.llm.tasks import Columns
from tallyhouse.llm.words import Words, byte_class, byte_class_mask, window_hashes

COUNTS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
SYMBOLS = byte_class(rb"[#*$%&|<>]")
REPEAT_WINDOW = 3


def compute_text_counts(texts: pa.Array) -> Columns:
    """Compute the ``COUNTS_SCHEMA`` columns for non-null texts. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """
    words = Words.of(texts)
    whitespace_counts = (
        np.diff(words.text_offsets)
        - 1
        - row_sums(words.ends - words.starts, words.offsets)
    )
    symbol_positions = np.flatnonzero(byte_class_mask(words.data, SYMBOLS))
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - whitespace_counts,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.text_offsets)),
        "n_dup_lines": [
            _count_duplicate_lines(text)
            for text in to_string_list(texts.cast(pa.large_binary()))
        ],
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, offsets = words.windows(REPEAT_WINDOW)
    row_salted_hashes = window_hashes(words.hashes(), REPEAT_WINDOW)[
        starts
    ] + offsets_to_row_indices(offsets).view(np.uint64)
    ngram_ids = pa.array(row_salted_hashes).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return row_sums(
        coverage_mask(repeated_starts, REPEAT_WINDOW, len(words)), words.offsets
    )
