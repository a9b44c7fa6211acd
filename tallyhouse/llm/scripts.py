"""Detect the Unicode script (writing system) of the letters in a batch of texts."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    to_string_list,
)

# The main Unicode blocks of each script, as inclusive code point ranges. Only letters are counted.
SCRIPT_RANGES = {
    "Latin": (
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F), (0xA640, 0xA69F)),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
SCRIPTS = ("None", "Other", *SCRIPT_RANGES)
NO_LETTER, OTHER_LETTER = 0, 1


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and per-text offsets, with one space appended to each text. Texts must be non-null."""
    codepoints = np.frombuffer(
        " ".join([*to_string_list(texts), ""]).encode("utf-32-le"), "<u4"
    )
    return codepoints, lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)


def lookup_script_indices(codepoints: np.ndarray) -> np.ndarray:
    """Return the index into ``SCRIPTS`` for each code point."""
    return _script_table().take(codepoints)


def detect_dominant_scripts(texts: pa.Array) -> pa.Array:
    """Return each text's most frequent script, or ``"None"`` if it has no letters. Ties follow ``SCRIPTS`` order."""
    codepoints, offsets = code_points(texts)
    flat_indices = offsets_to_row_indices(offsets) * len(
        SCRIPTS
    ) + lookup_script_indices(codepoints)
    counts = np.bincount(flat_indices, minlength=len(texts) * len(SCRIPTS)).reshape(
        len(texts), -1
    )
    counts[:, NO_LETTER] = 0
    return pa.array(SCRIPTS).take(counts.argmax(axis=1))


@cache
def _script_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, OTHER_LETTER, np.uint8)
    for script, blocks in SCRIPT_RANGES.items():
        for first, last in blocks:
            table[first : last + 1] = SCRIPTS.index(script)
    table[~np.strings.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))] = (
        NO_LETTER
    )
    return table
