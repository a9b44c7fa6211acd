"""Detect licences and licence notices by exact matching of their required text.

Templates are compiled into a single word-level automaton. Each batch is prefiltered for the bigrams that
can start a template, and the automaton runs only from those positions. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.license_templates import TEMPLATES, Template
from tallyhouse.llm.tasks import Columns, with_text_columns
from tallyhouse.llm.token_automaton import WORD_BYTES, TokenAutomaton
from tallyhouse.llm.words import Words, byte_class, window_hashes

LICENSES_SCHEMA = """n_words bigint,
    licenses array<struct<label: string, form: string, first_word: bigint, n_words: bigint, score: double>>"""
LICENSE_WORDS = byte_class(WORD_BYTES)
# Number of literal words at which a match scores 0.5.
HALF_CONFIDENCE_WORDS = 3


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add ``n_words`` and a ``licenses`` array with one match per template and start position.

    Each match has the template's ``label`` and ``form``, a zero-based ``first_word``, ``n_words``, and a
    ``score`` that approaches 1 as more literal words match. Matches may overlap and are sorted by start
    position, then by template order. Texts with no matches get an empty array.
    """
    return with_text_columns(docs, _LicenseScanner(templates).scan, LICENSES_SCHEMA)


class _LicenseScanner:
    def __init__(self, templates: Sequence[Template]) -> None:
        self._names = [(template.label, template.form) for template in templates]
        self._automaton = TokenAutomaton(template.markup for template in templates)
        prefixes = self._automaton.openings()
        self._first_words = _hash_words(
            [first for first, second in prefixes if second is None]
        )
        self._first_pairs = window_hashes(
            _hash_words([b" ".join(pair) for pair in prefixes if pair[1]]), 2
        )[::2].copy()

    def scan(self, texts: pa.Array) -> Columns:
        words = Words.of(pc.ascii_lower(texts), LICENSE_WORDS)
        hashes = words.hashes()
        is_candidate = _is_in(hashes, self._first_words)
        is_candidate[:-1] |= _is_in(window_hashes(hashes, 2), self._first_pairs)

        licenses = [[] for _ in range(len(texts))]
        starts = np.flatnonzero(is_candidate)
        for start, text_idx in zip(
            starts.tolist(), np.searchsorted(words.offsets, starts, "right") - 1
        ):
            matches = self._automaton.match(
                words[word_idx]
                for word_idx in range(start, words.offsets[text_idx + 1])
            )
            for template_idx, (length, n_literals) in sorted(matches.items()):
                score = n_literals / (n_literals + HALF_CONFIDENCE_WORDS)
                licenses[text_idx].append(
                    (
                        *self._names[template_idx],
                        start - words.offsets[text_idx],
                        length,
                        score,
                    )
                )
        return {"n_words": words.counts, "licenses": licenses}


def _hash_words(phrases: list[bytes]) -> np.ndarray:
    return Words.of(pa.array(phrases, pa.string()), LICENSE_WORDS).hashes()


def _is_in(hashes: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(hashes, pa.array(value_set)).to_numpy(zero_copy_only=False)
