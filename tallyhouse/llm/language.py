"""Language identification with span-level labels for multilingual text.

A word is a run of letters. Its script determines the candidate languages, which are scored with a naive
Bayes model over character n-grams. Viterbi decoding of those scores, with a penalty for each language
switch, produces the spans.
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
from pyspark.sql.functions import col, desc

from tallyhouse.functions.sql import literals, aliased_columns
from tallyhouse.llm.arrays import lengths_to_offsets, find_true_runs
from tallyhouse.llm.scripts import (
    NO_LETTER,
    SCRIPTS,
    code_points,
    lookup_script_indices,
)
from tallyhouse.llm.tasks import (
    TEXT_EXPR,
    Batches,
    Columns,
    prepare_workers,
    split_batches,
    with_text_columns,
)
from tallyhouse.llm.viterbi import best_path

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 5000
MAX_LANGUAGES = 256
SWITCH_PENALTY = 20.0

FEATURE_BITS = 17
NUM_FEATURES = 1 << FEATURE_BITS
NGRAMS_PER_LETTER = 3
SMOOTHING = 1e-6
MIN_SCRIPT_SHARE = 0.02
# Scores are fixed-point integers so that sums do not depend on summation order.
UNITS_PER_NAT = 256
EXCLUDED_SCORE = -(1 << 30)

PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram scores and script usage flags per language, ordered by descending language frequency."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    uses_script: np.ndarray


def train_language_model(
    labelled_docs: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit a model on a hash-based sample of about ``documents_per_language`` documents per language.

    Rows with a null ``lang`` or no letters are ignored, and sampled texts are deduplicated. Only the
    ``max_languages`` most frequent labels are learned, which bounds the model size (256 kB per language).
    """
    prepare_workers(labelled_docs.sparkSession)
    docs = labelled_docs.selectExpr(
        "doc_id", "string(lang) AS lang", f"{TEXT_EXPR} AS text"
    )
    docs = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    doc_counts = dict(
        docs.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages)
        .collect()
    )
    counts = np.zeros((len(doc_counts), NUM_FEATURES + len(SCRIPTS)), np.float32)
    if doc_counts:
        docs = docs.select(
            "*",
            *aliased_columns(
                label=f"int(array_position(array({literals(doc_counts)}), lang)) - 1"
            ),
        )
        doc_count_expr = f"get(array({literals(doc_counts.values())}), label)"
        sample = docs.filter(
            f"pmod(xxhash64(doc_id, text), {doc_count_expr}) < {documents_per_language}"
        )
        partial_counts = (
            sample.select("label", "text")
            .distinct()
            .mapInArrow(_count_features, "cell bigint, seen bigint")
        )
        totals = (
            partial_counts.groupBy("cell")
            .agg(*aliased_columns(seen="sum(seen)"))
            .toArrow()
        )
        counts.flat[totals["cell"].to_numpy()] = totals["seen"].to_numpy()

    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(counts, [NUM_FEATURES])
    )
    # A letter's n-grams overlap, so together they count as one observation.
    scores = np.log(ngram_freqs + SMOOTHING) * UNITS_PER_NAT / NGRAMS_PER_LETTER
    return LanguageModel(
        tuple(doc_counts),
        scores.round().astype(np.int16),
        script_freqs >= MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans``, using only the ``text`` column.

    A span has a ``lang``, a ``start`` and an exclusive ``end`` in code points; each language switch costs
    ``switch_penalty`` nats. The prediction is the language whose spans cover the most letters, and the score
    is its fraction of the letters times the model's confidence in those spans. Ties, and scripts that no
    learned language uses, resolve to the more frequent language. If the text has no letters or the model
    has no languages, the result is ``und`` with a score of 0 and no spans.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs,
        partial(_predict, broadcast_model, round(switch_penalty * UNITS_PER_NAT)),
        PREDICTION_SCHEMA,
    )


class _Letters:
    """Lowercased letters and word boundaries for a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        chars, self.text_offsets = code_points(pc.utf8_lower(texts))
        self.scripts = lookup_script_indices(chars)
        self._is_letter = self.scripts != NO_LETTER
        self._padded = np.pad(chars * self._is_letter, 1)
        self.starts, self.ends = find_true_runs(self._is_letter)
        self.letter_offsets = lengths_to_offsets(self.ends - self.starts)

    def grams(self) -> Iterator[np.ndarray]:
        """Yield per-letter unigram, bigram (with the previous letter) and centred trigram hashes, padding word boundaries."""
        hashes = np.zeros(len(self._is_letter), np.uint32)
        for chars in (self._padded[1:-1], self._padded[:-2], self._padded[2:]):
            hashes = ((hashes ^ hashes >> 15) + chars + 1) * np.uint32(0x9E3779B1)
            yield (hashes >> 32 - FEATURE_BITS)[self._is_letter].astype(np.int64)


def _count_features(batches: Batches) -> Batches:
    """Yield sparse feature counts per language: n-gram counts followed by letter counts per script."""
    width = NUM_FEATURES + len(SCRIPTS)
    for batch in split_batches(batches):
        for label in batch["label"].unique().to_pylist():
            letters = _Letters(batch["text"].filter(pc.equal(batch["label"], label)))
            script_features = NUM_FEATURES + letters.scripts[
                letters.scripts != NO_LETTER
            ].astype(np.int64)
            counts = np.bincount(np.concatenate([*letters.grams(), script_features]))
            yield pa.record_batch(
                {
                    "cell": label * width + np.flatnonzero(counts),
                    "seen": counts[counts > 0],
                }
            )


def _word_scores(
    model: LanguageModel, letters: _Letters
) -> tuple[np.ndarray, np.ndarray]:
    """Return a language-by-word score matrix and a mask of the languages that use each word's script."""
    script_mask = model.uses_script[:, letters.scripts[letters.starts]]
    scores = np.full(script_mask.shape, EXCLUDED_SCORE, np.int32)
    ngrams = list(letters.grams())
    for label in np.flatnonzero(script_mask.any(axis=1)):
        letter_scores = sum(model.gram_scores[label].take(hashes) for hashes in ngrams)
        word_scores = np.add.reduceat(
            letter_scores, letters.letter_offsets[:-1], dtype=np.int64
        )
        scores[label] = np.where(
            script_mask[label],
            np.maximum(word_scores, EXCLUDED_SCORE // 2),
            EXCLUDED_SCORE,
        )
    return scores, script_mask


def _predict(
    shared: Broadcast[LanguageModel], penalty: int, texts: pa.Array
) -> Columns:
    model, letters = shared.value, _Letters(texts)
    scores, script_mask = _word_scores(model, letters)
    word_offsets = np.searchsorted(letters.starts, letters.text_offsets)
    predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
    for row in np.flatnonzero(np.diff(word_offsets)) if model.languages else ():
        first_word = word_offsets[row]
        end_word = word_offsets[row + 1]
        text_offset = letters.text_offsets[row]
        is_candidate = script_mask[:, first_word:end_word].any(axis=1)
        candidates = np.flatnonzero(is_candidate).tolist() or [0]
        text_scores = scores[candidates, first_word:end_word]
        letter_counts = Counter()
        weighted_counts = Counter()
        spans = []
        for state, start, end in best_path(text_scores, penalty):
            label = candidates[state]
            n_letters = (
                letters.letter_offsets[first_word + end]
                - letters.letter_offsets[first_word + start]
            )
            span_scores = text_scores[:, start:end].sum(axis=1)
            likelihoods = np.exp((span_scores - span_scores.max()) / UNITS_PER_NAT)
            letter_counts[label] += n_letters
            weighted_counts[label] += (
                n_letters * likelihoods[state] / likelihoods.sum() * is_candidate[label]
            )
            bounds = (
                letters.starts[first_word + start] - text_offset,
                letters.ends[first_word + end - 1] - text_offset,
            )
            spans.append((model.languages[label], *bounds))
        best_label = max(sorted(letter_counts), key=letter_counts.get)
        predictions[row] = (
            model.languages[best_label],
            weighted_counts[best_label] / letter_counts.total(),
            spans,
        )
    return dict(zip(("lang_pred", "score", "spans"), map(list, zip(*predictions))))
