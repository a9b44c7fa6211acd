"""Cached tokenization with public vocabularies, producing the same token ids as the underlying libraries.

Most words in a corpus are repeats, so texts are split into pieces at boundaries that no token can span.
Each worker caches the ids of recent pieces in a fixed-size hash table, and the library encodes only cache misses.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.arrays import (
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_string_list,
    to_binary,
)
from tallyhouse.llm.words import LANE_BYTES, LaneReader, byte_class, byte_class_mask

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"

# Storage dtype of the ids in binary ``token_ids`` DataFrame columns.
ID_TYPE = np.dtype("<u4")

KEY_LANES = 3
CACHE_SLOTS = 1 << 21
IDS_PER_SLOT = 6
PIECES_PER_CALL = 2048

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# Byte-level word terminators, and single-word pieces: Latin or Cyrillic letters with an optional leading space.
WORD_END_PATTERN = "[\n!,.:;?]"
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"
# A SentencePiece model preserves whitespace if it gives the same ids for these pieces separately and concatenated.
PROBE_PIECES = (" One", "  two,\n", " \tthree ﬁ", " of", " the", " ")


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default ``$TOKENIZER_DIR``). Executors use the same path."""
    if not (directory := directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise ValueError(f"name the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}")
    return os.path.join(directory, name)


class Tokens(NamedTuple):
    """Token ids for a batch of texts. The ids of text ``i`` are ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, id_lists: list[list[int]]) -> Tokens:
        return cls(
            np.fromiter(chain.from_iterable(id_lists), ID_TYPE),
            lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64)),
        )

    def ended_with(self, end_id: int) -> Tokens:
        ids = self.ids.astype(
            np.promote_types(self.ids.dtype, np.min_scalar_type(end_id)), copy=False
        )
        return Tokens(
            np.insert(ids, self.offsets[1:], end_id),
            self.offsets + np.arange(len(self.offsets)),
        )


class Vocabulary(Protocol):
    size: int
    # Whether a text can be split between words without changing its token ids.
    splits_at_spaces: bool
    # The prefix that the library prepends to a text, which is therefore part of its first piece.
    prefix: str

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes before which it is safe to split, assuming ``splits_at_spaces``."""

    def encode(self, pieces: pa.Array) -> Tokens: ...

    def fallback_ids(self) -> list[int]:
        """Return the byte-fallback token ids, each encoding one raw byte of an out-of-vocabulary character."""


class JsonVocabulary:
    """A vocabulary loaded from a ``.json`` file with the tokenizers library."""

    prefix = ""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        # Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at 256.
        is_printable = np.isin(np.arange(256), list(map(ord, ByteLevel.alphabet())))
        self._spelling = np.where(
            is_printable, np.arange(256), 255 + np.cumsum(~is_printable)
        ).astype("<u2")
        self._letters = byte_class(b"[A-Za-z]")
        self._word_ends = byte_class(WORD_END_PATTERN.encode())
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.splits_at_spaces = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and not any(
                token.lstrip
                or token.rstrip
                or re.search(f" |{WORD_END_PATTERN}", token.content)
                for token in added_tokens
            )
        )

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark splits at spaces and, to reduce distinct pieces, before word terminators and after single newlines."""
        is_split = _spaces_after_words(data)
        is_letter = byte_class_mask(data, self._letters)
        is_split[1:] |= is_letter[:-1] & byte_class_mask(data[1:], self._word_ends)
        is_split[2:] |= (
            (data[:-2] > ord(" "))
            & (data[:-2] < 0x80)
            & (data[1:-1] == ord("\n"))
            & is_letter[2:]
        )
        return is_split

    def encode(self, pieces: pa.Array) -> Tokens:
        """Encode pieces. Plain words skip pre-tokenization and go directly to the model, at a third of the cost."""
        data, bounds = from_binary(pieces)
        byte_level_text = self._spelling[data].tobytes().decode("utf-16-le")
        model = self._tokenizer.model
        plain_word_mask = (
            pc.match_substring_regex(pieces, PLAIN_WORD_PATTERN).to_numpy(False)
            & self.splits_at_spaces
        )
        ids, offsets = [], [0]
        for piece, is_plain_word, (start, end) in zip(
            to_string_list(pieces), plain_word_mask.tolist(), pairwise(bounds.tolist())
        ):
            if is_plain_word:
                ids += [
                    token.id for token in model.tokenize(byte_level_text[start:end])
                ]
            else:
                ids += self._tokenizer.encode(piece, add_special_tokens=False).ids
            offsets.append(len(ids))
        return Tokens(np.array(ids, ID_TYPE), np.array(offsets))

    def fallback_ids(self) -> list[int]:
        single_byte_ids = (
            id_ for token, id_ in self._tokenizer.get_vocab().items() if len(token) == 1
        )
        return [
            id_
            for id_ in single_byte_ids
            if self._tokenizer.decode([id_]) == "\N{REPLACEMENT CHARACTER}"
        ]


class SentencePieceVocabulary:
    """A vocabulary loaded from a SentencePiece ``.model`` file."""

    def __init__(self, path: str) -> None:
        self._model = SentencePieceProcessor(model_file=path)
        self._space = self._model.piece_to_id("\N{LOWER ONE EIGHTH BLOCK}")
        self.size = self._model.vocab_size()
        piecewise_ids = list(chain.from_iterable(self._encode_spaced(PROBE_PIECES)))
        self.splits_at_spaces = piecewise_ids == self._model.encode(
            "".join(PROBE_PIECES)[1:]
        )
        self.prefix = " " if self.splits_at_spaces else ""

    def cuts(self, data: np.ndarray) -> np.ndarray:
        return _spaces_after_words(data)

    def encode(self, pieces: pa.Array) -> Tokens:
        if self.splits_at_spaces:
            return Tokens.of(self._encode_spaced(to_string_list(pieces)))
        return Tokens.of(self._model.encode(to_string_list(pieces), num_threads=1))

    def fallback_ids(self) -> list[int]:
        return [
            id_
            for id_ in range(self.size)
            if self._model.is_byte(id_) and not self._model.decode([id_]).isspace()
        ]

    def _encode_spaced(self, pieces: Sequence[str]) -> list[list[int]]:
        """Strip each piece's leading space and encode it. The library restores the space unless the rest is empty."""
        return [
            ids or [self._space]
            for ids in self._model.encode(
                [piece[1:] for piece in pieces], num_threads=1
            )
        ]


class Encoder:
    """Batch text encoder with a piece cache. A cache hit requires all bytes to match, not just the hash."""

    def __init__(self, vocabulary: Vocabulary, slots: int = CACHE_SLOTS) -> None:
        self.vocabulary = vocabulary
        self.id_type = np.dtype("<u2" if vocabulary.size <= 1 << 16 else "<u4")
        self.is_fallback = np.isin(
            np.arange(vocabulary.size), vocabulary.fallback_ids()
        )
        # Each slot stores a piece's bytes, followed by the packed pool offset and count of its token ids.
        self._slots = np.zeros((slots, KEY_LANES + 1), np.uint64)
        self._pool = np.empty(slots * IDS_PER_SLOT, self.id_type)
        self._used = 0

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode non-null texts without adding special tokens."""
        if prefix := self.vocabulary.prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, prefix)
            )
        data, text_offsets = from_binary(texts)
        bounds = self._piece_bounds(data, text_offsets)
        pool_offsets, counts = self._locate(data, bounds)
        return Tokens(
            self._pool[concat_ranges(pool_offsets, counts)],
            lengths_to_offsets(counts)[np.searchsorted(bounds, text_offsets)],
        )

    def _piece_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.vocabulary.splits_at_spaces:
            is_boundary[:-1] = self.vocabulary.cuts(data)
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _locate(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pool offset and token count of each piece, encoding and adding any cache misses."""
        if self._used > len(self._slots) * (IDS_PER_SLOT - 1):
            self._slots[:], self._used = 0, 0
        lengths = np.diff(bounds)
        keys, hashes = _build_cache_keys(data, bounds[:-1], lengths)
        slots = (hashes % len(self._slots)).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        is_cacheable = lengths <= KEY_LANES * LANE_BYTES
        misses = np.flatnonzero(
            ~np.logical_and.reduce([is_cacheable, *map(np.equal, keys, entries.T)])
        )

        pieces = to_binary(data, bounds).take(misses).dictionary_encode()
        entries[misses, :KEY_LANES] = keys[:, misses].T
        entries[misses, KEY_LANES] = self._add(pieces.dictionary.cast(pa.string()))[
            pieces.indices.to_numpy()
        ]
        cacheable_misses = misses[is_cacheable[misses]]
        self._slots[slots[cacheable_misses]] = entries[cacheable_misses]
        packed_spans = entries[:, KEY_LANES].astype(np.int64)
        return packed_spans >> 32, packed_spans & 0xFFFFFFFF

    def _add(self, pieces: pa.Array) -> np.ndarray:
        packed_spans = np.empty(len(pieces), np.uint64)
        for batch_start in range(0, len(pieces), PIECES_PER_CALL):
            encoded = self.vocabulary.encode(
                pieces[batch_start : batch_start + PIECES_PER_CALL]
            )
            offsets = self._used + encoded.offsets
            if offsets[-1] > len(self._pool):
                self._pool = np.resize(self._pool, offsets[-1] * 3 // 2)
            self._pool[self._used : offsets[-1]] = encoded.ids
            self._used = offsets[-1]
            packed_spans[batch_start : batch_start + PIECES_PER_CALL] = offsets[
                :-1
            ] << 32 | np.diff(offsets)
        return packed_spans


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """Return this worker's encoder for a vocabulary file, cached until a task requests a different file."""
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(
        SentencePieceVocabulary(path)
        if path.endswith(".model")
        else JsonVocabulary(path)
    )


def _spaces_after_words(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that are guaranteed to follow a non-whitespace character."""
    mask = np.zeros(len(data), bool)
    mask[1:] = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))
    after_multibyte = np.flatnonzero(mask[1:] & (data[:-1] >= 0x80)) + 1
    mask[after_multibyte] = ~np.isin(data[after_multibyte - 2], UNICODE_SPACE_BYTES)
    return mask


def _build_cache_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading bytes of each piece as integers (one row per lane), along with their hashes."""
    reader = LaneReader(data)
    keys = np.zeros((KEY_LANES, len(starts)), np.uint64)
    keys[0] = reader.read(starts, lengths)
    hashes = mix64(keys[0])
    for lane in range(1, KEY_LANES):
        byte_offset = lane * LANE_BYTES
        remaining = np.flatnonzero(lengths > byte_offset)
        keys[lane, remaining] = values = reader.read(
            starts[remaining] + byte_offset, lengths[remaining] - byte_offset
        )
        hashes[remaining] = mix64(hashes[remaining] ^ values)
    return keys, hashes
