"""Batched word splitting and tokenization match the results of processing each text individually."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import from_binary, slices_by_weight, to_binary
from tallyhouse.llm.tasks import rebatch_by_key
from tallyhouse.llm.tokens import (
    BYTE_BPE,
    PIECE_BPE,
    Encoder,
    encoder_for,
    vocabulary_path,
)
from tallyhouse.llm.words import Words, window_hashes
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, words_of

NON_NULL_EDGE_CASE_TEXTS = [text or "" for text in EDGE_CASE_TEXTS]
TEXTS = st.lists(
    st.one_of(st.text(" \n\tas'1.é\xa0 　\0"), st.text(st.characters(codec="utf-8"))),
    min_size=1,
)


@settings(max_examples=200)
@given(TEXTS, st.integers(1, 7))
@example(NON_NULL_EDGE_CASE_TEXTS, 1)
def test_window_hashes_match_iff_words_match(texts, window_size):
    words = Words.of(pa.array(texts))
    assert [words[i].decode() for i in range(len(words))] == [
        word for text in texts for word in words_of(text)
    ]
    expected = [
        tuple(doc[i : i + window_size])
        for doc in map(words_of, texts)
        for i in range(len(doc) - window_size + 1)
    ]
    hashes = window_hashes(words.hashes(), window_size)[
        words.windows(window_size)[0]
    ].tolist()
    assert (
        len(set(expected))
        == len(set(hashes))
        == len(set(zip(expected, hashes, strict=True)))
    )


@pytest.mark.parametrize(
    ("name", "splits"),
    [(BYTE_BPE, True), (PIECE_BPE, True), ("word_bpe_49k.json", False)],
)
def test_token_ids_match_reference_tokenizer_when_cache_overflows(name, splits):
    path = vocabulary_path(name)
    encoder = Encoder(encoder_for(path).vocabulary, slots=64)
    reference = (
        SentencePieceProcessor(model_file=path)
        if name == PIECE_BPE
        else Tokenizer.from_file(path)
    )
    assert encoder.vocabulary.splits_at_spaces == splits

    @settings(max_examples=300)
    @given(TEXTS)
    @example([*NON_NULL_EDGE_CASE_TEXTS, generate_text(1, 3000)])
    def assert_matches_reference(texts):
        expected = [
            getattr(encoded, "ids", encoded)
            for encoded in map(encode_with_reference, texts)
        ]
        for _ in range(2):
            ids, offsets = encoder.encode(pa.array(texts))
            assert [
                ids[start:end].tolist() for start, end in pairwise(offsets)
            ] == expected

    def encode_with_reference(text):
        return (
            reference.encode(text)
            if name == PIECE_BPE
            else reference.encode(text, add_special_tokens=False)
        )

    assert_matches_reference()


def test_token_ids_match_reference_tokenizer_for_short_character_combinations(
    byte_bpe, library_ids
):
    texts = [
        "".join(parts) for parts in product([*"s.' \n\xa0é", "<|endoftext|>"], repeat=5)
    ]
    texts += [f" a{chr(code_point)}b" for code_point in range(0x500)]
    ids, offsets = encoder_for(byte_bpe).encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(library_ids, texts)
    )


def test_vocabulary_path_raises_when_tokenizer_dir_is_unset(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        vocabulary_path(BYTE_BPE)


def test_from_binary_handles_sliced_arrays():
    values, offsets = from_binary(
        to_binary(np.arange(6, dtype=np.int32), np.array([0, 1, 1, 4, 6]))[1:3],
        np.int32,
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3], [0, 0, 3])


def test_slices_by_weight_covers_all_rows_and_isolates_oversized_row():
    assert list(slices_by_weight(np.array([2, 3, 99, 0, 1, 5]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_rebatch_by_key_keeps_groups_intact_and_emits_them_once_complete():
    batches = (
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [3], [4, 4, 5], [5])
    )
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, ["key"])] == [
        [1],
        [2, 2],
        [3, 4, 4],
        [5, 5],
    ]
