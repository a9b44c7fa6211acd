"""Fixtures for the public tokenizer vocabularies in ``TOKENIZER_DIR``."""

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.tokens import BYTE_BPE, PIECE_BPE, vocabulary_path


@pytest.fixture(scope="session")
def byte_bpe() -> str:
    return vocabulary_path(BYTE_BPE)


@pytest.fixture(scope="session")
def piece_bpe() -> str:
    return vocabulary_path(PIECE_BPE)


@pytest.fixture(scope="session")
def library_ids(byte_bpe: str) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that gets the token IDs of a full text directly from the tokenizers library."""
    tokenizer = Tokenizer.from_file(byte_bpe)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
