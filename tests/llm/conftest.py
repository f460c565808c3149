"""Fixtures providing paths to the public tokenizers used in the tests."""

import pytest

from arbordex.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from arbordex.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer():
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return resolve_tokenizer_path(WORD_TOKENIZER)
