"""Tests that piecewise encoding matches full-text encoding by the `tokenizers` library."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from arbordex.llm import tokenizing
from arbordex.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from arbordex.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS

FRAGMENTS = [
    *"axZ19'st.,;!<|> \n\t\r\x1c\u0085\u00a0\u1680\u2003\u3000é\u0301Σの😀",
    *["  ", "'ll", " the", "x\n", "<|endoftext|>", "<|startoftext|>"],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text() | st.none()
parametrize_tokenizers = pytest.mark.parametrize(
    "name", [BYTE_TOKENIZER, WORD_TOKENIZER]
)


@cache
def loaded(name):
    definition = Path(resolve_tokenizer_path(name)).read_text()
    return Encoder(definition), Tokenizer.from_str(definition)


def assert_same_ids(encoder, reference_tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@parametrize_tokenizers
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, max_size=5))
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    encoder, reference_tokenizer = loaded(name)
    assert encoder.is_piecewise
    assert_same_ids(encoder, reference_tokenizer, texts)


@parametrize_tokenizers
def test_cache_eviction_does_not_change_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 300)
    for text in 2 * EDGE_CASE_TEXTS:
        assert_same_ids(*loaded(name), [text, text])


def test_unsupported_tokenizer_falls_back_to_full_text_encoding(byte_tokenizer):
    definition = json.loads(Path(byte_tokenizer).read_text())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(definition))
    assert not encoder.is_piecewise
    assert_same_ids(
        encoder, Tokenizer.from_str(json.dumps(definition)), EDGE_CASE_TEXTS
    )


def test_appends_end_id_to_every_text():
    encoder, _ = loaded(BYTE_TOKENIZER)
    ids, offsets = encoder.encode(pa.array([None, "", "a b"]), end_id=7)
    assert np.diff(offsets).tolist() == [1, 1, 3]
    assert ids[offsets[1:] - 1].tolist() == [7, 7, 7]
