"""Tokenizes text with a `tokenizers` file, caching the ids of distinct words on each worker.

BPE tokenizers of the GPT-2 and CLIP families never merge across word boundaries, so text split at
those boundaries can be encoded piece by piece with identical results. Most pieces in a corpus are
repeats, whose ids are served from the cache. Other tokenizers encode each text without splitting.
"""

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from arbordex.llm.batches import (
    to_binary_column,
    flatten_binary_column,
    to_list_column,
    lengths_to_offsets,
    iter_text_slices,
    with_memory_released,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ENCODING_BYTES = 4 << 20

_MEMORY_BYTES = 48 << 20
_LIBRARY_CALL_BYTES = 2048
_CLAUSE_PUNCTUATION = b".,;:!?"
# This string contains a split point, so it never occurs within a piece and is a safe delimiter.
_SEPARATOR = "x\n"
# The pre-tokenizer split pattern used to detect CLIP tokenizer files.
_CLIP_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PIECEWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class Encoder:
    """Batch encoder that produces the ids of `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, definition: str, specials_as_text: bool = False):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self.is_piecewise = _is_piecewise(json.loads(definition))
        if self.is_piecewise:
            self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._memory: list[tuple[pa.Array, pa.ListArray]] = []

    @with_memory_released
    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat uint32 ids and row offsets, with `end_id` after each text if given.

        Null texts are treated as empty.
        """
        ids, offsets = (
            self._piecewise(texts) if self.is_piecewise else self._whole(texts)
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._call_library(text or "") for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )

    def _piecewise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_binary_column(texts)
        is_split_point = _safe_split_mask(data)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        pieces = to_binary_column(data, split_points).dictionary_encode()
        ids = self._recall(pieces.dictionary).take(pieces.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(split_points, text_offsets)]
        return ids.values.to_numpy(), offsets.astype(np.int64)

    def _recall(self, pieces: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct pieces, encoding and caching any cache misses."""
        while (
            sum(cached.nbytes + ids.nbytes for cached, ids in self._memory)
            > _MEMORY_BYTES
        ):
            # Frequent pieces tend to be cached early, so evict the newest entries.
            del self._memory[3 * len(self._memory) // 4 :]
        # Keep the cache in its original chunks to avoid copying all of it.
        cached_pieces = pa.chunked_array(
            [cached for cached, _ in self._memory], pa.binary()
        )
        cached_ids = pa.chunked_array(
            [ids for _, ids in self._memory], pa.list_(pa.uint32())
        )
        input_indices = pc.index_in(cached_pieces, pieces)
        hit_ids = cached_ids.filter(input_indices.is_valid())
        take_indices = np.full(len(pieces), -1)
        take_indices[input_indices.drop_null().to_numpy()] = np.arange(len(hit_ids))
        miss_indices = np.flatnonzero(take_indices < 0)
        take_indices[miss_indices] = len(hit_ids) + np.arange(len(miss_indices))
        new_pieces = pieces.take(miss_indices)
        new_ids = self._encode_pieces(new_pieces)
        if len(new_pieces):
            self._memory.append((new_pieces, new_ids))
        return pa.concat_arrays([*hit_ids.chunks, new_ids]).take(take_indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        delimited = [
            piece.decode(errors="replace") + _SEPARATOR for piece in pieces.to_pylist()
        ]
        slices = iter_text_slices(pieces, max_bytes=_LIBRARY_CALL_BYTES)
        id_chunks = (
            self._call_library("".join(delimited[piece_slice]))
            for piece_slice in slices
        )
        ids = np.fromiter(chain.from_iterable(id_chunks), np.uint32)
        sep_indices = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        return to_list_column(
            np.delete(ids, sep_indices),
            np.append(0, sep_indices - np.arange(len(sep_indices))),
        )

    def _call_library(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def make_encoder_factory(
    spark: SparkSession, path: str, specials_as_text: bool = False
) -> Callable[[], Encoder]:
    """Return a factory that lazily creates one `Encoder` per worker for the tokenizer at `path`.

    The file (a few megabytes) is read on the driver and broadcast. Python workers retain broadcast
    values across tasks, so the encoder and its cache are reused too.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"], specials_as_text)
        return state["encoder"]

    return get_encoder


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte positions where whitespace starts or punctuation follows a letter."""
    previous, current = data[:-1], data[1:]
    after_non_space = previous > 0x20
    # Non-ASCII whitespace in UTF-8 is two bytes with lead byte C2, or three with lead byte E1-E3.
    after_non_space[1:] &= data[:-2] != 0xC2
    after_non_space[2:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    lowercased = previous | 0x20
    after_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_punctuation = np.zeros(len(current), bool)
    for punctuation_byte in _CLAUSE_PUNCTUATION:
        is_punctuation |= current == punctuation_byte
    is_space = (current == ord(" ")) | (current == ord("\n"))
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = (after_non_space & is_space) | (
        after_letter & is_punctuation
    )
    return is_split_point


def _is_piecewise(definition: dict) -> bool:
    """Return whether the tokenizer encodes each side of a safe split point independently."""

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return [] if component is None else component.get(key, [component])

    match get_steps(definition["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            has_compatible_splits = True
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            has_compatible_splits = pattern == _CLIP_PATTERN
        case _:
            has_compatible_splits = False
    normalizers = get_steps(definition["normalizer"], "normalizers")
    return (
        has_compatible_splits
        and not definition["model"].get("dropout")
        and all(normalizer in _PIECEWISE_NORMALIZERS for normalizer in normalizers)
        and all(map(_is_split_safe_token, definition["added_tokens"]))
    )


def _is_split_safe_token(added_token: dict) -> bool:
    content = added_token["content"]
    is_bracketed = content.startswith("<") and content.endswith(">")
    is_context_sensitive = any(
        added_token[flag] for flag in ("lstrip", "rstrip", "single_word")
    )
    has_split_point = _safe_split_mask(np.frombuffer(content.encode(), np.uint8)).any()
    return is_bracketed and not is_context_sensitive and not has_split_point
