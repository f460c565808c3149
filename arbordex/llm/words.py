"""Splits batches of text into 64-bit word hashes without creating a Python object per word.

Words are delimited by ASCII whitespace: the space and U+0009 to U+000D.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from arbordex.llm.batches import flatten_binary_column

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C13)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values in place using the SplitMix64 finalizer."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """The hash and byte length of every word, with row offsets that group the words by text."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Split texts into words. Null texts are treated as empty."""
        data, text_offsets = flatten_binary_column(texts)
        is_word_byte = ~is_whitespace(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
        return cls(
            _hash_words(data, starts, lengths),
            lengths,
            np.searchsorted(starts, text_offsets),
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the `size`-gram starting at each word, and a mask of complete ones."""
        counts = np.diff(self.offsets)
        remaining = np.repeat(self.offsets[1:], counts) - np.arange(len(self.hashes))
        ngram_hashes = self.hashes.copy()
        for step in range(1, size):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes[:-step] += self.hashes[step:] * (remaining[:-step] > step)
        return mix64(ngram_hashes), remaining >= size


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words in vectorized eight-byte steps, falling back to xxHash for the few long words."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    first_bytes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_bytes + lengths.astype(np.uint64) * _HASH_MULTIPLIER)
    for offset in range(8, _MAX_VECTORIZED_WORD_BYTES, 8):
        active = np.flatnonzero(lengths > offset)
        mask = _LOW_BYTE_MASKS[np.minimum(lengths[active] - offset, 8)]
        hashes[active] = mix64(
            hashes[active] ^ (uint64_view[starts[active] + offset] & mask)
        )
    for i in np.flatnonzero(lengths > _MAX_VECTORIZED_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes
