"""Binary quantization of unit vectors, with hash tables for Hamming distance search.

Codes are the signs of rotated vectors, with the rotation learned by iterative quantization (Gong
and Lazebnik). Search uses multi-index hashing (Norouzi, Punjani and Fleet): codes are split into m
substrings, each with its own hash table. Two codes within Hamming distance r have at least one
substring within distance r / m, so probing every table to that radius finds all matches.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from arbordex.llm.batches import concat_ranges, lengths_to_offsets

_ROTATION_STEPS = 25
_CALIBRATION_QUERIES = 512


@dataclass(frozen=True)
class CodeModel:
    """Binary encoder. The search radius is the k-th nearest code's distance plus `margin` bits."""

    mean: np.ndarray
    projection: np.ndarray
    margin: int

    @classmethod
    def fit(
        cls, vectors: np.ndarray, bits: int, k: int, recall: float, seed: int = 0
    ) -> "CodeModel":
        """Fit `bits` projection directions and the smallest margin meeting `recall` on the sample.

        If `bits` exceeds the dimensionality, several randomly initialized rotations are combined.
        """
        if bits < 64 or bits % 64:
            raise ValueError(f"codes are whole 64-bit words, not {bits} bits")
        rng = np.random.default_rng(seed)
        mean = vectors.mean(axis=0)
        centred = vectors - mean
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -bits:]
        n_rotations = math.ceil(bits / axes.shape[1])
        rotated_axes = [
            axes @ fit_rotation(centred @ axes, rng) for _ in range(n_rotations)
        ]
        model = cls(mean, np.hstack(rotated_axes)[:, :bits], margin=bits)
        return replace(model, margin=model._needed_margin(vectors, k, recall))

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of 64-bit words."""
        return np.packbits((vectors - self.mean) @ self.projection > 0, axis=1).view(
            np.uint64
        )

    def _needed_margin(self, vectors: np.ndarray, k: int, recall: float) -> int:
        if len(vectors) <= k:
            return self.margin
        codes, margins = self.encode(vectors), []
        for query in range(min(len(vectors), _CALIBRATION_QUERIES)):
            similarities = np.delete(vectors @ vectors[query], query)
            distances = np.delete(hamming_distances(codes, codes[query]), query)
            nearest = np.argpartition(-similarities, k - 1)[:k]
            margins.append(distances[nearest] - np.partition(distances, k - 1)[k - 1])
        return max(int(np.quantile(margins, recall, method="higher")), 0)


def fit_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a rotation by alternating sign quantization and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2)).Q
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def hamming_distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from `code` to each of `codes`."""
    distances = np.zeros(len(codes), np.int64)
    for words, word in zip(codes.T, code):
        distances += np.bitwise_count(words ^ word)
    return distances


class MultiIndex:
    """Index with one hash table per code substring, sized for a few codes per bucket."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._bits = 64 * codes.shape[1]
        self._width = min(max(len(codes).bit_length() - 2, 4), 20)
        self._n_tables = math.ceil(self._bits / self._width)
        buckets = self._buckets(codes).ravel()
        self._rows = np.argsort(buckets, kind="stable") // self._n_tables
        self._sizes = np.bincount(buckets, minlength=self._n_tables << self._width)
        self._starts = lengths_to_offsets(self._sizes)
        # A probe that flips f bits in table t is needed when radius >= f * m + t.
        tables, flip_masks = np.divmod(np.arange(len(self._sizes)), 1 << self._width)
        radii = np.bitwise_count(flip_masks).astype(np.int64) * self._n_tables + tables
        order = np.argsort(radii, kind="stable")
        self._probe_tables = tables[order]
        self._probe_flips = flip_masks[order]
        self._probe_radii = radii[order]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return the row indices of all codes within Hamming distance `radius` of `code`."""
        rows = np.unique(self._probe(self._buckets(code[None])[0], -1, radius))
        return rows[hamming_distances(self._codes[rows], code) <= radius]

    def near(self, code: np.ndarray, k: int, margin: int) -> np.ndarray:
        """Return the row indices of all codes within the k-th nearest distance plus `margin` bits.

        Returns all rows if the index has fewer than k codes.
        """
        if margin >= self._bits:
            return np.arange(len(self._codes))
        query_buckets = self._buckets(code[None])[0]
        rows = distances = np.empty(0, np.int64)
        radius, max_radius = -1, self._bits
        while radius < max_radius:
            prev_radius = radius
            radius = min(max_radius, radius + self._n_tables)
            is_new = np.zeros(len(self._codes), bool)
            is_new[self._probe(query_buckets, prev_radius, radius)] = True
            is_new[rows] = False
            new_rows = np.flatnonzero(is_new)
            rows = np.append(rows, new_rows)
            distances = np.append(
                distances, hamming_distances(self._codes.take(new_rows, axis=0), code)
            )
            if len(rows) >= k:
                max_radius = min(
                    max_radius, np.partition(distances, k - 1)[k - 1] + margin
                )
        return rows[distances <= max_radius]

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return a bucket id per code and table: the table index followed by the substring bits."""
        bits = np.unpackbits(
            codes.view(np.uint8), axis=1, count=self._n_tables * self._width
        )
        substrings = bits.reshape(-1, self._n_tables, self._width) @ (
            1 << np.arange(self._width)
        )
        return substrings + (np.arange(self._n_tables) << self._width)

    def _probe(
        self, query_buckets: np.ndarray, prev_radius: int, radius: int
    ) -> np.ndarray:
        """Probe the buckets for radii in (prev_radius, radius]. Returned row indices may repeat."""
        probes = slice(
            *np.searchsorted(self._probe_radii, [prev_radius, radius], "right")
        )
        buckets = query_buckets[self._probe_tables[probes]] ^ self._probe_flips[probes]
        return self._rows[concat_ranges(self._starts[buckets], self._sizes[buckets])]
