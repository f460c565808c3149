"""Builds each document's shingle set, pruned to the shingles it shares with other documents.

Documents are hash-partitioned into blocks of bounded size. Each block emits partial counts for its
distinct shingles and receives the global counts of those that occur more than once. A shingle that
appears in every document therefore costs one entry per block, and no stage holds its posting list.
Entries are shuffled as packed arrays, at about four bytes each, which makes it affordable to count
all shingles.

Shingles are 64-bit hashes, counted by a truncated hash called a *slot*. A rare slot collision only
inflates their counts, which costs time but never causes a missed match.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64, zeroifnull

from arbordex.llm.batches import (
    to_binary_column,
    count_per_row,
    distinct_per_row,
    flatten_binary_column,
    to_list_column,
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_text_slices,
    with_memory_released,
)
from arbordex.llm.words import Words
from arbordex.session import task_count

BLOCK_BYTES = 8 << 20

_MIN_BLOCK_BYTES = 1 << 18
_ROW_BYTES = 64
_HASHING_BYTES = 1 << 19
_SLOT_BITS = 32
_COUNTS_SCHEMA = "bucket bigint, block bigint, slots binary, counts binary"
_SETS_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, shared array<bigint>"


def build_shingle_sets(
    documents: DataFrame,
    shingle_words: int,
    min_percent: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (doc_id, n_shingles, digest, shared) for each (doc_id, text) row with a non-null id.

    Identical sets have the same 128-bit digest; an empty set has a null digest. `shared` lists the
    shingles that also occur in other documents, in a global order of ascending frequency. It is
    empty if they make up less than `min_percent` of the set, since the document then cannot reach
    that similarity threshold. It may also be empty in all but one of the rows that share a digest.
    """
    texts = documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    texts = texts.filter(col("doc_id").isNotNull())
    row_bytes = zeroifnull(octet_length("text")) + _ROW_BYTES
    total_bytes = texts.agg(F.sum(row_bytes)).first()[0] or 0
    parallelism = min(
        task_count(documents.sparkSession), total_bytes // _MIN_BLOCK_BYTES
    )
    n_blocks = max(total_bytes // block_bytes + 1, parallelism)
    processor = _BlockProcessor(shingle_words, min_percent, n_buckets=n_blocks)

    blocks = texts.withColumn("block", pmod(xxhash64("doc_id", "text"), lit(n_blocks)))
    global_counts = (
        blocks.groupBy("block")
        .applyInArrow(lambda block: processor.count(block), _COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(lambda bucket: _aggregate_slot_counts(bucket), _COUNTS_SCHEMA)
    )
    # Both groupings of `blocks` reuse the same shuffle.
    return (
        blocks.groupBy("block")
        .cogroup(global_counts.groupBy("block"))
        .applyInArrow(
            lambda block, counts: processor.reduce(block, counts), _SETS_SCHEMA
        )
    )


def extract_shingles(
    texts: pa.Array | pa.ChunkedArray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each ASCII-lowercased text, with row offsets.

    A text with fewer than `size` words yields one shingle of all its words, or none if it has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes, is_shingle = words.windows(size)
    is_shingle[words.offsets[words.offsets < len(hashes)]] = True
    offsets = lengths_to_offsets(count_per_row(is_shingle, words.offsets))
    return distinct_per_row(hashes[is_shingle], offsets)


@dataclass(frozen=True)
class _BlockSets:
    """Per-document set sizes and digests. Shingles are stored only for a set's first occurrence."""

    sizes: np.ndarray
    digests: list[bytes | None]
    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, shingle_words: int) -> "_BlockSets":
        sizes = []
        digests = []
        stored_sizes = []
        sets_by_digest = {}
        for row_slice in iter_text_slices(texts, max_bytes=_HASHING_BYTES):
            shingles, offsets = extract_shingles(texts[row_slice], shingle_words)
            for doc_shingles in np.split(shingles, offsets[1:-1]):
                digest = (
                    xxhash.xxh3_128_digest(doc_shingles) if len(doc_shingles) else None
                )
                sizes.append(len(doc_shingles))
                digests.append(digest)
                stored_sizes.append(
                    0 if digest in sets_by_digest else len(doc_shingles)
                )
                sets_by_digest.setdefault(digest, doc_shingles)
        shingles = np.concatenate(list(sets_by_digest.values()))
        return cls(np.array(sizes), digests, shingles, lengths_to_offsets(stored_sizes))


@dataclass(frozen=True)
class _BlockProcessor:
    """Per-block stages that run before and after the global aggregation of shingle counts."""

    shingle_words: int
    min_percent: int
    n_buckets: int

    @with_memory_released
    def count(self, block: pa.Table) -> pa.Table:
        sets = _BlockSets.of(block["text"], self.shingle_words)
        keys, counts = np.unique(self._places(sets.shingles), return_counts=True)
        buckets, bucket_sizes = np.unique(keys >> _SLOT_BITS, return_counts=True)
        offsets = lengths_to_offsets(bucket_sizes)
        return pa.table(
            {
                "bucket": buckets,
                "block": pa.repeat(block["block"][0], len(buckets)),
                "slots": to_binary_column(keys.astype(np.uint32), offsets),
                "counts": to_binary_column(
                    _saturating_cast(counts, np.uint16), offsets
                ),
            }
        )

    @with_memory_released
    def reduce(self, block: pa.Table, global_counts: pa.Table) -> pa.Table:
        sets = _BlockSets.of(block["text"], self.shingle_words)
        totals = self._totals(sets.shingles, global_counts.sort_by("bucket"))
        n_shared = count_per_row(totals > 1, sets.offsets)
        is_candidate = 100 * n_shared >= self.min_percent * sets.sizes
        keep_mask = (totals > 1) & np.repeat(is_candidate, np.diff(sets.offsets))
        offsets = lengths_to_offsets(n_shared * is_candidate)
        # The sort is stable, so shingles with equal frequency stay in hash order.
        frequency_order = np.argsort(
            (offsets_to_row_indices(offsets) << 32) + totals[keep_mask], kind="stable"
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_shingles": sets.sizes,
                "digest": pa.array(sets.digests, pa.binary()),
                "shared": to_list_column(
                    sets.shingles[keep_mask][frequency_order].view(np.int64), offsets
                ),
            }
        )

    def _places(self, shingles: np.ndarray) -> np.ndarray:
        """Return each shingle's aggregation key: bucket in the high 32 bits, slot in the low 32."""
        return (shingles // np.uint64(-(-(1 << _SLOT_BITS) // self.n_buckets))).view(
            np.int64
        )

    def _totals(self, shingles: np.ndarray, global_counts: pa.Table) -> np.ndarray:
        slots, offsets = flatten_binary_column(global_counts["slots"], np.uint32)
        totals, _ = flatten_binary_column(global_counts["counts"], np.uint32)
        shared_keys = (
            np.repeat(global_counts["bucket"].to_numpy(), np.diff(offsets))
            << _SLOT_BITS
        ) + slots
        indices = pc.index_in(
            pa.array(self._places(shingles)), pa.array(shared_keys, pa.int64())
        )
        return np.append(totals, np.uint32(1))[
            indices.fill_null(len(totals)).to_numpy()
        ]


def _aggregate_slot_counts(bucket: pa.Table) -> pa.Table:
    """Sum partial counts by slot and return, per block, the slots and totals that exceed one."""
    slots, offsets = flatten_binary_column(bucket["slots"], np.uint32)
    counts, _ = flatten_binary_column(bucket["counts"], np.uint16)
    codes = pa.array(slots).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, counts)[codes]
    is_shared = totals > 1
    n_shared = count_per_row(is_shared, offsets)
    global_counts = {
        "bucket": bucket["bucket"],
        "block": bucket["block"],
        "slots": to_binary_column(slots[is_shared], lengths_to_offsets(n_shared)),
        "counts": to_binary_column(
            _saturating_cast(totals[is_shared], np.uint32), lengths_to_offsets(n_shared)
        ),
    }
    return pa.table(global_counts).filter(n_shared > 0)


def _saturating_cast(counts: np.ndarray, dtype) -> np.ndarray:
    """Cast counts to `dtype`, clamping at its maximum. Clamping only affects shingle order."""
    return np.minimum(counts, np.iinfo(dtype).max).astype(dtype)
