"""Packs tokenized documents into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with a gap (remaining capacity) of g tokens. Each piece is
assigned so as to minimize the sum of N(g) squared (Csirik et al., "On the Sum-of-Squares Algorithm
for Bin Packing"). This fills a sequence exactly where possible and otherwise keeps gap sizes varied,
so that later pieces can fit exactly. Since all pieces are known in advance, they are processed
longest first, and a new sequence is opened only when a piece fits in no open one.

Pieces are hash-partitioned into groups that are packed independently. Each group adds about half a
sequence of padding, and a task tracks the gaps of only one group at a time.
"""

from collections import defaultdict
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from arbordex.llm.batches import (
    Batches,
    to_binary_column,
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_text_slices,
)
from arbordex.llm.tokenizing import ENCODING_BYTES, Encoder, make_encoder_factory
from arbordex.session import task_count

DOCUMENTS_PER_GROUP = 8192

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Run `split_into_pieces` and `pack_pieces`, returning each piece's token ids and position."""
    pieces = split_into_pieces(documents, tokenizer, end_id, capacity)
    return pack_pieces(pieces, capacity, compute_group_count(documents))


def compute_group_count(
    documents: DataFrame, documents_per_group: int = DOCUMENTS_PER_GROUP
) -> int:
    """Return the number of packing groups. Each document has at most one piece below capacity."""
    return documents.count() // documents_per_group + 1


def split_into_pieces(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize `documents` (doc_id, text) and split them into pieces of at most `capacity` tokens.

    Returns doc_id, piece (0-based), start (token offset within the document), length and ids (as
    little-endian uint32 bytes). `end_id` is appended to every document, so a null or empty text
    yields one piece with only that token. Every row is a separate document, even if its doc_id is
    null or duplicated.
    """
    encoder = make_encoder_factory(documents.sparkSession, tokenizer)
    texts = documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    return texts.mapInArrow(
        partial(_split_batches, encoder=encoder, end_id=end_id, size=capacity),
        _PIECES_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int, groups: int) -> DataFrame:
    """Assign each of `pieces` (doc_id, piece, length) a sequence_id and a contiguous offset in it.

    Existing sequence_id and offset columns are replaced, and all others are preserved. Pieces of
    equal length are ordered by doc_id and piece, and ties between gaps go to the tightest fit, so
    the result does not depend on the input partitioning. Empty input produces no sequences.
    """
    input_pieces = pieces.drop("sequence_id", "offset")
    output_schema = (
        StructType(list(input_pieces.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    # Until packing, sequence_id holds the group id, which is also the group's first sequence id.
    group_id = pmod(xxhash64("doc_id", "piece", "length"), lit(groups))
    return (
        input_pieces.withColumn("sequence_id", group_id)
        .repartition(min(groups, task_count(pieces.sparkSession)), "sequence_id")
        .sortWithinPartitions("sequence_id", desc("length"), "doc_id", "piece")
        .mapInArrow(
            partial(_pack_batches, capacity=capacity, groups=groups), output_schema
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ids, plus doc_ids and offsets for attention masks."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces)
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            token_ids.alias("ids"),
        )
    )


class SumOfSquaresPacker:
    """Bin packer for one group, tracking open sequences by remaining capacity."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.n_sequences = 0
        self._counts = np.zeros(capacity + 1, np.int64)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return (sequence index, offset)."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece of {length} ids does not suit sequences of {self.capacity}"
            )
        gaps = np.flatnonzero(self._counts[length:] > 0) + length
        if len(gaps):
            # Moving a sequence from gap g to gap h changes the sum by 2 * (N(h) - N(g) + 1), and by
            # one less if h is 0, as full sequences are not counted. Ties go to the smallest h.
            gap = int(gaps[np.argmin(self._counts[gaps - length] - self._counts[gaps])])
            sequence_index = self._sequences[gap].pop()
            self._counts[gap] -= 1
        else:
            gap = self.capacity
            sequence_index = self.n_sequences
            self.n_sequences += 1
        if gap > length:
            self._sequences[gap - length].append(sequence_index)
            self._counts[gap - length] += 1
        return sequence_index, self.capacity - gap


def _split_batches(
    batches: Batches, encoder: Callable[[], Encoder], end_id: int, size: int
) -> Batches:
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"], max_bytes=ENCODING_BYTES):
            token_ids, token_offsets = encoder().encode(
                batch["text"][text_slice], end_id
            )
            n_tokens = np.diff(token_offsets)
            piece_offsets = lengths_to_offsets(-(-n_tokens // size))
            doc_indices = offsets_to_row_indices(piece_offsets)
            piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
            lengths = np.minimum(size, n_tokens[doc_indices] - piece_indices * size)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][text_slice].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * size,
                    "length": lengths,
                    "ids": to_binary_column(
                        token_ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
                    ),
                }
            )


def _pack_batches(batches: Batches, capacity: int, groups: int) -> Batches:
    current_group_id = packer = None
    for batch in batches:
        sequence_ids, offsets = [], []
        for group_id, length in zip(
            batch["sequence_id"].to_pylist(), batch["length"].to_pylist()
        ):
            if group_id != current_group_id:
                current_group_id = group_id
                packer = SumOfSquaresPacker(capacity)
            sequence_index, offset = packer.place(length)
            sequence_ids.append(sequence_index * groups + group_id)
            offsets.append(offset)
        yield (
            batch.drop_columns("sequence_id")
            .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
            .append_column("offset", pa.array(offsets, pa.int64()))
        )
