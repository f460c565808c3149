"""Tests that packing follows the sum-of-squares heuristic and places every token exactly once."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from arbordex.llm import packing
from arbordex.llm.packing import SumOfSquaresPacker
from tests.helpers import collect_multiset
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_clashing_columns,
)


def sum_of_squares(gaps):
    return sum(count**2 for gap, count in Counter(gaps).items() if gap)


def assert_gapless(placements, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=80))
def test_placement_minimizes_sum_of_squares(lengths):
    packer, gaps = SumOfSquaresPacker(12), []
    for length in lengths:
        candidates = [
            (sum_of_squares([*gaps[:i], gap - length, *gaps[i + 1 :]]), gap)
            for i, gap in enumerate(gaps)
            if gap >= length
        ]
        sequence_id, offset = packer.place(length)
        if not candidates:
            gaps.append(12)
        assert offset == 12 - gaps[sequence_id]
        gaps[sequence_id] -= length
        assert not candidates or (sum_of_squares(gaps), 12 - offset) == min(candidates)


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="does not suit"):
        SumOfSquaresPacker(8).place(9)


def test_packed_sequences_preserve_all_documents(spark, word_tokenizer):
    rng = random.Random(2)
    texts = EDGE_CASE_TEXTS + ["a " * 63, "a " * 64, "a " * 127]
    texts += [" ".join(generate_words(rng, n)) for n in (*range(40), 20_000)]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    documents = with_clashing_columns(documents, "piece", "sequence_id", "offset")
    packed = packing.pack_documents(documents, word_tokenizer, end_id=1, capacity=64)
    placements = packed.collect()

    reference_tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for piece, start in enumerate(range(0, len(ids), 64)):
            piece_tokens = ids[start : start + 64]
            expected[
                doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()
            ] += 1
    assert Counter(tuple(row)[:5] for row in placements) == expected
    assert_gapless(placements, 64)

    assembled = packing.assemble_sequences(
        spark.createDataFrame(placements, packed.schema)
    )
    sequences = {row.sequence_id: row for row in assembled.collect()}
    for row in placements:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


@pytest.mark.parametrize("length", ["1 + pmod(hash(id), 300)", "32"])
def test_packing_is_near_optimal_and_independent_of_partitioning(spark, length):
    pieces = spark.range(6000).selectExpr(
        "id AS doc_id", "0 AS piece", f"{length} AS length"
    )
    packed = packing.pack_pieces(pieces, capacity=512, groups=3)
    sequence_lengths = assert_gapless(packed.collect(), 512)
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 512 + 3
    assert collect_multiset(packed) == collect_multiset(
        packing.pack_pieces(pieces.repartition(5), capacity=512, groups=3)
    )


def test_empty_input_returns_no_sequences(spark, word_tokenizer):
    packed = packing.pack_documents(make_documents(spark, []), word_tokenizer, 1, 64)
    assert packing.assemble_sequences(packed).isEmpty()
