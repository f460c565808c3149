"""Round-trip tests for plane files and the token stream."""

import io
import random

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from arbordex.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from arbordex.llm.token_output import read_token_files, write_token_files
from tests.helpers import settings
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_clashing_columns,
)


def encode_plane_file(ids, layout):
    stream = io.BytesIO()
    writer = PlaneWriter(stream, layout)
    for doc_id, chunk in enumerate(np.array_split(ids, 3)):
        writer.append(np.array([doc_id]), np.array([len(chunk)]), chunk)
    writer.finish()
    return stream


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_bytes", [1, 2, 3, 4])
@pytest.mark.parametrize("n_ids", [0, 1, 100, 1001])
def test_range_reads_return_written_ids(plane_bits, id_bytes, n_ids):
    ids = np.random.default_rng(0).integers(
        0, 1 << 8 * id_bytes, n_ids, dtype=np.uint32
    )
    reader = PlaneReader(encode_plane_file(ids, PlaneLayout(100, id_bytes, plane_bits)))
    assert (reader.doc_ids.tolist(), reader.lengths.sum()) == ([0, 1, 2], n_ids)
    for start, end in [(0, n_ids), (n_ids // 3, n_ids // 2), (n_ids, n_ids)]:
        assert reader.read(start, end).tolist() == ids[start:end].tolist()


def test_planes_compress_better_than_interleaved_ids():
    ids = (np.random.default_rng(0).zipf(1.2, 200_000) % 50_000).astype(np.uint32)
    encoded = encode_plane_file(ids, PlaneLayout(1 << 16, 2, 8)).getvalue()
    assert len(encoded) < len(zstandard.compress(ids.astype("<u2").tobytes(), 3))


def test_id_overflow_and_corrupt_files_raise_errors():
    with pytest.raises(ValueError, match="does not fit"):
        encode_plane_file(np.array([256], np.uint32), PlaneLayout(8, 1, 8))
    encoded = encode_plane_file(
        np.arange(50, dtype=np.uint32), PlaneLayout(64, 1, 8)
    ).getvalue()
    # Deliberately truncate the first file and corrupt a byte in the second.
    with pytest.raises(ValueError, match="not a complete"):
        PlaneReader(io.BytesIO(encoded[:-1]))
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(io.BytesIO(encoded[:20] + b"\xff" + encoded[21:])).read(0, 50)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_stream_contains_documents_in_order(
    spark, tmp_path, byte_tokenizer, plane_bits
):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        " ".join(generate_words(rng, n)) for n in (*range(60), 60_000)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        (900, "same row"),
        (900, "same row"),
        (900, "another text"),
        (None, "no id"),
    ]
    documents = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "start", "file"
    )
    output_path = str(tmp_path / "odd [name]")
    small_task_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
    }
    with settings(spark, small_task_conf):
        write_token_files(
            documents, output_path, byte_tokenizer, 0, 128, plane_bits, file_ids=300
        )

    reference_tokenizer = Tokenizer.from_file(byte_tokenizer)
    expected = []
    start = 0
    for doc_id, text in sorted(rows[:-1]):
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    actual = read_token_files(spark, output_path).collect()
    assert sorted(map(tuple, actual)) == expected
    assert len(list((tmp_path / "odd [name]").glob("*.planes"))) > 8


def test_ignores_orphan_files_from_failed_attempts(spark, tmp_path, byte_tokenizer):
    write_token_files(
        make_documents(spark, ["a", "b"]), str(tmp_path), byte_tokenizer, 0
    )
    (tmp_path / "range-00000-0000-lost.planes").write_bytes(b"cut off on purpose")
    assert read_token_files(spark, str(tmp_path)).count() == 2
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents(spark, ["c"]), str(tmp_path), byte_tokenizer, 0
        )


def test_empty_input_writes_empty_stream(spark, tmp_path, byte_tokenizer):
    write_token_files(make_documents(spark, []), str(tmp_path), byte_tokenizer, 0)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
