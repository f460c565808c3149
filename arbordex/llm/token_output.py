"""Writes a corpus as one ordered stream of token ids in plane files, and reads it back.

    LOCATION/range-00007-0000-<attempt>.planes    see `plane_files`
    LOCATION/manifest/                            Parquet: file name, first doc_id and counts

Texts are range-partitioned by doc_id in one shuffle, and each task encodes and writes its
partition. A file is part of the output only if the manifest lists it. Each task attempt uses unique
file names and the manifest is written last, so a lost executor at worst leaves orphan files.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from arbordex.llm.batches import (
    Batches,
    to_binary_column,
    iter_bounded_slices,
    lengths_to_offsets,
    iter_text_slices,
)
from arbordex.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from arbordex.llm.tokenizing import ENCODING_BYTES, Encoder, make_encoder_factory
from arbordex.session import task_count
from arbordex.storage import filesystem
from arbordex.storage.workspace import materialize

_MANIFEST = "manifest"
_WRITTEN_FILES_SCHEMA = (
    "file string, first_doc_id bigint, number bigint, n_ids bigint, n_documents bigint"
)
_STORED_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    documents: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 1 << 16,
    plane_bits: int = 8,
    file_ids: int = 1 << 27,
) -> None:
    """Tokenize `documents` (doc_id, text) and write the token ids in ascending doc_id order.

    `end_id` is appended to every document, so a null or empty text produces only that id. A task
    rolls over to a new file after writing `file_ids` ids, but never splits a document across files.
    Rows with duplicate doc_ids are all written, ordered by text. Rows with a null doc_id cannot be
    ordered and are dropped. Empty input produces an empty manifest. `location` must not contain
    previous output and must be accessible to both Spark and PyArrow (a shared mount, HDFS, S3 or
    GCS).
    """
    spark = documents.sparkSession
    manifest_path = filesystem.join_path(location, _MANIFEST)
    if filesystem.glob(spark, filesystem.escape_glob(manifest_path)):
        raise FileExistsError(manifest_path)
    write_range = partial(
        _write_range,
        folder_uri=filesystem.full_uri(spark, location),
        encoder=make_encoder_factory(spark, tokenizer_path),
        end_id=end_id,
        layout=PlaneLayout(block_ids, 4, plane_bits),
        file_ids=file_ids,
    )
    filesystem.make_folder(spark, location)
    files = materialize(
        documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))
        .filter(col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_range, _WRITTEN_FILES_SCHEMA)
    )
    # An unpartitioned window is safe here because there is only one row per file.
    cumulative_ids = F.sum("n_ids").over(Window.orderBy("number"))
    start = (cumulative_ids - col("n_ids")).alias("start")
    files.select("file", "first_doc_id", start, "n_ids", "n_documents").write.parquet(
        manifest_path
    )


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read stored documents as doc_id, start (stream offset), n_tokens and ids (packed uint32)."""
    files = spark.read.parquet(
        filesystem.escape_glob(filesystem.join_path(location, _MANIFEST))
    )
    read_files = partial(_read_files, folder_uri=filesystem.full_uri(spark, location))
    n_partitions = max(1, min(files.count(), task_count(spark)))
    return files.repartition(n_partitions).mapInArrow(
        read_files, _STORED_DOCUMENTS_SCHEMA
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _encode_batches(
    batches: Batches, encoder: Encoder, end_id: int
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes=ENCODING_BYTES):
            ids, offsets = encoder.encode(batch["text"][row_slice], end_id)
            yield batch["doc_id"][row_slice].to_numpy(), np.diff(offsets), ids


def _write_range(
    batches: Batches,
    folder_uri: str,
    encoder: Callable[[], Encoder],
    end_id: int,
    layout: PlaneLayout,
    file_ids: int,
) -> Batches:
    fs, folder = _resolve_filesystem(folder_uri)
    max_token_id = max(encoder().vocabulary_size - 1, end_id, 1)
    layout = replace(layout, id_bytes=(max_token_id.bit_length() + 7) // 8)
    partition_id = TaskContext.get().partitionId()
    chunks = _encode_batches(batches, encoder(), end_id)
    for file_index, first_chunk in enumerate(chunks):
        file_name = (
            f"range-{partition_id:05d}-{file_index:04d}-{uuid.uuid4().hex}.planes"
        )
        with fs.open_output_stream(f"{folder}/{file_name}", compression=None) as stream:
            writer = PlaneWriter(stream, layout)
            for chunk in chain([first_chunk], chunks):
                writer.append(*chunk)
                if writer.n_ids >= file_ids:
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "file": [file_name],
                "first_doc_id": first_chunk[0][:1],
                "number": [(partition_id << 32) + file_index],
                "n_ids": [writer.n_ids],
                "n_documents": [writer.n_documents],
            }
        )


def _read_files(batches: Batches, folder_uri: str) -> Batches:
    fs, folder = _resolve_filesystem(folder_uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{folder}/{entry['file']}") as stream:
            reader = PlaneReader(stream)
            offsets = lengths_to_offsets(reader.lengths)
            for row_slice in iter_bounded_slices(4 * reader.lengths):
                ids = reader.read(offsets[row_slice.start], offsets[row_slice.stop])
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[row_slice],
                        "start": entry["start"] + offsets[row_slice],
                        "n_tokens": reader.lengths[row_slice],
                        "ids": to_binary_column(
                            ids, lengths_to_offsets(reader.lengths[row_slice])
                        ),
                    }
                )
