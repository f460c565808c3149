"""File format that stores token IDs as compressed bit or byte planes, readable without Spark.

    chunks           one zstandard frame per plane (lowest first) for each block of `block_ids` IDs
    chunk index      int64: byte offset of each frame, followed by the end offset of the last frame
    document index   int64 pairs: doc_id and token count, in storage order
    trailer          magic, block_ids, id_bytes, plane_bits, token count, document count

All numbers are little-endian, and only the last block in a file may be partial. A plane holds the
same byte or bit position of every ID in a block. Frequent tokens have small IDs, so the high-order
planes are nearly constant and compress much better separately than interleaved with the rest.
"""

import struct
from dataclasses import astuple, dataclass
from typing import BinaryIO

import numpy as np
import zstandard

_MAGIC = b"TOKPLN01"
_TRAILER = "<8sIBBqq"
_TRAILER_BYTES = struct.calcsize(_TRAILER)


@dataclass(frozen=True)
class PlaneLayout:
    """Block and plane layout of a file. `plane_bits` is 8 for byte planes and 1 for bit planes."""

    block_ids: int
    id_bytes: int
    plane_bits: int

    def __post_init__(self):
        if (
            self.block_ids < 1
            or self.id_bytes not in range(1, 5)
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(f"not a valid layout: {self}")

    @property
    def n_planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> np.ndarray:
        """Transpose a block of token IDs into one row of bytes per plane."""
        if int(ids.max()) >> 8 * self.id_bytes:
            raise ValueError(f"id {ids.max()} does not fit in {self.id_bytes} bytes")
        planes = (
            ids.astype("<u4").view(np.uint8).reshape(-1, 4).T[: self.id_bytes].copy()
        )
        if self.plane_bits == 8:
            return planes
        return np.array(
            [np.packbits(plane & (1 << bit)) for plane in planes for bit in range(8)]
        )

    def from_planes(self, planes: list[bytes], n_ids: int) -> np.ndarray:
        """Reconstruct token IDs from the planes produced by `to_planes`."""
        ids = np.zeros(n_ids, "<u4")
        for plane_index, plane in enumerate(planes):
            values = np.frombuffer(plane, np.uint8)
            if self.plane_bits == 1:
                values = np.unpackbits(values, count=n_ids)
            ids |= values.astype("<u4") << (plane_index * self.plane_bits)
        return ids


class PlaneWriter:
    """Streaming document writer that buffers at most one block plus the two indexes."""

    def __init__(self, stream: BinaryIO, layout: PlaneLayout, level: int = 3):
        self.n_ids = 0
        self.n_documents = 0
        self._stream = stream
        self._layout = layout
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = np.empty(0, "<u4")
        self._frame_offsets = [0]
        self._document_index = bytearray()

    def append(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents whose token IDs are concatenated in `ids`."""
        self._document_index += (
            np.column_stack([doc_ids, lengths]).astype("<i8").tobytes()
        )
        self.n_documents += len(doc_ids)
        self.n_ids += len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write the indexes and the trailer."""
        if len(self._pending):
            self._write_block()
        self._stream.write(np.array(self._frame_offsets, "<i8").tobytes())
        self._stream.write(self._document_index)
        counts = self.n_ids, self.n_documents
        self._stream.write(
            struct.pack(_TRAILER, _MAGIC, *astuple(self._layout), *counts)
        )

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._layout.block_ids])
        for plane in self._layout.to_planes(block):
            frame = self._compressor.compress(plane)
            self._stream.write(frame)
            self._frame_offsets.append(self._frame_offsets[-1] + len(frame))


class PlaneReader:
    """Random-access reader for token IDs. `doc_ids` and `lengths` expose the document index."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        trailer_offset = stream.seek(0, 2) - _TRAILER_BYTES
        trailer = self._bytes(max(trailer_offset, 0), _TRAILER_BYTES)
        if trailer_offset < 0 or not trailer.startswith(_MAGIC):
            raise ValueError("not a complete token plane file")
        _, *layout, self.n_ids, n_documents = struct.unpack(_TRAILER, trailer)
        self.layout = PlaneLayout(*layout)
        n_offsets = -(-self.n_ids // self.layout.block_ids) * self.layout.n_planes + 1
        index_bytes = 8 * (n_offsets + 2 * n_documents)
        indexes = np.frombuffer(
            self._bytes(trailer_offset - index_bytes, index_bytes), "<i8"
        )
        self._frame_offsets = indexes[:n_offsets].tolist()
        self.doc_ids, self.lengths = indexes[n_offsets:].reshape(-1, 2).T
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token IDs at positions [start, end), decompressing only the chunks needed."""
        if not 0 <= start <= end <= self.n_ids:
            raise IndexError(f"the file has {self.n_ids} ids, not {start} to {end}")
        block_size = self.layout.block_ids
        blocks = [
            self._block(index)
            for index in range(start // block_size, -(-end // block_size))
        ]
        offset = start % block_size
        return np.concatenate([np.empty(0, "<u4"), *blocks])[
            offset : offset + end - start
        ]

    def _block(self, index: int) -> np.ndarray:
        layout = self.layout
        offsets = self._frame_offsets[
            index * layout.n_planes : (index + 1) * layout.n_planes + 1
        ]
        chunk = self._bytes(offsets[0], offsets[-1] - offsets[0])
        planes = [
            self._decompressor.decompress(chunk[start - offsets[0] : end - offsets[0]])
            for start, end in zip(offsets, offsets[1:])
        ]
        n_ids = min(layout.block_ids, self.n_ids - index * layout.block_ids)
        return layout.from_planes(planes, n_ids)

    def _bytes(self, offset: int, n_bytes: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(n_bytes)
