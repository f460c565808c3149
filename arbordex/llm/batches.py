"""Conversions between Arrow batches and flat NumPy arrays for code that runs in Python workers.

A list or string column is represented as a flat `values` array plus `offsets`: row i is
values[offsets[i]:offsets[i + 1]].
"""

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 << 20
SLICE_ROWS = 10_000


def with_memory_released(step: Callable) -> Callable:
    """Decorate `step` to release unused memory to the operating system after it returns.

    Spark reuses Python workers across stages. Arrow and NumPy allocate from separate memory pools,
    and each pool would otherwise retain its peak allocation.
    """

    @wraps(step)
    def wrapper(*args, **kwargs):
        result = step(*args, **kwargs)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return result

    return wrapper


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of `mask` in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each row, returning the new values and offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], lengths_to_offsets(count_per_row(is_first, offsets))


def flatten_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype="u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column to `dtype` values and offsets, treating nulls as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.cast(pa.large_binary()).combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert `flatten_binary_column`. The JVM copies binary values much faster than arrays."""
    values = np.ascontiguousarray(values)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_binary_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a binary column with one value per row."""
    return to_binary_column(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def to_list_column(values, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rebatch(batches: Batches, batch_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of `batch_size` rows. The last may be smaller but never empty."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= batch_size:
            yield table.slice(0, batch_size)
            table = table.slice(batch_size)
        buffered = table.to_batches() if len(table) else []
    if buffered:
        yield pa.Table.from_batches(buffered)


def iter_bounded_slices(
    sizes: np.ndarray, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield row slices within both limits. A row larger than `max_bytes` gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, **limits: int
) -> Iterator[slice]:
    """Split a text column with `iter_bounded_slices` so memory use is independent of batch size."""
    return iter_bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), **limits
    )


def map_text_slices(
    step: Callable[[pa.Array], pa.Array], texts: pa.Array, **limits: int
) -> pa.Array:
    """Apply a row-wise function to each slice from `iter_text_slices` and concatenate the results."""
    slices = list(iter_text_slices(texts, **limits)) or [slice(0)]
    return pa.concat_arrays([step(texts[row_slice]) for row_slice in slices])
