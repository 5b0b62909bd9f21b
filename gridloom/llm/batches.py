"""Arrow and NumPy helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 4 << 20
ROWS_PER_BATCH = 256
ITEMS_PER_BATCH = 1 << 19


def slice_batches(
    batches: Batches, column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most ``max_bytes`` of ``column`` plus one row, to bound kernel memory usage."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, end in run_boundaries(end_offsets // max_bytes):
            yield batch.slice(start, end - start)


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield each row as a dict, converting list values to NumPy arrays."""

    def to_python(cell: pa.Scalar):
        return (
            cell.values.to_numpy(zero_copy_only=False)
            if isinstance(cell, pa.ListScalar)
            else cell.as_py()
        )

    for batch in batches:
        for cells in zip(*batch.columns):
            yield dict(zip(batch.schema.names, map(to_python, cells)))


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, size_column: str
) -> Iterator[pa.RecordBatch]:
    """Batch rows, flushing when the row count or the total length of ``size_column`` reaches its limit."""
    buffer, total_length = [], 0
    for row in rows:
        buffer.append(row)
        total_length += len(row[size_column])
        if len(buffer) == ROWS_PER_BATCH or total_length >= ITEMS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, total_length = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def run_boundaries(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the half-open index range of each run of equal values."""
    if len(values):
        yield from pairwise(
            [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the given half-open integer ranges into one array."""
    lengths = np.maximum(ends - starts, 0)
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def binary_array(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over a buffer, split at the given byte offsets."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )
