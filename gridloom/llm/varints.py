"""Varint encoding (seven bits per byte) of many short lists of small integers as binary values.

A whole column is encoded at once, so the cost depends on the integers rather than on the number of lists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from gridloom.llm.batches import binary_array, lengths_to_offsets

_LIMITS = 128 ** np.arange(1, 9, dtype=np.int64)


def pack_lists(numbers: np.ndarray, list_offsets: np.ndarray) -> pa.Array:
    """Encode the numbers between consecutive offsets as one binary value. Numbers must be non-negative."""
    byte_offsets = lengths_to_offsets(
        np.searchsorted(_LIMITS, numbers, side="right") + 1
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    remaining = numbers
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining & 127 | has_more * 128
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return binary_array(pa.py_buffer(data), byte_offsets[list_offsets])


def unpack_lists(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary values into a flat array of numbers and the list offsets."""
    values = pa.concat_arrays(packed.cast(pa.large_binary()).chunks)
    _, byte_offsets, data_buffer = values.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64, len(values) + 1)
    data = np.frombuffer(data_buffer, np.uint8, byte_offsets[-1])
    end_positions = np.flatnonzero(data < 128)
    numbers = data[end_positions].astype(np.int64)
    lengths = np.diff(end_positions, prepend=-1)
    for bytes_read in range(1, lengths.max(initial=0)):
        pending = np.flatnonzero(lengths > bytes_read)
        numbers[pending] = (
            numbers[pending] << 7 | data[end_positions[pending] - bytes_read] & 127
        )
    return numbers, np.searchsorted(end_positions, byte_offsets)
