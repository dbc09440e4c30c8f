"""Conversions between Arrow string or list arrays and flat NumPy arrays with offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flat_items(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists to values and offsets. Null lists become empty and null values -1."""
    return lists.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(
        value_lengths(lists)
    )


def as_lists(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat items and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def as_binaries(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from flat bytes and offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the number of items in each list, or the number of bytes in each string."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def slice_by_size(row_sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive row slices. Each may exceed `target_size` by less than its last row."""
    _, starts = np.unique(
        lengths_to_offsets(row_sizes)[:-1] // target_size, return_index=True
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(row_sizes)])
    )
