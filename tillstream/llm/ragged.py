"""Ragged arrays stored as flat ``values`` and ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    offsets = sizes_to_offsets(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def run_slices(values: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal values."""
    return starmap(slice, pairwise([*run_starts(values).tolist(), len(values)]))


def chunk_slices(sizes: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield consecutive slices of lists totalling at most ``max_values`` values; a larger list gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def from_binary(column: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column without nulls to ``(values, offsets)``, reading its bytes as ``dtype``."""
    large_binary = column.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to a binary column holding the bytes of each list."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
