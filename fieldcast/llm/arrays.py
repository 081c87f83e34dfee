"""Helpers for ragged data, such as tokenized text, in flat NumPy arrays with lengths or offsets."""

import numpy as np
import pyarrow as pa

# Fibonacci hashing constant (2**64 / golden ratio). It is odd, and its multiples spread over all
# 64 bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent segment index of each flattened element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def bounded_slices(costs: np.ndarray, budget: int) -> list[slice]:
    """Split items into contiguous slices that exceed ``budget`` by at most their last item."""
    starts, lengths = find_equal_runs(lengths_to_offsets(costs)[:-1] // budget)
    return list(map(slice, starts.tolist(), (starts + lengths).tolist()))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy Arrow binary array of the values between consecutive offsets."""
    byte_offsets = offsets.astype(np.int64, copy=False) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.LargeBinaryArray:
    """Copy the given byte ranges, which may overlap, into an Arrow binary array."""
    return to_binary_array(
        data[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer and offsets of ``texts``, which must not contain nulls."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
