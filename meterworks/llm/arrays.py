"""Ragged arrays and 64-bit hashing in NumPy.

A ragged array is a flat array plus ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

HASH_PADDING = 8

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of an integer or boolean ragged array. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any of the half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array, which Spark reads as an array column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array, which Spark reads as a struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap a ragged byte array as an Arrow binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary_array(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets of an Arrow binary array with no nulls. Inverse of ``binary_array``."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty byte spans in 8-byte blocks. ``HASH_PADDING`` bytes must follow the last span."""
    blocks = np.ndarray(len(data) - HASH_PADDING + 1, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_tail_blocks = (lengths[long_spans] - 1) // 8
        span = np.repeat(long_spans, n_tail_blocks)
        offset = 8 * concat_ranges(np.ones_like(long_spans), n_tail_blocks)
        tail_blocks = (
            blocks[starts[span] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span] - offset, 8)]
        )
        tail_hashes = mix64(mix64(tail_blocks) + offset.astype(np.uint64))
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_blocks)[:-1]
        )
    return hashes


def hash_runs(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Combine each sliding window of ``window_size`` hashes into one hash."""
    return _rolling_reduce(
        hashes, window_size, lambda left, right: mix64(left * _GOLDEN + right)
    )


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    return _rolling_reduce(values, window_size, np.minimum)


def _rolling_reduce(values: np.ndarray, window_size: int, combine) -> np.ndarray:
    """Reduce sliding windows by doubling their size at each step. The last step may combine overlapping windows."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values
