"""NumPy helpers for ragged arrays, in which group i is `values[offsets[i]:offsets[i + 1]]`."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def bounds_of(sizes) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)


def concat_ranges(starts, sizes) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each (start, size) pair."""
    offsets = bounds_of(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each group of integers or booleans. Empty groups sum to 0."""
    return np.diff(bounds_of(values)[offsets])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def slice_by_weight(weights, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose weight, excluding the last element, is at most `limit`."""
    starts = np.flatnonzero(run_starts(bounds_of(weights)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Convert the groups to an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each group as a binary value, which Spark copies in bulk rather than per element."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(blobs: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Decode the output of `to_binary_array` into a flat NumPy array."""
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)


def to_row_keys(rows: np.ndarray) -> pa.Array:
    """Encode each row of an int32 matrix as a binary key that Arrow can hash and compare."""
    data = pa.py_buffer(np.ascontiguousarray(rows, np.int32).ravel())
    return pa.Array.from_buffers(pa.binary(4 * rows.shape[1]), len(rows), [None, data])


def factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Dictionary-encode the rows of an int32 matrix, with codes from 0 in first-seen order."""
    return to_row_keys(rows).dictionary_encode().indices.to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers that mixes all their bits."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combined_hash(first: np.ndarray, *others) -> np.ndarray:
    """Compute an element-wise, order-sensitive 64-bit hash of integer arrays or scalars."""
    combined = first.astype(np.uint64)
    for other in others:
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += np.asarray(other).astype(np.uint64, copy=False)
    return mix64(combined)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span `data[start:end]`. Spans must be non-empty."""
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return combined_hash(
            uint64_view[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip"),
            remaining,
        )

    hashes = hash_chunks(starts, lengths := ends - starts)
    long_span_ids = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_span_ids] - 1) // 8
    span_ids = np.repeat(long_span_ids, extra_chunk_counts)
    offsets = 8 * concat_ranges(1, extra_chunk_counts)
    np.add.at(
        hashes,
        span_ids,
        hash_chunks(starts[span_ids] + offsets, lengths[span_ids] - offsets),
    )
    return hashes
