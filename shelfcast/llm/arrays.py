"""Helpers for ragged arrays: many short segments stored as one flat array plus start offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment."""
    return np.diff(counts_to_offsets(values)[offsets])


def count_true(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment. Faster than ``segment_sums`` for sparse masks."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    """Return the distinct values of a sorted array."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the stable ``argsort`` of 64-bit integers.

    A direct sort is several times faster, so each value's high bits and its index are packed into one sort key.
    Dropping the low bits leaves at most a few neighbours out of order, which a second pass fixes cheaply.
    """
    if not len(values):
        return np.empty(0, np.int64)
    keys = (values - values.min()).view(np.uint64)
    index_bits = len(values).bit_length()
    dropped_bits = max(0, int(keys.max()).bit_length() + index_bits - 64)
    keys = keys >> dropped_bits << index_bits | np.arange(len(values), dtype=np.uint64)
    keys.sort()
    order = keys.view(np.int64) & ((1 << index_bits) - 1)
    return order[values[order].argsort(kind="stable")] if dropped_bits else order


def dictionary_encode(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each value's dictionary index, and the dictionary of distinct values in order of first appearance."""
    encoded = (
        pa.array(values) if isinstance(values, np.ndarray) else values
    ).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert segments to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap byte segments in an Arrow binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_int_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` integer starting at each byte offset, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))
