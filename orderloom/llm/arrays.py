"""NumPy helpers for ragged arrays: many short lists stored in one flat array.

List ``i`` is ``values[offsets[i]:offsets[i + 1]]``, as in Arrow's list layout.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative ``keys`` and return them with their original indices.

    If key and index fit in 64 bits, they are packed and sorted, several times faster than ``argsort``.
    """
    index_bits = max(len(keys) - 1, 0).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys.astype(np.uint64)
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & ((1 << index_bits) - 1)).view(np.int64)
    packed >>= index_bits
    return packed.view(np.int64), order


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of non-negative ``keys`` and each key's index into them."""
    keys, order = sort_with_indices(keys)
    is_new = np.ones(len(keys), bool)
    codes = np.empty(len(keys), np.int32)
    is_new[1:] = keys[1:] != keys[:-1]
    codes[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return keys[np.flatnonzero(is_new)], codes


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``limit``. Oversized items get their own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def mix(state: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Mix ``values`` into the 64-bit hash ``state`` using the SplitMix64 constants."""
    hashes = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= np.asarray(state, np.uint64)
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array over ``data`` without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def binary_parts(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def encode_varint_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode lists of non-negative integers as varint byte strings (7 bits per byte, low bits first)."""
    byte_counts = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_counts += values >= 1 << shift
    byte_offsets = lengths_to_offsets(byte_counts)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions, remaining = byte_offsets[:-1], values
    while len(positions):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        pending = np.flatnonzero(has_more)
        positions = positions[pending] + 1
        remaining = remaining[pending] >> 7
    return binary_array(data, byte_offsets[offsets])


def decode_varint_lists(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`encode_varint_lists` into values and offsets."""
    data, byte_offsets = binary_parts(column)
    end_positions = np.flatnonzero(data < 128)
    values = data[end_positions].astype(np.int64)
    # For the first value, index -1 wraps to the final byte, whose continuation bit is never set.
    pending = np.flatnonzero(data[end_positions - 1] > 127)
    positions = end_positions[pending] - 1
    while len(pending):
        values[pending] = (values[pending] << 7) | (data[positions] & 127)
        still_pending = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[still_pending]
        positions = positions[still_pending] - 1
    return values, np.searchsorted(end_positions, byte_offsets)


def encode_delta_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode non-empty, non-decreasing lists as varint byte strings."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return encode_varint_lists(deltas, offsets)


def decode_delta_lists(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    deltas, offsets = decode_varint_lists(column)
    prefix_sums = lengths_to_offsets(deltas)
    return prefix_sums[1:] - prefix_sums[offsets[:-1]].repeat(np.diff(offsets)), offsets
