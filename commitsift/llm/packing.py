"""Encode lists of 64-bit integers as binary values that compress well in a shuffle.

Each list is split into byte planes (bytes grouped by significance), so small values produce long
runs of zeros. Sorted lists are delta-encoded first to keep the values small.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from commitsift.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
)


def _byte_plane_indices(offsets: np.ndarray) -> Iterator[np.ndarray]:
    sizes = np.diff(offsets)
    indices = concat_ranges(8 * offsets[:-1], sizes)
    stride = np.repeat(sizes, sizes)
    for _ in range(8):
        yield indices
        indices += stride


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list in a flattened array as one binary value."""
    packed = np.empty(8 * len(values), np.uint8)
    for plane, indices in enumerate(_byte_plane_indices(offsets)):
        packed[indices] = values.view(np.uint8)[plane::8]
    return to_binary_array(packed, 8 * offsets)


def unpack(packed_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed lists into a flat array of signed integers and the list offsets."""
    packed, byte_offsets = flatten_bytes(packed_lists)
    values = np.empty(len(packed) // 8, np.int64)
    offsets = byte_offsets // 8
    for plane, indices in enumerate(_byte_plane_indices(offsets)):
        values.view(np.uint8)[plane::8] = packed[indices]
    return values, offsets


def pack_sorted(keys: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode and :func:`pack` lists of unsigned keys. Each must be ascending and non-empty."""
    deltas = np.diff(keys, prepend=keys[:1])
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    return pack(deltas, offsets)


def unpack_sorted(packed_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_sorted` into keys and list offsets."""
    deltas, offsets = unpack(packed_lists)
    prefix_sums = sizes_to_offsets(deltas)
    keys = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    return keys.view(np.uint64), offsets
