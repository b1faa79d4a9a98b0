"""A sharded log-frequency Bloom filter (Talbot and Osborne, ACL 2007).

Each count is quantized to a *level*, its bit length. A key at level ``n`` is inserted ``n`` times,
once per level, so rare keys, which are the majority, cost one entry. Lookups probe successive
levels until the first miss. Levels are never underestimated, and are overestimated in about 1 in
70 lookups. All bits of an entry share one word, so each probe is a single memory read.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from commitsift.llm.arrays import (
    hashes_to_buckets,
    sizes_to_offsets,
    concat_ranges,
    hash_integers,
)

BITS_PER_ENTRY = 11

# Shifts that extract an entry's bit positions from its hash; the upper half selects the word.
_BIT_SHIFTS = (0, 6, 12, 18, 24)


def _hash_and_bits(
    keys: np.ndarray, level: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = hash_integers(keys ^ hash_integers(level))
    masks = np.zeros(len(hashes), np.uint64)
    for shift in _BIT_SHIFTS:
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return hashes, masks


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Map counts to log-scale levels: 0 -> 0, 1 -> 1, 2-3 -> 2, 4-7 -> 3, and so on."""
    return np.frexp(counts)[1]


def dequantize_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate each level's count as the geometric mean of its minimum and maximum counts."""
    min_counts = np.exp2(levels.astype(np.float64) - 1)
    return np.sqrt(min_counts * (2 * min_counts - 1))


def build_shard_filter(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build the serialized filter for one shard, sized by its number of entries."""
    levels = quantize_counts(counts)
    hashes, masks = _hash_and_bits(np.repeat(keys, levels), concat_ranges(1, levels))
    words = np.zeros(1 + len(hashes) * BITS_PER_ENTRY // 64, np.uint64)
    np.bitwise_or.at(words, hashes_to_buckets(hashes, len(words)), masks)
    return words.tobytes()


class CountFilter(NamedTuple):
    """Some or all shards of a filter. Shard ``numbers[i]`` starts at ``words[offsets[i]]``."""

    shards: int
    numbers: np.ndarray
    offsets: np.ndarray
    words: np.ndarray

    @classmethod
    def assemble(
        cls, shards: int, shard_filters: Iterable[tuple[int, bytes]]
    ) -> "CountFilter":
        """Combine ``(shard_id, bytes)`` pairs sorted by id. ``shards`` is the total shard count."""
        shard_ids, sizes, words = [], [], bytearray()
        for shard_id, content in shard_filters:
            shard_ids.append(shard_id)
            sizes.append(len(content) // 8)
            words += content
        padded_ids = np.array([*shard_ids, shards])
        return cls(
            shards, padded_ids, sizes_to_offsets(sizes), np.frombuffer(words, np.uint64)
        )

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's level, returning 0 for keys whose shard is not loaded."""
        shard_ids = hashes_to_buckets(keys, self.shards)
        shard_indices = np.searchsorted(self.numbers, shard_ids)
        sizes = np.diff(self.offsets)
        levels = np.zeros(len(keys), np.int8)
        candidates = np.flatnonzero(self.numbers[shard_indices] == shard_ids)
        for level in range(1, 64):
            hashes, masks = _hash_and_bits(keys[candidates], np.array([level]))
            indices = shard_indices[candidates]
            words = self.words[
                self.offsets[indices] + hashes_to_buckets(hashes, sizes[indices])
            ]
            candidates = candidates[words & masks == masks]
            if not len(candidates):
                break
            levels[candidates] = level
        return levels
