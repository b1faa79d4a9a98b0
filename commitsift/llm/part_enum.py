"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006).

Similar sets of comparable size have a bounded Hamming distance. The shingle hash range is
partitioned into enough *parts* that some part contains at most one differing element, and each part
is split into three *slots*. A signature hashes a set's elements in two of a part's three slots. All
three combinations are enumerated, so one excludes the differing element and is shared by both sets.

The number of parts depends on set size, so sizes are bucketed into *bands*. A pair is matched in
the smaller set's band, so each set gets signatures for every band that could hold a smaller match.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from commitsift.llm.arrays import (
    GOLDEN_GAMMA,
    hashes_to_buckets,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    hash_integers,
)
from commitsift.llm.texts import split_words, text_slices

_SLOTS = 3
_SUBSETS = list(combinations(range(_SLOTS), _SLOTS - 1))
SIGNATURES_PER_PART = len(_SUBSETS)

# One differing element changes all but one of a part's signatures; it takes two to change them all.
_DIFFERENCES_PER_PART = 2

# Using more parts than the guarantee requires lets a set drop its most frequent signatures.
_PART_COUNT_FACTOR = 1.25

# Maximum set size in each band.
_BAND_UPPER_BOUNDS = np.unique(np.ceil(1.5 ** np.arange(56)).astype(np.int64))

_Values = np.ndarray | Column


class ShingleSets(NamedTuple):
    """Sorted, distinct shingle hashes for each text in a batch, with the size of each set."""

    shingles: np.ndarray
    sizes: np.ndarray

    def fingerprints(self) -> np.ndarray:
        """Return a fingerprint for each set, made of two 64-bit hash sums."""
        terms = np.column_stack([self.shingles, hash_integers(self.shingles)])
        prefix_sums = np.concatenate(
            [np.zeros((1, 2), np.uint64), terms.cumsum(axis=0)]
        )
        return np.diff(prefix_sums[sizes_to_offsets(self.sizes)], axis=0)


class Signatures(NamedTuple):
    """One signature list per (set, band) pair, ordered by part.

    ``spare`` is the number of differing elements needed to change every signature in a list, minus
    the maximum Hamming distance between the set and a match.
    """

    owner: np.ndarray
    band: np.ndarray
    spare: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity ``threshold`` over the ``width``-word shingle sets of texts.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``width`` words yields a single shingle of all its words. Shingles are compared by 64-bit hash.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be positive and the threshold above 0 and at most 1"
            )

    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def is_reached(self, intersection: _Values, union: _Values) -> _Values:
        """Check the threshold using integer arithmetic, so a similarity exactly equal to it passes."""
        numerator, denominator = self._ratio()
        return denominator * intersection >= numerator * union

    def shingle_sets(self, texts: pa.Array) -> ShingleSets:
        """Compute the shingle set of each text. A text with no words yields an empty set."""
        batches = [
            self._sets_of_few(texts[row_slice]) for row_slice in text_slices(texts)
        ]
        return (
            ShingleSets(*map(np.concatenate, zip(*batches)))
            if batches
            else self._sets_of_few(texts)
        )

    def _sets_of_few(self, texts: pa.Array) -> ShingleSets:
        words = split_words(texts)
        word_counts = words.counts()
        starts = sizes_to_offsets(word_counts + self.width - 1)
        padded_hashes = np.zeros(starts[-1] + self.width, np.uint64)
        padded_hashes[concat_ranges(starts[:-1], word_counts)] = words.hashes()
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(self.width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]

        shingle_counts = np.maximum(
            word_counts - self.width + 1, np.minimum(word_counts, 1)
        )
        shingles = hash_integers(
            rolling_hashes[concat_ranges(starts[:-1], shingle_counts)]
        )
        text_indices = parent_indices(shingle_counts)
        for start, stop in pairwise(sizes_to_offsets(shingle_counts).tolist()):
            shingles[start:stop].sort()
        is_first = run_start_mask(text_indices, shingles)
        return ShingleSets(
            shingles[is_first],
            np.bincount(text_indices[is_first], minlength=len(word_counts)),
        )

    def signatures(self, sets: ShingleSets) -> Signatures:
        """Generate PartEnum signatures for every non-empty set."""
        numerator, denominator = self._ratio()
        min_band = np.searchsorted(
            _BAND_UPPER_BOUNDS, -(-sets.sizes * numerator // denominator)
        )
        band_counts = (
            np.searchsorted(_BAND_UPPER_BOUNDS, sets.sizes) - min_band + 1
        ) * (sets.sizes > 0)
        set_indices = parent_indices(band_counts)
        band = concat_ranges(min_band, band_counts)
        set_sizes = sets.sizes[set_indices]
        upper_bounds = _BAND_UPPER_BOUNDS[band]

        def max_hamming_distance(smaller_size: np.ndarray) -> np.ndarray:
            return smaller_size * (denominator - numerator) // numerator

        min_parts = (max_hamming_distance(upper_bounds) + 1) / _DIFFERENCES_PER_PART
        part_counts = np.ceil(_PART_COUNT_FACTOR * min_parts).astype(np.int64) + 1
        slack = _DIFFERENCES_PER_PART * part_counts - max_hamming_distance(
            np.minimum(set_sizes, upper_bounds)
        )

        part_offsets = sizes_to_offsets(part_counts)
        shingles = sets.shingles[
            concat_ranges(sizes_to_offsets(sets.sizes)[set_indices], set_sizes)
        ]
        slot = hashes_to_buckets(
            shingles, np.repeat(_SLOTS * part_counts.astype(np.uint64), set_sizes)
        )
        slot_sums = np.zeros(_SLOTS * part_offsets[-1], np.uint64)
        np.add.at(
            slot_sums, slot + np.repeat(_SLOTS * part_offsets[:-1], set_sizes), shingles
        )

        subset_sums = [
            sum(slot_sums[slot::_SLOTS] for slot in subset) for subset in _SUBSETS
        ]
        position_hashes = hash_integers(
            concat_ranges(band << 40, SIGNATURES_PER_PART * part_counts)
        )
        values = np.column_stack(subset_sums).ravel() + position_hashes
        return Signatures(
            set_indices, band, slack, values, SIGNATURES_PER_PART * part_offsets
        )
