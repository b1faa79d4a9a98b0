"""Prefilter join inputs to avoid shuffling wide rows that the join would discard.

The other side's join keys are aggregated into a Bloom filter, stored as a table of 64-bit words.
That table has at most ``FILTER_WORDS`` rows regardless of the key count, so it can always be
broadcast. Beyond a few million keys the false positive rate rises, which affects performance but
not correctness.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

FILTER_WORDS = 1 << 19

# Offsets into a key's hash from which its four bit positions are read.
_BIT_SHIFTS = (40, 46, 52, 58)


def _word_and_bits(key: Sequence[Column]) -> tuple[Column, Column]:
    key_hash = xxhash64(*key)
    positions = (
        shiftrightunsigned(key_hash, shift).cast("int") % 64 for shift in _BIT_SHIFTS
    )
    bits = (call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in positions)
    return pmod(key_hash, FILTER_WORDS), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


def _probe(df: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    word_idx, mask = _word_and_bits(
        [col(name).try_cast(df.schema[name].dataType) for name in on]
    )
    bloom_df = (
        keys_df.groupBy(word_idx.alias("word"))
        .agg(bit_or(mask).alias("bits"))
        .alias("filter")
    )
    word_idx, mask = _word_and_bits([col(f"probed.{name}") for name in on])
    might_contain = (col("filter.word") == word_idx) & (
        col("filter.bits").bitwiseAND(mask) == mask
    )
    return df.alias("probed").join(broadcast(bloom_df), might_contain, how)


def bloom_filter(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep rows whose join key is in ``keys_df``, plus false positives, without shuffling ``df``."""
    return _probe(df, keys_df, on, "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run an exact anti-join that scans ``df`` twice but shuffles only the possible matches."""
    possible_matches = bloom_filter(df, keys_df, on)
    false_positives = possible_matches.join(keys_df.select(*on), list(on), "left_anti")
    return _probe(df, keys_df, on, "left_anti").unionByName(false_positives)
