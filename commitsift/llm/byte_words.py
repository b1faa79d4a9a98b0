"""Byte-level pre-tokenization: split texts into words that BPE merges cannot cross.

A word is a run of letters, numbers or other visible characters, including a leading space; an
English contraction; or a run of whitespace, excluding the last character before a visible one.
Split points are computed for a whole batch at once from the character class of each byte.
"""

import re
import unicodedata

import numpy as np
import pyarrow as pa

from commitsift.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    concat_ranges,
    run_start_mask,
)

_WHITE, _LETTER, _NUMBER, _OTHER = range(4)

# The tokenizers library uses Unicode 16.0. These are the letters and numbers added since
# Unicode 15.0, the oldest version shipped with a supported Python.
_RECENT_LETTER = re.compile(
    r"[\u1c89\u1c8a\ua7cb-\ua7cd\ua7da-\ua7dc\U000105c0-\U000105f3\U00010d4a-\U00010d65"
    r"\U00010d6f-\U00010d85\U00010ec2-\U00010ec4\U00011380-\U00011389\U0001138b\U0001138e"
    r"\U00011390-\U000113b5\U000113b7\U000113d1\U000113d3\U00011bc0-\U00011be0"
    r"\U00013460-\U000143fa\U00016100-\U0001611d\U00016d40-\U00016d6c\U00018cff"
    r"\U0001e5d0-\U0001e5ed\U0001e5f0\U0002ebf0-\U0002ee5d]"
)
_RECENT_NUMBER = re.compile(
    r"[\U00010d40-\U00010d49\U000116d0-\U000116e3\U00011bf0-\U00011bf9\U00016130-\U00016139"
    r"\U00016d70-\U00016d79\U0001ccf0-\U0001ccf9\U0001e5f1-\U0001e5fa]"
)

# The information separators, which Python treats as whitespace but Unicode does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"

# Contraction suffixes that follow the apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _classify_character(character: str) -> int:
    if character.isalpha() or _RECENT_LETTER.match(character):
        return _LETTER
    if unicodedata.category(character).startswith("N") or _RECENT_NUMBER.match(
        character
    ):
        return _NUMBER
    return _WHITE if character.isspace() and character not in _SEPARATORS else _OTHER


def _classify_code_points(code_points: list[int]) -> np.ndarray:
    return np.array(
        [_classify_character(chr(point)) for point in code_points], np.uint8
    )


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    classes = _classify_code_points(list(range(256)))[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    classes[non_ascii] = _classify_code_points(distinct.tolist())[inverse][
        np.cumsum(~_is_continuation_byte(data[non_ascii])) - 1
    ]
    return classes


def pretokenize(
    segments: pa.Array, is_whole: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return all words and each segment's offset into them. ``is_whole`` segments are not split."""
    data, offsets = flatten_bytes(segments)
    classes = _classify_bytes(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_split = np.append(run_start_mask(classes), True) | is_boundary

    is_space = classes == _WHITE
    after_space = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]) + 1
    last_space = after_space - 1
    is_split[after_space[data[last_space] == ord(" ")]] = False
    while (is_continuation := _is_continuation_byte(data[last_space])).any():
        last_space -= is_continuation
    is_split[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for lookahead, byte in enumerate(suffix, 1):
            starts = starts[~is_boundary[starts + lookahead]]
            starts = starts[data[starts + lookahead] == byte]
        is_split[starts + 1], is_split[starts + 1 + len(suffix)] = False, True

    is_split[
        concat_ranges(offsets[:-1][is_whole] + 1, np.diff(offsets)[is_whole] - 1)
    ] = False
    splits = np.flatnonzero(is_split)
    return to_binary_array(data, splits).view(pa.string()), np.searchsorted(
        splits, offsets
    )
