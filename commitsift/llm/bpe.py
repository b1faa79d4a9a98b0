"""Vectorized byte-level byte-pair encoding (BPE) and decoding.

The distinct words in a batch of texts are stored in one flat symbol array. Each round merges the
lowest-ranked pair in every word, looking up ranks by binary search over the sorted pair keys, so
Python loops over rounds, not words. Encoding and decoding are column functions and need no shuffle.
"""

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from commitsift.llm.arrays import (
    to_binary_array,
    bounded_slices,
    flatten_bytes,
    to_list_array,
    list_sizes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from commitsift.llm.byte_words import pretokenize
from commitsift.llm.texts import make_text_udf, sanitize_text

_NO_MERGE = np.iinfo(np.int32).max
_BATCH_TOKENS = 1 << 20


def _byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next from U+0100."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    ]


def _find_unsupported_features(config: dict) -> list[str]:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    features = {
        "a model other than BPE": model.get("type") != "BPE",
        "a normalizer": config.get("normalizer"),
        "another pre-tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        "added tokens that depend on their neighbours": any(
            token.get(flag)
            for token in config.get("added_tokens", [])
            for flag in ("lstrip", "rstrip", "single_word")
        ),
        **{option: model.get(option) for option in options},
    }
    return [feature for feature, is_used in features.items() if is_used]


@dataclass(frozen=True)
class BytePairTokenizer:
    """A BPE vocabulary and its merge rules. Token id pairs are keyed by ``left << 32 | right``.

    ``may_follow[a, b]`` is true if any token contains byte ``a`` directly followed by byte ``b``.
    """

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    id_of_rank: np.ndarray
    added_tokens: dict[str, int]
    token_bytes: pa.Array
    may_follow: np.ndarray

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairTokenizer":
        """Load a byte-level BPE ``tokenizer.json``, ignoring truncation and padding settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if unsupported := _find_unsupported_features(config):
            raise ValueError(
                f"{path} is not plain byte-level BPE: it has {', '.join(unsupported)}"
            )
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        ranks = {
            ids[left] << 32 | ids[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        # Append a sentinel key so binary search always returns a valid index.
        keys, key_ranks = zip(
            *sorted(ranks.items()), (np.iinfo(np.int64).max, _NO_MERGE)
        )

        added = {
            token["content"]: token["id"] for token in config.get("added_tokens", [])
        }
        to_byte = {ord(character): byte for byte, character in enumerate(alphabet)}
        bytes_by_id = {
            token_id: (
                text.encode()
                if text in added
                else text.translate(to_byte).encode("latin-1")
            )
            for text, token_id in (ids | added).items()
        }
        may_follow = np.zeros((256, 256), bool)
        for left, right in merges:
            may_follow[to_byte[ord(left[-1])], to_byte[ord(right[0])]] = True
        return cls(
            byte_ids=np.array([ids[character] for character in alphabet]),
            pair_keys=np.array(keys),
            pair_ranks=np.array(key_ranks, np.int32),
            id_of_rank=np.array(
                [ids[left + right] for left, right in merges], np.int32
            ),
            added_tokens=added,
            token_bytes=pa.array(
                [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)]
            ),
            may_follow=may_follow,
        )

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each of ``indices``."""
        next_indices = np.minimum(indices + 1, len(symbols) - 1)
        pairs = pa.array(
            symbols[indices] << 32 | symbols[next_indices]
        ).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        key_idx = np.searchsorted(self.pair_keys, keys)
        ranks = np.where(
            self.pair_keys[key_idx] == keys, self.pair_ranks[key_idx], _NO_MERGE
        )
        is_pair = (next_indices > indices) & (
            word_ids[next_indices] == word_ids[indices]
        )
        return np.where(is_pair, ranks[pairs.indices.to_numpy()], _NO_MERGE)

    def _merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the remaining symbols, in order, with their word ids."""
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            word_starts = np.flatnonzero(run_start_mask(word_ids))
            lengths = np.diff(word_starts, append=len(word_ids))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, word_starts), lengths)
            is_active = min_ranks != _NO_MERGE
            finished.append((symbols[~is_active], word_ids[~is_active]))

            # Pairs overlap in a run such as "aaaa", so merge only every other one.
            indices = np.flatnonzero(is_active & (ranks == min_ranks))
            run = np.maximum.accumulate(
                indices * run_start_mask(indices - np.arange(len(indices)))
            )
            indices = indices[(indices - run) % 2 == 0]
            symbols[indices] = self.id_of_rank[ranks[indices]]
            is_active[indices + 1] = False

            is_stale = np.zeros(len(symbols), bool)
            is_stale[indices] = is_stale[indices - 1] = True
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            stale_indices = np.flatnonzero(is_stale[is_active])
            ranks[stale_indices] = self._ranks(symbols, word_ids, stale_indices)
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_added = pc.is_in(words, pa.array(list(self.added_tokens), pa.string()))
        added_ids = [
            self.added_tokens[token] for token in words.filter(is_added).to_pylist()
        ]
        data, offsets = flatten_bytes(pc.if_else(is_added, "", words))
        # Split at boundaries no token can span: same result, but far fewer rounds for long words.
        word_ids = parent_indices(np.diff(offsets))
        is_split = run_start_mask(word_ids) | ~self.may_follow[np.roll(data, 1), data]
        symbols, part = self._merge(
            self.byte_ids[data], np.cumsum(is_split, dtype=np.int32) - 1
        )
        symbols = np.concatenate([symbols, np.array(added_ids, np.int64)])
        word_ids = np.concatenate([word_ids[is_split][part], np.flatnonzero(is_added)])
        ids = symbols[np.argsort(word_ids, kind="stable")].astype(np.int32)
        return to_list_array(
            ids, sizes_to_offsets(np.bincount(word_ids, minlength=len(words)))
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Texts must not be null."""
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        split_at_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        split_texts = [split_at_added(text) for text in texts.to_pylist()]
        counts = np.array([len(segments) for segments in split_texts], np.int64)
        segments = pa.array(
            [seg for segments in split_texts for seg in segments], pa.string()
        )
        words, segment_offsets = pretokenize(
            segments, is_whole=concat_ranges(0, counts) % 2 == 1
        )
        words = words.dictionary_encode()
        word_offsets = segment_offsets[sizes_to_offsets(counts)]
        ids = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            ids.flatten(), sizes_to_offsets(list_sizes(ids))[word_offsets]
        )

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.token_bytes)))
        data, offsets = flatten_bytes(self.token_bytes.take(valid_ids))
        encoded = to_binary_array(
            data, offsets[sizes_to_offsets(list_sizes(id_lists))]
        ).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in encoded], pa.string()
        )

    def encode(self, text: Column | str = "text") -> Column:
        """Encode the full text as ``array<int>`` token ids; null or empty text yields ``[]``.

        No special tokens are inserted, but any that appear in the text map to their own ids.
        """
        return make_text_udf(self.encode_batch, "array<int>")(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        Null lists, null ids and unknown ids decode to ``""``. Invalid UTF-8 becomes U+FFFD.
        """

        @arrow_udf("string")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            batches = bounded_slices(list_sizes(id_lists), _BATCH_TOKENS)
            return pa.concat_arrays(
                [self.decode_batch(id_lists[rows]) for rows in batches]
            )

        return decode_ids(ids)

    def round_trip(self, text: Column | str = "text") -> Column:
        """Encode and decode in a single UDF, returning a struct of ``ids`` and ``decoded`` text."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_batch(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_batch(ids)], ["ids", "decoded"]
            )

        schema = "struct<ids: array<int>, decoded: string>"
        return make_text_udf(encode_and_decode, schema)(sanitize_text(text))
