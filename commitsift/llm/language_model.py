"""Text scoring with a word n-gram model whose counts are stored in a log-frequency Bloom filter.

Every training n-gram is counted exactly and inserted into the filter, without pruning. Each shard
also stores exact unigram counts for a baseline model. A model within the size limit is broadcast,
so scoring takes one pass without a shuffle. A larger model stays sharded, and the n-grams are
shuffled to its shards for lookup. Both strategies produce the same scores.

Texts are tokenized on ASCII whitespace, with A to Z lowercased. An end token is appended, and also
serves as the context of a text's first word. Tokens are identified by 63-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from commitsift.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    hashes_to_buckets,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    hash_integers,
)
from commitsift.llm.count_filter import (
    CountFilter,
    build_shard_filter,
    dequantize_counts,
)
from commitsift.llm.counting import KEYS_PER_SHARD, count_keys, estimate_shard_count
from commitsift.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from commitsift.llm.texts import prepare_texts, rebatch_by_text_size, split_words
from commitsift.storage import materialize

MAX_BROADCAST_BYTES = 256 << 20

_END_TOKEN = GOLDEN_GAMMA
_NO_KEY = np.uint64(0)
_SHARDS_SCHEMA = "shard bigint, filter binary, tokens binary, counts binary, total bigint, bytes bigint"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_LOOKUP_RESULTS_SCHEMA = "group bigint, shard bigint, levels binary, exact binary"
_TYPICAL_WORD_BYTES = 6
_GROUP_BYTES = 4 << 20


def _text_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes, counting each end token as one typical word."""
    size = coalesce(octet_length("text"), lit(0)) + _TYPICAL_WORD_BYTES
    return texts.agg(F.sum(size)).first()[0] or 0


def _estimate_ngram_shards(text_bytes: int, order: int) -> int:
    return estimate_shard_count(order * text_bytes // _TYPICAL_WORD_BYTES)


def _ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the 1- to ``order``-grams ending at each token, and token counts per text.

    Unigrams have odd keys and higher-order n-grams have even keys.
    """
    words = split_words(texts)
    n_tokens = words.counts() + 1
    tokens = np.insert(words.hashes(), words.offsets[1:], _END_TOKEN) | 1
    keys = [tokens]
    position = concat_ranges(0, n_tokens)
    for length in range(2, order + 1):
        ngram_hashes = (
            hash_integers(np.roll(keys[-1], 1) * GOLDEN_GAMMA + tokens) >> 1 << 1
        )
        keys.append(np.where(position >= length - 2, ngram_hashes, _NO_KEY))
    return np.column_stack(keys), n_tokens


def _build_shard_row(
    shard: int, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    is_unigram = keys & 1 == 1
    serialized = [
        build_shard_filter(keys, counts),
        keys[is_unigram].tobytes(),
        counts[is_unigram].tobytes(),
    ]
    row = [shard, *serialized, int(counts[is_unigram].sum()), sum(map(len, serialized))]
    names = ["shard", "filter", "tokens", "counts", "total", "bytes"]
    return pa.record_batch([[value] for value in row], names)


def _load_shards(shards: int, rows: Iterable) -> tuple:
    """Load rows sorted by shard into plain arrays that workers can unpickle without this package."""
    tokens, counts = bytearray(), bytearray()

    def iter_filters() -> Iterator[tuple[int, bytes]]:
        for row in rows:
            tokens.extend(row["tokens"])
            counts.extend(row["counts"])
            yield row["shard"], row["filter"]

    count_filter = CountFilter.assemble(shards, iter_filters())
    # Append a sentinel token with count 0 to keep binary search results in bounds.
    tokens += b"\xff" * 8
    counts += bytes(8)
    int64_counts = np.frombuffer(counts, np.int64)
    downcast_counts = int64_counts.astype(np.min_scalar_type(int64_counts.max()))
    return tuple(count_filter), np.frombuffer(tokens, np.uint64), downcast_counts


def _lookup_counts(
    shard_data: tuple, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's quantized level in the filter, and its exact count if it is a unigram."""
    count_filter, tokens, counts = shard_data
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    token_idx = np.searchsorted(tokens, unique_keys)
    exact = np.where(tokens[token_idx] == unique_keys, counts[token_idx], 0).astype(
        np.int64
    )
    return CountFilter(*count_filter).levels(unique_keys)[inverse], exact[inverse]


class Smoothing(NamedTuple):
    """Smoothing parameters for converting counts to probabilities.

    Unigrams use add-one smoothing. Higher-order n-grams use two-stage smoothing with the next lower
    order (Zhai and Lafferty, SIGIR 2002): a Dirichlet prior of ``strength`` pseudo-counts, which
    stabilizes estimates for rare contexts, then linear interpolation with weight ``backoff``.
    """

    order: int
    strength: float
    backoff: float
    train_tokens: int
    vocabulary: int

    def scores(
        self, ids: pa.Array, n_tokens: np.ndarray, levels: np.ndarray, exact: np.ndarray
    ) -> pa.RecordBatch:
        """Score texts from their token counts and n-gram lookup results, given in token order."""
        counts = dequantize_counts(levels.reshape(-1, self.order))
        exact = exact[:: self.order]
        denominator = self.train_tokens + self.vocabulary + 1
        ngram_counts = counts[:, 0]
        position = concat_ranges(0, n_tokens)
        probability = np.minimum((ngram_counts + 1) / denominator, 1)
        for length in range(2, self.order + 1):
            context_counts = np.roll(ngram_counts, 1) * (position >= length - 2)
            # An n-gram cannot be more frequent than its parts; capping corrects many filter errors.
            ngram_counts = np.minimum(
                counts[:, length - 1], np.minimum(ngram_counts, context_counts)
            )
            posterior = (ngram_counts + self.strength * probability) / (
                context_counts + self.strength
            )
            probability = self.backoff * probability + (1 - self.backoff) * posterior

        per_token = (
            np.sign(exact),
            np.log10((exact + 1) / denominator),
            np.log10(probability),
        )
        sums = [
            np.add.reduceat(values, sizes_to_offsets(n_tokens)[:-1])
            for values in per_token
        ]
        names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
        return pa.record_batch([ids, n_tokens, *sums], names)


def _score_by_broadcast(texts: DataFrame, model: "LanguageModel") -> DataFrame:
    smoothing = model.smoothing
    sorted_shards = model.table.orderBy("shard").toLocalIterator()
    broadcast_shards = texts.sparkSession.sparkContext.broadcast(
        _load_shards(model.shards, sorted_shards)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            keys, n_tokens = _ngram_keys(batch["text"], smoothing.order)
            yield smoothing.scores(
                batch["doc_id"],
                n_tokens,
                *_lookup_counts(broadcast_shards.value, keys.ravel())
            )

    return texts.mapInArrow(score_batches, _SCORES_SCHEMA)


def _score_by_shuffle(texts: DataFrame, model: "LanguageModel") -> DataFrame:
    """Score groups of texts with one lookup of distinct keys per shard, returned in key order."""
    smoothing, shards = model.smoothing, model.shards

    def build_requests(group: pa.Table) -> pa.Table:
        keys = np.sort(
            _ngram_keys(group["text"].combine_chunks(), smoothing.order)[0], axis=None
        )
        keys = keys[run_start_mask(keys)]
        shard_ids, sizes = np.unique(
            hashes_to_buckets(keys, shards), return_counts=True
        )
        packed_keys = pack_sorted(keys, sizes_to_offsets(sizes))
        group_ids = pa.repeat(group["group"][0], len(shard_ids))
        return pa.table([group_ids, shard_ids, packed_keys], ["group", "shard", "keys"])

    def lookup_keys(requests: pa.Table, shard: pa.Table) -> pa.Table:
        keys, offsets = unpack_sorted(requests["keys"].combine_chunks())
        levels, exact = _lookup_counts(_load_shards(shards, shard.to_pylist()), keys)
        packed_results = to_binary_array(levels, offsets), pack(exact, offsets)
        columns = [requests["group"], requests["shard"], *packed_results]
        return pa.table(columns, ["group", "shard", "levels", "exact"])

    def score_group(group: pa.Table, lookup_results: pa.Table) -> pa.Table:
        ids, text_array = (group[name].combine_chunks() for name in ("doc_id", "text"))
        keys, n_tokens = _ngram_keys(text_array, smoothing.order)
        _, inverse = np.unique(keys.ravel(), return_inverse=True)
        sorted_results = lookup_results.sort_by("shard")
        levels, _ = flatten_bytes(sorted_results["levels"].combine_chunks())
        exact, _ = unpack(sorted_results["exact"].combine_chunks())
        return pa.table(
            smoothing.scores(ids, n_tokens, levels[inverse], exact[inverse])
        )

    text_bytes = _text_bytes(texts)
    n_groups = 1 + text_bytes // _GROUP_BYTES
    grouped = texts.withColumn("group", pmod(xxhash64("doc_id"), n_groups)).groupBy(
        "group"
    )
    # Replicate each shard across several tasks if it would receive too many keys or requests.
    load_factor = max(
        _estimate_ngram_shards(text_bytes, smoothing.order) / shards,
        n_groups / KEYS_PER_SHARD,
    )
    n_replicas = 1 + int(load_factor / 2)
    requests = grouped.applyInArrow(
        build_requests, "group bigint, shard bigint, keys binary"
    )
    shard_replicas = model.table.withColumn(
        "piece", explode(sequence(lit(0), lit(n_replicas - 1)))
    )
    lookup_results = (
        requests.withColumn("piece", (col("group") % n_replicas).cast("int"))
        .groupBy("shard", "piece")
        .cogroup(shard_replicas.groupBy("shard", "piece"))
        .applyInArrow(lookup_keys, _LOOKUP_RESULTS_SCHEMA)
    )
    return grouped.cogroup(lookup_results.groupBy("group")).applyInArrow(
        score_group, _SCORES_SCHEMA
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: a table with one row per non-empty shard, and its size in bytes."""

    table: DataFrame
    shards: int
    size: int
    smoothing: Smoothing

    def score(
        self, documents: DataFrame, broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Score each ``text`` in full, broadcasting the model if it fits in ``broadcast_bytes``.

        For each ``doc_id``, returns ``n_tokens``, ``n_known`` (tokens seen in training), and the
        text's log10 probability under the exact add-one unigram model (``base_score``) and the
        n-gram model (``score``). Null or empty text consists of only the end token. Rows with a
        null id are dropped, duplicate ids keep their greatest text, and other columns are
        ignored.
        """
        texts = prepare_texts(documents)
        if self.size <= broadcast_bytes:
            return _score_by_broadcast(texts, self)
        return _score_by_shuffle(texts, self)


def fit_language_model(
    documents: DataFrame, order: int = 2, strength: float = 30.0, backoff: float = 0.3
) -> LanguageModel:
    """Fit a model by counting all n-grams of up to ``order`` tokens in every row's ``text``.

    Null text is treated as empty and rows are not deduplicated. If the input is empty, every token
    is unknown and has probability 1.
    """
    if order < 1 or strength <= 0 or not 0 <= backoff <= 1:
        raise ValueError(
            "The order and the strength must be positive, and the backoff a share"
        )

    def extract_keys(texts: pa.Array) -> np.ndarray:
        keys, _ = _ngram_keys(texts, order)
        return keys[keys != _NO_KEY]

    shards = _estimate_ngram_shards(_text_bytes(documents), order)
    table = materialize(
        count_keys(documents, extract_keys, shards, _build_shard_row, _SHARDS_SCHEMA)
    )
    sums = table.agg(
        F.sum("bytes"), F.sum("total"), F.sum(octet_length("tokens"))
    ).first()
    size, train_tokens, token_bytes = (total or 0 for total in sums)
    return LanguageModel(
        table,
        shards,
        size,
        Smoothing(order, strength, backoff, train_tokens, token_bytes // 8),
    )
