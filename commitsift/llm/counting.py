"""Count 64-bit keys when there are roughly as many keys as words in the corpus.

One Spark row per key would cost several times the key's size. Instead, each task pre-aggregates its
keys and shuffles them as sorted, packed runs, one per shard of the key range. A hot key takes one
entry per run regardless of frequency, and shards are balanced because keys are hashes. If there are
so many shards that runs would hold only a few keys, the shuffle is split into multiple stages.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from commitsift.llm.arrays import hashes_to_buckets, run_start_mask
from commitsift.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from commitsift.llm.texts import limit_arrow_batch_size, rebatch_by_text_size
from commitsift.session import get_parallelism

KEYS_PER_SHARD = 1 << 19

_KEYS_PER_FLUSH = 1 << 20
_MOST_RUNS_PER_FLUSH = 1 << 14
_RUNS_SCHEMA = "stop bigint, steps binary, counts binary"

_Finalizer = Callable[[int, np.ndarray, np.ndarray], pa.RecordBatch]


def estimate_shard_count(keys: int) -> int:
    """Return the number of shards needed to keep each small, given an approximate key count."""
    return 1 + keys // KEYS_PER_SHARD


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    pending, size = [], 0
    for array in arrays:
        pending.append(array)
        size += len(array)
        if size >= _KEYS_PER_FLUSH:
            combined = np.concatenate(pending)
            pending = []
            size = 0
            yield combined
    if size:
        yield np.concatenate(pending)


def _run_offsets(values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def _encode_runs(
    shards: int, width: int, sender: int, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Encode one run per range of ``width`` shards. ``sender`` selects the target in each range."""
    first_shard = hashes_to_buckets(keys, shards) // width * width
    offsets = _run_offsets(first_shard)
    target_shards = first_shard[offsets[:-1]] + sender % width
    columns = [target_shards, pack_sorted(keys, offsets), pack(counts, offsets)]
    return pa.record_batch(columns, ["stop", "steps", "counts"])


def _decode_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(shard, keys, counts)`` for each target shard (the ``stop`` column) in each batch."""
    for batch in batches:
        for start, end in pairwise(_run_offsets(batch["stop"].to_numpy())):
            target_shards, key_deltas, counts = batch[start:end].columns
            yield target_shards[0].as_py(), unpack_sorted(key_deltas)[0], unpack(
                counts
            )[0]


def _sum_counts_by_key(
    runs: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*runs))
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(run_start_mask(keys))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def _merge_received_runs(received: Iterable[tuple]) -> tuple[np.ndarray, np.ndarray]:
    runs, n_unmerged = [], 0
    for _, keys, counts in received:
        runs.append((keys, counts))
        n_unmerged += len(keys)
        if n_unmerged >= _KEYS_PER_FLUSH:
            runs, n_unmerged = [_sum_counts_by_key(runs)], 0
    return _sum_counts_by_key(runs)


def _shuffle_and_reduce(
    runs: DataFrame, finalize: _Finalizer, schema: str
) -> DataFrame:
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_shard = groupby(_decode_runs(batches), itemgetter(0))
        return (
            finalize(shard, *_merge_received_runs(received))
            for shard, received in by_shard
        )

    # Target shards are equal in size, so round-robin assignment balances better than hashing.
    shuffled = runs.repartitionById(
        get_parallelism(runs.sparkSession), runs["stop"].cast("int")
    )
    return shuffled.sortWithinPartitions("stop").mapInArrow(reduce_partition, schema)


def count_keys(
    texts: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    shards: int,
    finalize: _Finalizer,
    schema: str,
) -> DataFrame:
    """Compute exact counts of the keys that ``extract_keys`` finds in the ``text`` column.

    ``finalize`` receives each shard's id, sorted distinct keys and counts, and returns output rows
    matching ``schema``. Keys are assigned to shards by ``hashes_to_buckets(keys, shards)``.
    """
    stages = max(1, math.ceil(math.log(shards, _MOST_RUNS_PER_FLUSH)))
    max_width, *widths = (
        math.ceil(shards ** (1 / stages)) ** i for i in reversed(range(stages))
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(
            _encode_runs, shards, max_width, TaskContext.get().partitionId()
        )
        arrays = (
            extract_keys(batch["text"]) for batch in rebatch_by_text_size(batches)
        )
        return (
            encode(*np.unique(keys, return_counts=True))
            for keys in _coalesce_arrays(arrays)
        )

    limit_arrow_batch_size(texts.sparkSession)
    runs = texts.select("text").mapInArrow(count_partition, _RUNS_SCHEMA)
    for width in widths:
        runs = _shuffle_and_reduce(
            runs, partial(_encode_runs, shards, width), _RUNS_SCHEMA
        )
    return _shuffle_and_reduce(runs, finalize, schema)
