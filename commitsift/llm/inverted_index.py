"""A positional inverted index of a corpus, with phrase and proximity search.

The corpus is split into *segments* of whole documents, and the index is a table with one posting
list per segment and term. This bounds posting list length even for the most frequent term, lets
the index be built without a shuffle, and means a search shuffles only its query terms' postings.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. They
are compared as strings, not by hashes.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    inline,
    length,
    lit,
)

from commitsift.llm.arrays import (
    to_binary_array,
    bounded_slices,
    flatten_bytes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from commitsift.llm.texts import (
    NOT_ALPHANUMERIC,
    prepare_texts,
    rebatch_by_text_size,
    split_words,
)
from commitsift.storage import materialize

SEGMENT_BYTES = 8 << 20
QUERY_BLOCK_BYTES = 4 << 20

# Reserved term that cannot be a word. Its row lists a segment's documents and their word counts.
_DIRECTORY_TERM = ""
_POSTINGS_SCHEMA = "segment bigint, term string, gaps binary, doc_ids array<bigint>, n_words array<bigint>"
_MATCHES_SCHEMA = (
    "doc_id bigint, item_id string, start bigint, stop bigint, exact boolean"
)

_CANDIDATES_PER_STEP = 1 << 18
_SENTINEL_POSITION = 1 << 62


def _build_segment_postings(
    segment_id: int, documents: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the directory row and posting lists, with segment-wide positions as 32-bit deltas."""
    terms, word_counts = [], []
    for batch in rebatch_by_text_size([documents]):
        words = split_words(batch["text"], NOT_ALPHANUMERIC)
        terms.append(words.strings())
        word_counts.append(words.counts())
    terms = pa.concat_arrays(terms).dictionary_encode()
    term_ids = terms.indices.to_numpy()
    positions = np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(terms))).astype(
        np.uint32
    )
    offsets = sizes_to_offsets(np.bincount(term_ids))
    gaps = np.diff(positions, prepend=positions[:1])
    gaps[offsets[:-1]] = positions[offsets[:-1]]

    def make_batch(*columns: pa.Array | list) -> pa.RecordBatch:
        names = ["segment", "term", "gaps", "doc_ids", "n_words"]
        return pa.record_batch([np.full(len(columns[0]), segment_id), *columns], names)

    yield make_batch(
        [_DIRECTORY_TERM],
        [b""],
        [documents["doc_id"].to_numpy()],
        [np.concatenate(word_counts)],
    )
    null_lists = pa.nulls(len(terms.dictionary), pa.list_(pa.int64()))
    yield make_batch(
        terms.dictionary, to_binary_array(gaps, offsets), null_lists, null_lists
    )


def build_index(documents: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index every word of every ``text``. The result is a table that can be stored and reused.

    Null text is treated as empty. Rows with a null ``doc_id`` are dropped, duplicate ids keep
    their greatest text, and other columns are ignored.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, batch in enumerate(
            rebatch_by_text_size(batches, segment_bytes), first_segment_id
        ):
            yield from _build_segment_postings(segment_id, batch)

    # Segment ids depend on partitioning, so materialize the index before anything relies on them.
    return materialize(
        prepare_texts(documents).mapInArrow(index_partition, _POSTINGS_SCHEMA)
    )


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``n_words`` of each indexed document."""
    directories = index.filter(col("term") == _DIRECTORY_TERM)
    entries = inline(arrays_zip("doc_ids", "n_words"))
    return directories.select(entries.alias("doc_id", "n_words"))


class _Postings(NamedTuple):
    """A segment's postings as sorted ``term << 32 | position`` keys, with a sentinel at each end."""

    keys: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def decode(
        cls, term_ids: np.ndarray, encoded_gaps: pa.Array, vocab_size: int
    ) -> "_Postings":
        data, offsets = flatten_bytes(encoded_gaps)
        sizes = np.diff(offsets) // 4
        prefix_sums = sizes_to_offsets(data.view(np.uint32))
        keys = prefix_sums[1:] + np.repeat(
            (term_ids << 32) - prefix_sums[offsets[:-1] // 4], sizes
        )
        lengths = np.zeros(vocab_size, np.int64)
        lengths[term_ids] = sizes
        return cls(
            np.concatenate([[-_SENTINEL_POSITION], keys, [_SENTINEL_POSITION]]),
            1 + sizes_to_offsets(lengths),
            lengths,
        )

    def next_from(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a large value if none."""
        return self.keys[np.searchsorted(self.keys, (term_ids << 32) + positions)] - (
            term_ids << 32
        )

    def last_before(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position before the given one, or a large negative if none."""
        return self.keys[
            np.searchsorted(self.keys, (term_ids << 32) + positions) - 1
        ] - (term_ids << 32)


def _find_phrase_occurrences(
    postings: _Postings, phrases: np.ndarray, max_gap: int
) -> Iterator[tuple]:
    """Yield the phrase index, start and stop of each match, in bounded batches.

    Each row of ``phrases`` is a sequence of term ids. Candidates come from the rarest term's
    postings and are filtered against the other posting lists, rarest first, each shifted by its
    offset from that term. The remaining candidates are extended word by word in both directions
    to verify word order and find the shortest span.
    """
    width = phrases.shape[1]
    rarest_first = np.argsort(postings.lengths[phrases], axis=1, kind="stable")
    anchor_offsets = rarest_first[:, 0]
    anchor_terms = phrases[np.arange(len(phrases)), anchor_offsets]
    for batch in bounded_slices(postings.lengths[anchor_terms], _CANDIDATES_PER_STEP):
        sizes = postings.lengths[anchor_terms[batch]]
        phrase_idx = batch.start + parent_indices(sizes)
        candidates = (
            postings.keys[concat_ranges(postings.firsts[anchor_terms[batch]], sizes)]
            & 0xFFFFFFFF
        )
        for rank in range(1, width):
            offset = rarest_first[phrase_idx, rank]
            expected_pos = candidates + offset - anchor_offsets[phrase_idx]
            next_pos = postings.next_from(
                phrases[phrase_idx, offset], expected_pos - max_gap
            )
            within_gap = next_pos <= expected_pos + max_gap
            phrase_idx = phrase_idx[within_gap]
            candidates = candidates[within_gap]

        first, last = candidates, candidates.copy()
        for offset in range(width):
            reverse_offset = width - 1 - offset
            right = anchor_offsets[phrase_idx] < offset
            left = anchor_offsets[phrase_idx] > reverse_offset
            last[right] = postings.next_from(
                phrases[phrase_idx[right], offset], last[right] + 1
            )
            first[left] = postings.last_before(
                phrases[phrase_idx[left], reverse_offset], first[left]
            )
            within_gap = last - first < width + max_gap
            phrase_idx = phrase_idx[within_gap]
            first = first[within_gap]
            last = last[within_gap]
        yield phrase_idx, first, last + 1


def _merge_overlapping_spans(
    kind: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping spans that have the same ``kind``."""
    order = np.lexsort((start, kind))
    kind = kind[order]
    start = start[order]
    stop = stop[order]
    running_max_stop = np.maximum.accumulate(kind << 32 | stop)
    run_starts = np.flatnonzero(
        run_start_mask(kind) | (kind << 32 | start >= np.roll(running_max_stop, 1))
    )
    return kind[run_starts], start[run_starts], np.maximum.reduceat(stop, run_starts)


def _search_segment(
    posting_lists: pa.Table, items: tuple, window: int, max_gap: int
) -> pa.Table:
    item_ids, text_to_item, query_terms, word_counts = items
    posting_lists = posting_lists.sort_by("number").combine_chunks()
    doc_ids, n_words = (
        posting_lists[name][0].values.to_numpy() for name in ("doc_ids", "n_words")
    )
    doc_starts = sizes_to_offsets(n_words)
    term_ids = posting_lists["number"].to_numpy()[1:]
    encoded_gaps = posting_lists["gaps"].chunk(0)[1:]
    postings = _Postings.decode(term_ids, encoded_gaps, query_terms.max(initial=0) + 1)

    window_counts = np.maximum(word_counts - window + 1, np.minimum(word_counts, 1))
    text_idx = parent_indices(window_counts)
    window_starts = concat_ranges(sizes_to_offsets(word_counts)[:-1], window_counts)
    widths = np.minimum(word_counts, window)[text_idx]
    missing_cumsum = sizes_to_offsets(postings.lengths[query_terms] == 0)
    has_all_terms = (
        missing_cumsum[window_starts + widths] == missing_cumsum[window_starts]
    )

    spans = (np.empty(0, np.int64),) * 3
    for width in np.unique(widths[has_all_terms]):
        window_idx = np.flatnonzero(has_all_terms & (widths == width))
        for batch in np.array_split(
            window_idx, 1 + len(window_idx) * width // _CANDIDATES_PER_STEP
        ):
            phrases = query_terms[window_starts[batch, None] + np.arange(width)].astype(
                np.int64
            )
            for phrase_idx, start, stop in _find_phrase_occurrences(
                postings, phrases, max_gap
            ):
                within_doc = (
                    stop <= doc_starts[np.searchsorted(doc_starts, start, "right")]
                )
                kind = 2 * text_to_item[text_idx[batch[phrase_idx]]] + (
                    stop - start == width
                )
                new_spans = (kind[within_doc], start[within_doc], stop[within_doc])
                spans = _merge_overlapping_spans(
                    *map(np.concatenate, zip(spans, new_spans))
                )

    kind, start, stop = spans
    doc_idx = np.searchsorted(doc_starts, start, "right") - 1
    return pa.table(
        {
            "doc_id": doc_ids[doc_idx],
            "item_id": item_ids.take(kind // 2),
            "start": start - doc_starts[doc_idx],
            "stop": stop - doc_starts[doc_idx],
            "exact": kind % 2 == 1,
        }
    )


def _search_block(
    index: DataFrame, block: list, window: int, max_gap: int
) -> DataFrame:
    spark = index.sparkSession
    item_ids = pa.array([row.item_id for row in block], pa.string()).dictionary_encode()
    words = split_words(
        pa.array([row.text for row in block], pa.binary()), NOT_ALPHANUMERIC
    )
    terms = words.strings().dictionary_encode()
    text_to_item = item_ids.indices.to_numpy().astype(np.int64)
    broadcast_items = spark.sparkContext.broadcast(
        (item_ids.dictionary, text_to_item, terms.indices.to_numpy(), words.counts())
    )
    query_terms = pa.concat_arrays([pa.array([_DIRECTORY_TERM]), terms.dictionary])
    query_terms = spark.createDataFrame(
        pa.table({"term": query_terms, "number": np.arange(len(query_terms)) - 1})
    )

    def search(posting_lists: pa.Table) -> pa.Table:
        return _search_segment(posting_lists, broadcast_items.value, window, max_gap)

    posting_lists = index.join(broadcast(query_terms), "term").drop("term")
    matches = materialize(
        posting_lists.groupBy("segment").applyInArrow(search, _MATCHES_SCHEMA)
    )
    broadcast_items.destroy()
    return matches


def _split_query_blocks(items: DataFrame, block_bytes: int) -> Iterator[list]:
    """Yield one or more blocks of items. Only a block's last item can push it over the limit."""
    block, size = [], 0
    for row in items.toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row.item_id) + len(row.text)
    yield block


def find_passages(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    max_gap: int = 2,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Find passages matching ``window`` consecutive words of ``items`` (``item_id``, ``text``).

    A shorter item with at least one word forms a single window. A document matches a window if it
    contains the words in order, either contiguously (``exact``) or with up to ``max_gap`` other
    words among them. Overlapping matches with the same item and ``exact`` flag are merged into one
    row: ``doc_id``, ``item_id`` as a string, and the word positions ``start`` and ``stop``. A null
    ``item_id`` becomes the empty string. Items are broadcast in blocks of ``block_bytes``, and
    each block requires one scan of the index.
    """
    if window < 1 or max_gap < 0:
        raise ValueError("The window must be positive and the gap must not be negative")
    items = items.filter(length("text") > 0).select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
        col("text").cast("binary"),
    )
    blocks = _split_query_blocks(items.distinct(), block_bytes)
    return reduce(
        DataFrame.union, (_search_block(index, b, window, max_gap) for b in blocks)
    )
