"""Vectorised text utilities: size-bounded batching, word tokenization and hashing."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
)

from commitsift.llm.arrays import (
    to_binary_array,
    bounded_slices,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    hash_integers,
)
from commitsift.operators.prefilter import bloom_anti_join, bloom_filter
from commitsift.storage import materialize

# Alternative sets of word separator bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

BATCH_BYTES = 1 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8 << 20

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python workers at 8 MiB, unless the session already sets a limit.

    Spark's default suits small rows. With full documents, each task holds several off-heap buffers
    of up to 64 MiB, in both the JVM and the Python worker.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)


def text_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return row slices of about ``batch_bytes`` of text each, to bound a task's memory usage."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), batch_bytes)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``batch_bytes`` of ``text``."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in text_slices(batch["text"], batch_bytes)
        )
        # Python workers are reused across tasks and would otherwise retain their peak allocation.
        pa.default_memory_pool().release_unused()


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to size-bounded batches of texts."""
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size([pa.record_batch([texts], ["text"])])
        return pa.concat_arrays([batch_fn(batch["text"]) for batch in batches])

    # Prevent Catalyst from duplicating the call in every filter and expression that uses its result.
    return text_udf.asNondeterministic()


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the row whose ``text`` sorts last."""
    documents = documents.filter(col("doc_id").isNotNull())
    duplicate_ids = (
        documents.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return documents
    duplicate_ids = materialize(duplicate_ids)
    deduplicated = (
        bloom_filter(documents, duplicate_ids, ["doc_id"])
        .groupBy("doc_id")
        .agg(max_by(struct("*"), struct("text")).alias("row"))
        .join(duplicate_ids, "doc_id")
        .select("row.*")
    )
    return bloom_anti_join(documents, duplicate_ids, ["doc_id"]).unionByName(
        deduplicated
    )


def prepare_texts(documents: DataFrame) -> DataFrame:
    """Cap the Arrow batch size and return ``doc_id`` and ``text``, deduplicated by id."""
    limit_arrow_batch_size(documents.sparkSession)
    return deduplicate_by_doc_id(documents.select(col("doc_id").cast("bigint"), "text"))


class Words(NamedTuple):
    """A tokenized batch of texts. The words of text ``i`` span ``offsets[i]:offsets[i + 1]``."""

    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        word_bytes = self.letters[self.letters != _SPACE]
        return to_binary_array(word_bytes, sizes_to_offsets(self.lengths)).view(
            pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte chunks."""
        byte_windows = np.ndarray(
            len(self.letters) - 7, "<u8", self.letters, strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                byte_windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return hash_integers(chunks ^ hash_integers(remaining_bytes))

        hashes = hash_chunks(self.starts, self.lengths)
        long_word_indices = np.flatnonzero(self.lengths > 8)
        extra_chunk_counts = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + chunk_offsets,
                self.lengths[word_indices] - chunk_offsets,
            ),
        )
        return hashes


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Lowercase ASCII letters and split the texts on ``separators``. A null text has no words."""
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    padded_texts = pc.binary_join_element_wise(
        b"", texts.cast(pa.binary()).fill_null(b""), b" "
    )
    data, text_offsets = flatten_bytes(padded_texts)
    text_bytes = np.frombuffer(
        data.tobytes().translate(translation_table) + b" " * 8, np.uint8
    )
    is_space = text_bytes == _SPACE
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2].copy()
    return Words(
        text_bytes,
        starts,
        boundaries[1::2] - starts,
        np.searchsorted(starts, text_offsets),
    )
