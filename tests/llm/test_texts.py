from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from commitsift.llm import counting
from commitsift.llm.arrays import bounded_slices, sizes_to_offsets
from commitsift.llm.packing import pack_sorted, unpack_sorted
from commitsift.llm.texts import NOT_ALPHANUMERIC, deduplicate_by_doc_id, split_words
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    tokenize_words,
)

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAb \n\x00_é", max_size=40) | st.text(), max_size=8
)


@given(TEXTS_STRATEGY)
def test_split_words_matches_reference_and_hashes_uniquely(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in tokenize_words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts().tolist() == [len(tokenize_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


@given(TEXTS_STRATEGY)
def test_splits_words_on_punctuation(texts):
    words = split_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    assert words.strings().to_pylist() == [
        word for text in texts for word in tokenize_words(text, pattern)
    ]


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(split_words(pa.array(variants)).hashes())) == 100


@given(st.lists(st.integers(0, 30)))
def test_bounded_slices_cover_input_and_respect_weight_limit(weights):
    batches = [
        weights[row_slice]
        for row_slice in bounded_slices(np.array(weights, np.int64), 10)
    ]
    assert [weight for batch in batches for weight in batch] == weights
    assert all(sum(batch[:-1]) < 10 for batch in batches)


@given(st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1).map(sorted)))
def test_pack_unpack_round_trip(key_lists):
    keys = np.array(sum(key_lists, []), np.uint64)
    offsets = sizes_to_offsets(list(map(len, key_lists)))
    unpacked, _ = unpack_sorted(pack_sorted(keys, offsets)[1:])
    assert unpacked.tolist() == sum(key_lists[1:], [])


@pytest.mark.parametrize("runs_per_flush", [2, 100], ids=["three hops", "one hop"])
def test_counts_are_exact_across_flushes_and_shards(spark, monkeypatch, runs_per_flush):
    monkeypatch.setattr(counting, "_MOST_RUNS_PER_FLUSH", runs_per_flush)
    monkeypatch.setattr(counting, "_KEYS_PER_FLUSH", 16)
    texts = [f"hot hot w{i % 70} v{i}" for i in range(300)] + EDGE_CASE_TEXTS
    counts_df = counting.count_keys(
        make_corpus_df(spark, texts),
        lambda batch: split_words(batch).hashes(),
        5,
        lambda _, keys, counts: pa.record_batch([counts], ["n"]),
        "n bigint",
    )
    expected = Counter(word for text in texts for word in tokenize_words(text))
    assert sorted(row.n for row in counts_df.collect()) == sorted(expected.values())


def test_deduplicate_keeps_one_row_per_doc_id(spark):
    docs_df = make_corpus_df(
        spark, ["a", "b", "b", None, None, "c", "d"], [1, 1, 1, 2, 2, None, 3]
    )
    deduplicated = collect_by_id(deduplicate_by_doc_id(docs_df))
    assert {doc_id: row["text"] for doc_id, row in deduplicated.items()} == {
        1: "b",
        2: None,
        3: "d",
    }
    assert list(deduplicated[1]) == ["text", *CONFLICTING_COLUMNS]
