import hashlib
import random
from itertools import combinations

import pytest

from commitsift.llm import inverted_index
from commitsift.llm.decontamination import measure_contamination, drop_contaminated
from commitsift.llm.inverted_index import build_index, find_passages
from commitsift.llm.queries import benchmark_overlap
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    frame,
    tokenize_words,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(
    texts: dict, items: list[tuple], window: int, max_gap: int
) -> dict:
    items_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text, WORD_PATTERN)
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            item_ids = items_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            )
            item_ids.add("" if item_id is None else str(item_id))
    offset_patterns = [
        (0, *rest)
        for width in set(map(len, items_by_ngram))
        for rest in combinations(range(1, width + max_gap), width - 1)
    ]
    expected = {}
    for doc_id, text in texts.items():
        words, hit_positions, exact_ids, near_ids = (
            tokenize_words(text, WORD_PATTERN),
            set(),
            set(),
            set(),
        )
        for offsets in offset_patterns:
            for start, ngram in enumerate(zip(*(words[offset:] for offset in offsets))):
                if ngram in items_by_ngram and offsets[-1] < len(offsets):
                    hit_positions.update(range(start, start + len(offsets)))
                    exact_ids |= items_by_ngram[ngram]
                near_ids |= items_by_ngram.get(ngram, set())
        expected[doc_id] = {
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "item_ids": sorted(exact_ids),
            "near_item_ids": sorted(near_ids - exact_ids),
        }
    return expected


@pytest.mark.parametrize("max_gap", [0, 2])
def test_contamination_matches_brute_force_on_dense_random_texts(
    spark, as_if_large, monkeypatch, max_gap
):
    monkeypatch.setattr(inverted_index, "_CANDIDATES_PER_STEP", 200)
    rng = random.Random(max_gap)

    def random_text(max_words: int) -> str:
        return " ".join(
            rng.choices(["a", "B,", "c-d", "é", "7"], k=rng.randint(0, max_words))
        )

    texts = [random_text(60) for _ in range(150)] + EDGE_CASE_TEXTS + ["a " * 5_000]
    items = [(i % 25, random_text(9)) for i in range(30)]
    items += [
        (None, "x"),
        (40, None),
        (41, "?!"),
        (42, "a a a a a a"),
        (42, "a a a a a a"),
    ]
    index = build_index(make_corpus_df(spark, texts), 1_500)
    benchmark_df = frame(spark, items, ITEMS_SCHEMA)
    result_df = measure_contamination(index, benchmark_df, 5, max_gap)
    assert collect_by_id(result_df) == brute_force_contamination(
        dict(enumerate(texts)), items, 5, max_gap
    )


def test_passage_positions_respect_document_boundaries_regardless_of_block_size(spark):
    texts = [
        "so One, two: THREE four!",
        "one two",
        "three",
        "one big two three",
        "three two one",
    ]
    index = build_index(
        make_corpus_df(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    )
    items_df = frame(
        spark,
        [(7, "one two three four"), (8, "big"), (9, "absent words")],
        ITEMS_SCHEMA,
    )
    passages_df = find_passages(index, items_df, window=3, max_gap=1)
    expected = [(0, "7", 1, 5, True), (3, "7", 0, 4, False), (3, "8", 1, 2, True)]
    assert sorted(map(tuple, passages_df.collect())) == expected
    assert_same_rows(
        find_passages(index, items_df, window=3, max_gap=1, block_bytes=1), passages_df
    )


def test_drop_contaminated_handles_duplicate_and_null_ids(spark):
    docs_df = make_corpus_df(
        spark, ["a leak", "fine", "fine", None, "leak", "fine"], [1, 2, 2, 3, 4, None]
    )
    clean_df = drop_contaminated(docs_df, frame(spark, [(1, "Leak.")], ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns and collect_by_id(clean_df).keys() == {
        2,
        3,
    }


def test_empty_tables(spark):
    assert measure_contamination(
        build_index(make_corpus_df(spark, [])), frame(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
    result_df = measure_contamination(
        build_index(make_corpus_df(spark, ["a b", None])),
        frame(spark, [], ITEMS_SCHEMA),
    )
    assert collect_by_id(result_df) == brute_force_contamination(
        {0: "a b", 1: None}, [], 10, 2
    )


def test_query_matches_brute_force(spark, sample_dir, sample):
    texts = {row["doc_id"]: row["text"] for row in sample("documents")}
    expected = brute_force_contamination(
        texts, [tuple(row.values()) for row in sample("benchmark")], 10, 0
    )
    assert any(row["n_hit"] for row in expected.values())
    assert collect_by_id(benchmark_overlap(spark, sample_dir).drop("n_near_items")) == {
        doc_id: {
            "n_words": row["n_words"],
            "n_hit": row["n_hit"],
            "n_items": len(row["item_ids"]),
            "items_sha256": hashlib.sha256(
                ",".join(row["item_ids"]).encode()
            ).hexdigest(),
            "contaminated": row["n_hit"] > 0,
        }
        for doc_id, row in expected.items()
    }
