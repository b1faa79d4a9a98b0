import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from commitsift.llm import jaccard_join
from commitsift.llm.arrays import hash_integers
from commitsift.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from commitsift.llm.part_enum import ShingleSets, Similarity
from commitsift.llm.queries import duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    apply_random_edits,
    generate_text,
    tokenize_words,
)


def shingles(text, width):
    words = tokenize_words(text)
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_jaccard_join(
    texts: dict, width: int, threshold_percent: int
) -> tuple[dict, dict]:
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = {
        (left, right): intersection / union
        for left, right in combinations(sorted(sets), 2)
        if 2 * min(len(sets[left]), len(sets[right]))
        >= max(len(sets[left]), len(sets[right]))
        and (intersection := len(sets[left] & sets[right]))
        and 100 * intersection
        >= threshold_percent
        * (union := len(sets[left]) + len(sets[right]) - intersection)
    }
    component = {doc_id: doc_id for doc_id in sets}
    while any(component[left] != component[right] for left, right in edges):
        for left, right in edges:
            component[left] = component[right] = min(component[left], component[right])
    groups = {
        doc_id: {
            "n_shingles": len(sets[doc_id]),
            "component_id": component[doc_id],
            "n_links": sum(doc_id in edge for edge in edges),
        }
        for doc_id in sets
    }
    return groups, edges


def generate_near_duplicate_texts() -> list:
    """Generate clusters of varying size and similarity, a transitive chain, texts sharing a passage, and edge cases."""
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a  B", "a b c"]
    for length in [*range(1, 40, 2), 60, 90, 135, 200, 3_000]:
        base = generate_text(rng, length)
        texts += [
            base,
            base,
            base + " tail",
            " ".join(base.split()[: length * 9 // 10]),
        ]
        texts += [
            apply_random_edits(rng, base, edits * length // 200)
            for edits in range(1, 6)
        ]
    cluster_base = generate_text(rng, 150)
    passage = generate_text(rng, 100)
    chain_words = generate_text(rng, 400).split()
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(0, 5)) for _ in range(120)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 60))}" for _ in range(60)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    rng.shuffle(texts)
    return texts


@given(
    st.integers(1, 3_000),
    st.floats(0, 1),
    st.sampled_from([50, 80, 85, 100]),
    st.integers(0),
)
def test_sets_at_the_threshold_share_a_signature(
    n_common, left_fraction, percent, seed
):
    n_differences = n_common * (100 - percent) // percent
    elements = hash_integers(np.arange(n_common + n_differences) + seed % 2**40)
    n_left_only = round(n_differences * left_fraction)
    left = elements[: n_left_only + n_common]
    right = elements[n_left_only:]
    sets = ShingleSets(np.concatenate([left, right]), np.array([len(left), len(right)]))
    signatures = Similarity(4, percent / 100).signatures(sets)
    set_indices = np.repeat(signatures.owner, np.diff(signatures.offsets))
    assert set(signatures.values[set_indices == 0]) & set(
        signatures.values[set_indices == 1]
    )


@pytest.mark.parametrize(
    ("width", "percent", "cell"), [(4, 85, 8_000), (1, 50, 100_000)]
)
def test_groups_match_brute_force(spark, as_if_large, width, percent, cell):
    texts = dict(enumerate(generate_near_duplicate_texts(), -50))
    docs_df = make_corpus_df(spark, list(texts.values()), list(texts))
    groups_df = near_duplicate_groups(
        docs_df, Similarity(width, percent / 100), shingles_per_cell=cell
    )
    assert (
        collect_by_id(groups_df) == brute_force_jaccard_join(texts, width, percent)[0]
    )


def test_pairs_and_members_represent_each_edge_once(spark):
    texts = generate_near_duplicate_texts()
    result = similar_pairs(make_corpus_df(spark, texts), shingles_per_cell=8_000)
    class_ids = {
        doc_id: row["class_id"] for doc_id, row in collect_by_id(result.members).items()
    }
    _, edges = brute_force_jaccard_join(dict(enumerate(texts)), 5, 80)
    expected = {
        (*sorted(map(class_ids.get, edge)), jaccard)
        for edge, jaccard in edges.items()
        if jaccard < 1
    }
    assert sorted(map(tuple, result.pairs.collect())) == sorted(expected)
    assert all(
        class_ids[left] == class_ids[right]
        for (left, right), jaccard in edges.items()
        if jaccard == 1
    )


def test_shared_passage_alone_produces_few_candidates(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 120)
    docs_df = make_corpus_df(
        spark, [f"{generate_text(rng, 120)} {passage}" for _ in range(500)]
    )
    docs_df = docs_df.select("doc_id", "text")
    members_df = jaccard_join._group_identical_sets(docs_df, Similarity())
    buckets_df = jaccard_join._build_candidate_buckets(
        docs_df, members_df, Similarity()
    )
    assert buckets_df.select("doc_id").distinct().count() < 10


@pytest.mark.parametrize("own_words", [0, 50], ids=["close copies", "one template"])
def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch, own_words):
    rng = random.Random(3)
    base = generate_text(rng, 300)
    verified_row_counts = []
    original_verify = jaccard_join._verify
    texts = [apply_random_edits(rng, base, 2 if i % 100 else 9) for i in range(600)]
    texts = [base, *(f"{text} {generate_text(rng, own_words)}" for text in texts)]

    def verify_spy(tiles_df, *args):
        verified_row_counts.append(tiles_df.count())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    groups_df = near_duplicate_groups(
        make_corpus_df(spark, texts), shingles_per_cell=10_000
    )
    assert (
        collect_by_id(groups_df)
        == brute_force_jaccard_join(dict(enumerate(texts)), 5, 80)[0]
    )
    assert verified_row_counts[0] < 3 * len(texts)


def test_drop_near_duplicates_keeps_one_row_per_group_and_id(spark):
    texts = ["a b c", "A b c", "a b c", "a b c", None, None, "d", "e", "d"]
    docs_df = make_corpus_df(spark, texts, [5, 4, 4, None, 6, 7, 8, 8, 9])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_id(deduplicated_df).items()
    } == {
        4: "a b c",
        6: None,
        7: None,
        8: "e",
        9: "d",
    }


def test_empty_input(spark):
    assert near_duplicate_groups(make_corpus_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir, sample):
    texts = {row["doc_id"]: row["text"] for row in sample("documents")}
    expected, edges = brute_force_jaccard_join(texts, 4, 85)
    assert any(jaccard < 1 for jaccard in edges.values())
    assert collect_by_id(duplicate_groups(spark, sample_dir)) == expected
