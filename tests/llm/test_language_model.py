import random
import zlib
from collections import Counter
from math import log10, sqrt

import numpy as np
import pytest

from commitsift.llm import count_filter, counting, language_model
from commitsift.llm.arrays import hashes_to_buckets, hash_integers
from commitsift.llm.count_filter import (
    CountFilter,
    build_shard_filter,
    dequantize_counts,
    quantize_counts,
)
from commitsift.llm.language_model import fit_language_model
from commitsift.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    generate_text,
    tokenize_words,
)
from tests.support import assert_same_rows

END_TOKEN = " "


def compute_exact_scores(
    training_texts: list, texts: dict, order: int, strength: float
) -> dict:
    """Compute reference scores using a dictionary of n-gram counts instead of the count filter."""

    def quantized_count(ngram) -> float:
        lower_bound = 2 ** counts[ngram].bit_length() // 2
        return sqrt(lower_bound * (2 * lower_bound - 1))

    def iter_ngrams_by_position(text):
        tokens = [END_TOKEN, *tokenize_words(text), END_TOKEN]
        for stop in range(2, len(tokens) + 1):
            yield [
                tuple(tokens[stop - n : stop]) for n in range(1, min(order, stop) + 1)
            ]

    counts = Counter(
        ngram
        for text in training_texts
        for ngrams in iter_ngrams_by_position(text)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    scores = {}
    smoothed_total = sum(unigram_counts) + len(unigram_counts) + 1
    for doc_id, text in texts.items():
        row = scores[doc_id] = dict.fromkeys(
            ["n_tokens", "n_known", "base_score", "score"], 0
        )
        for unigram, *higher_order_ngrams in iter_ngrams_by_position(text):
            row["n_tokens"] += 1
            row["n_known"] += unigram in counts
            row["base_score"] += log10((counts[unigram] + 1) / smoothed_total)
            probability = (quantized_count(unigram) + 1) / smoothed_total
            for ngram in higher_order_ngrams:
                denominator = quantized_count(ngram[:-1]) + strength
                posterior = (
                    quantized_count(ngram) + strength * probability
                ) / denominator
                probability = 0.3 * probability + 0.7 * posterior
            row["score"] += log10(probability)
    return scores


def test_filter_never_underestimates_and_rarely_overestimates():
    keys = np.sort(hash_integers(np.arange(50_000)))
    counts = np.random.default_rng(0).zipf(1.7, 50_000)
    shard_ids = hashes_to_buckets(keys, 4)
    shard_filters = [
        (n, build_shard_filter(keys[shard_ids == n], counts[shard_ids == n]))
        for n in range(4)
    ]
    full_filter = CountFilter.assemble(4, shard_filters)
    assert (full_filter.levels(keys) >= quantize_counts(counts)).all()
    assert (full_filter.levels(keys) > quantize_counts(counts)).mean() < 0.02
    assert (
        full_filter.levels(hash_integers(np.arange(50_000, 99_000))).astype(bool).mean()
        < 0.02
    )
    partial_filter = CountFilter.assemble(4, shard_filters[1:2])
    assert (
        partial_filter.levels(keys) == full_filter.levels(keys) * (shard_ids == 1)
    ).all()


def test_quantization_error_is_within_50_percent():
    counts = np.array([0, 1, 2, 3, 4, 1_000, 2**40])
    assert dequantize_counts(quantize_counts(counts)) == pytest.approx(counts, rel=0.5)


@pytest.mark.parametrize("order", [1, 3])
def test_broadcast_and_shuffle_scores_match_reference(spark, monkeypatch, order):
    # Make the filter sparse enough to avoid false positives.
    monkeypatch.setattr(count_filter, "BITS_PER_ENTRY", 2_000)
    monkeypatch.setattr(counting, "KEYS_PER_SHARD", 3_000)
    monkeypatch.setattr(language_model, "_GROUP_BYTES", 20_000)
    rng = random.Random(1)
    texts = [
        generate_text(rng, rng.randint(1, 200)) for _ in range(80)
    ] + EDGE_CASE_TEXTS * 2
    model = fit_language_model(make_corpus_df(spark, texts[20:]), order, strength=5)
    broadcast_scores_df = model.score(make_corpus_df(spark, texts))
    assert (
        "Join"
        not in broadcast_scores_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(
        broadcast_scores_df,
        model.score(make_corpus_df(spark, texts), broadcast_bytes=0),
    )
    expected = compute_exact_scores(texts[20:], dict(enumerate(texts)), order, 5)
    assert collect_by_id(broadcast_scores_df) == {
        doc_id: pytest.approx(row) for doc_id, row in expected.items()
    }


def test_shuffle_matches_broadcast_for_small_model_and_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(counting, "KEYS_PER_SHARD", 100)
    monkeypatch.setattr(language_model, "_GROUP_BYTES", 2_000)
    texts = [generate_text(random.Random(seed), 50) for seed in range(60)]
    model = fit_language_model(make_corpus_df(spark, texts[:3]))
    docs_df = make_corpus_df(spark, texts)
    assert_same_rows(model.score(docs_df, broadcast_bytes=0), model.score(docs_df))


def test_score_depends_on_word_order(spark):
    model = fit_language_model(make_corpus_df(spark, ["one two three four"] * 200))
    actual = collect_by_id(
        model.score(make_corpus_df(spark, ["one two three four", "four three two one"]))
    )
    assert actual[0]["base_score"] == pytest.approx(actual[1]["base_score"])
    assert actual[0]["score"] > actual[0]["base_score"] > actual[1]["score"]


@pytest.mark.parametrize("limit", [-1, 1_000])
def test_handles_empty_tables_and_duplicate_or_null_ids(spark, limit):
    model = fit_language_model(make_corpus_df(spark, []))
    assert model.score(make_corpus_df(spark, []), limit).collect() == []
    actual = collect_by_id(
        model.score(make_corpus_df(spark, ["a", "b c", "d"], [1, 1, None]), limit)
    )
    assert actual == {1: {"n_tokens": 3, "n_known": 0, "base_score": 0, "score": 0}}


def test_query_matches_reference_and_beats_baseline_on_held_out_fold(
    spark, sample_dir, sample
):
    texts = {row["doc_id"]: row["text"] for row in sample("documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    training_texts = [
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    ]
    actual = collect_by_id(language_model_scores(spark, sample_dir))
    expected = compute_exact_scores(training_texts, texts, 2, 30)
    for column in ("n_tokens", "n_known", "base_score"):
        actual_metric, expected_metric = (
            [rows[doc_id][column] for doc_id in texts] for rows in (actual, expected)
        )
        assert actual_metric == pytest.approx(expected_metric, rel=1e-9)
    actual_metric, expected_metric = (
        sum(row["score"] for row in rows.values()) for rows in (actual, expected)
    )
    assert actual_metric == pytest.approx(expected_metric, rel=0.005)
    assert {doc_id for doc_id, row in actual.items() if row["held_out"]} == held_out_ids
    n_train_tokens = sum(len(tokenize_words(text)) + 1 for text in training_texts)
    assert {row["train_tokens"] for row in actual.values()} == {n_train_tokens}
    assert (
        sum(
            actual[doc_id]["score"] - actual[doc_id]["base_score"]
            for doc_id in held_out_ids
        )
        > 0
    )
