import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from commitsift.llm.quality import STATISTICS, document_statistics, fit_quality_model
from commitsift.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    frame,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_labelled_examples(seed: int, count: int) -> tuple[list[str], list[int]]:
    """Generate texts and labels: 1 for clean prose, 0 for deliberately corrupted prose."""
    rng = random.Random(seed)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "$$ "),
        lambda text: text[:20] * 30,
    ]
    labels = [int(i % 4 > 0) for i in range(count)]
    texts = [generate_text(rng, rng.randint(40, 400)) for _ in labels]
    return [
        text if is_clean else rng.choice(corruptions)(text)
        for text, is_clean in zip(texts, labels)
    ], labels


def scores(spark, model, texts) -> list[float]:
    predictions = collect_by_id(
        make_corpus_df(spark, texts).select("doc_id", model.score().alias("p"))
    )
    return [predictions[doc_id]["p"] for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = generate_labelled_examples(1, 300)
    edge_case_labels = [(0, 0), (None, 1), (1, None), (2, 7), (9_999, 0)]
    labels_df = frame(spark, [*enumerate(labels), *edge_case_labels], LABELS_SCHEMA)
    return fit_quality_model(make_corpus_df(spark, texts + EDGE_CASE_TEXTS), labels_df)


def test_classifies_unseen_texts(spark, model):
    texts, labels = generate_labelled_examples(2, 200)
    assert [int(score >= 0.3) for score in scores(spark, model, texts)] == labels


def test_log_density_matches_gaussian_formula(model):
    texts, labels = generate_labelled_examples(1, 300)
    features, labels = document_statistics(pa.array(texts)), np.array(labels)
    class_covs = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    pooled_cov = 0.25 * class_covs[0] + 0.75 * class_covs[1]
    covariance = 0.9 * (0.9 * class_covs[1] + 0.1 * pooled_cov) + 0.1 * np.diag(
        features.var(axis=0).clip(1e-4)
    )
    centred = features - features[labels == 1].mean(axis=0)
    distances = np.einsum("ij,jk,ik->i", centred, np.linalg.inv(covariance), centred)
    expected = np.log(226 / 302) - (np.linalg.slogdet(covariance)[1] + distances) / 2
    assert model.good.log_density(features) == pytest.approx(expected)


def test_edge_case_scores_are_valid_and_independent_of_batching(spark, model):
    actual = scores(spark, model, EDGE_CASE_TEXTS)
    assert all(0 <= score <= 1 for score in actual)
    assert actual[0] == actual[1]
    unbatched_features = [
        document_statistics(pa.array([text], pa.string())) for text in EDGE_CASE_TEXTS
    ]
    assert actual == pytest.approx(model.probabilities(np.vstack(unbatched_features)))
    assert unbatched_features[0].shape == (1, len(STATISTICS))
    assert scores(spark, model, []) == []


def test_long_text_is_scored_without_truncation(spark, model):
    clean_prefix = generate_text(random.Random(3), 400)
    assert scores(spark, model, [clean_prefix + " $$$" * 500_000])[0] < 0.01


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    fitted_model = fit_quality_model(
        make_corpus_df(spark, ["a", None]), frame(spark, labels, LABELS_SCHEMA)
    )
    assert scores(spark, fitted_model, ["some text", None]) == pytest.approx(
        [expected] * 2
    )


def test_query_accuracy_on_held_out_fold(spark, sample_dir, sample):
    predictions = collect_by_id(quality_scores(spark, sample_dir))
    assert predictions.keys() == {row["doc_id"] for row in sample("documents")}
    for doc_id, row in predictions.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.3)
    held_out = [
        row for row in sample("labels") if predictions[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                predictions[row["doc_id"]]["predicted"] == row["quality"]
                for row in held_out
            ]
        )
        > 0.97
    )
