import random

import numpy as np
import pytest

from commitsift.llm import language_id
from commitsift.llm.language_id import fit_language_identifier
from commitsift.llm.queries import language_predictions
from tests.llm.support import (
    collect_by_id,
    make_corpus_df,
    frame,
    generate_text,
    with_conflicting_columns,
)

# Syllables used to generate text in three synthetic languages.
SYLLABLES = {"aa": "th er an on re", "bb": "sch ung ei ge er", "cc": "ñu ción os la an"}
LABELLED_SCHEMA = "lang string, text string"


def generate_labelled_examples(
    seed: int, counts: dict[str, int]
) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (language, generate_text(rng, rng.randint(8, 90), SYLLABLES[language]))
        for language, count in counts.items()
        for _ in range(count)
    ]


def identify(spark, model, texts) -> list[tuple]:
    predictions = collect_by_id(
        make_corpus_df(spark, texts).select("doc_id", model.identify().alias("found"))
    )
    return [
        tuple(predictions[doc_id]["found"].values()) for doc_id in range(len(texts))
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    edge_case_rows = [
        (None, "no label"),
        ("dd", None),
        ("dd", "123"),
        *[("aa", "the same")] * 300,
    ]
    rows = (
        generate_labelled_examples(1, {"aa": 600, "bb": 60, "cc": 8}) + edge_case_rows
    )
    return with_conflicting_columns(frame(spark, rows, LABELLED_SCHEMA))


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_identifier(labelled, sample_rows=90, steps=300)


def test_rare_languages_are_learned_from_a_small_sample(spark, model):
    languages, texts = zip(*generate_labelled_examples(2, dict.fromkeys(SYLLABLES, 30)))
    assert model.languages == tuple(SYLLABLES)
    assert tuple(language for language, _ in identify(spark, model, texts)) == languages


def test_sample_is_bounded_and_independent_of_partitioning(labelled):
    sample = language_id._sample_excerpts(labelled, 50, seed=0)
    assert sample.num_rows == 50
    assert sample.equals(
        language_id._sample_excerpts(labelled.repartition(7), 50, seed=0)
    )


def test_long_text_is_classified_without_truncation(spark, model):
    rng = random.Random(3)
    prefix = generate_text(rng, 30_000, SYLLABLES["aa"])
    suffix = generate_text(rng, 90_000, SYLLABLES["bb"])
    ((language, score),) = identify(spark, model, [prefix + suffix])
    assert (language, score) == (
        "bb",
        pytest.approx(len(suffix) / len(prefix + suffix), abs=0.02),
    )


def test_texts_without_letters_are_undetermined(spark, model):
    assert identify(spark, model, [None, "", " \n", "12 ?! 😀"]) == [("und", 0.0)] * 4
    assert all(
        language in SYLLABLES and 0 < score <= 1
        for language, score in identify(spark, model, ["x", "語"])
    )
    assert identify(spark, model, []) == []


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_language_identifier(frame(spark, [], LABELLED_SCHEMA))
    assert identify(spark, empty_model, ["text"]) == [("und", 0.0)]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = language_id._init_network(3, 2, rng)
    network = type(network)(*(weights.astype(np.float64) for weights in network))
    windows = rng.integers(257, size=(5, language_id.WINDOW_BYTES + 3))
    labels = rng.integers(3, size=5)

    def compute_loss() -> float:
        _, probabilities = network.classify(network.convolve(windows)[1])
        return -np.log(probabilities[range(5), labels]).mean()

    for weights, gradient in zip(network, network.gradient(windows, labels)):
        index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        weights.flat[index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[index], rel=1e-3
        )


def test_query_accuracy_on_held_out_fold(spark, sample_dir, sample):
    predictions = collect_by_id(language_predictions(spark, sample_dir))
    held_out = [
        row for row in sample("documents") if predictions[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        > 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())
