"""Language identification with a small convolutional network over UTF-8 bytes.

Each text is split into fixed-length windows. Filters of several widths are convolved over each
window's byte embeddings, max-pooled and passed to a softmax. Window probabilities are then
averaged, weighted by length. Training uses a bounded sample; inference reads every text in full.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    pmod,
    regexp_like,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from commitsift.llm.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from commitsift.llm.texts import make_text_udf
from commitsift.operators.skew import skew_join
from commitsift.storage import materialize, scratch_scope

UNDETERMINED = "und"
WINDOW_BYTES = 96
FILTER_WIDTHS = (1, 2, 3, 4)

_WIDEST = max(FILTER_WIDTHS)
_EMBEDDING_SIZE = 8
_PADDING_ID = 256
_WINDOWS_PER_BATCH = 64
_EXCERPT_CHARACTERS = 256
_LEARNING_RATE = 0.02

# Lowercase A to Z so that uppercase text needs no separate training data.
_BYTE_TO_SYMBOL = np.array(list(bytes(range(256)).lower()))


class _Network(NamedTuple):
    """Network weights. Narrower filters are padded to the maximum width with trailing zero rows."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte n-grams and filter activations, indexed by position and window."""
        ngrams = sliding_window_view(windows.T, _WIDEST, axis=0)
        patches = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        return ngrams, (patches @ self.filters).reshape(WINDOW_BYTES, len(windows), -1)

    def classify(self, activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled features and language probabilities for each window."""
        pooled = np.maximum(activations.max(axis=0) + self.filter_bias, 0)
        logits = pooled.astype(np.float64) @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "_Network":
        """Compute the mean cross-entropy gradient, which flows only through each filter's argmax."""
        ngrams, activations = self.convolve(windows)
        pooled, grad_logits = self.classify(activations)
        rows = np.arange(len(windows))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.output.T * (pooled > 0)
        argmax_ngrams = ngrams[activations.argmax(axis=0), rows[:, None]]
        patches = self.embedding.take(argmax_ngrams, axis=0).reshape(*pooled.shape, -1)
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        return _Network(
            np.column_stack(
                [
                    np.bincount(argmax_ngrams.ravel(), grad, _PADDING_ID + 1)
                    for grad in grad_embedded.T
                ]
            ),
            np.einsum("wfp,wf->pf", patches, grad_pooled) * (self.filters != 0),
            grad_pooled.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Extract a window plus trailing filter context at each start, padded from its stop onward."""
    positions = starts[:, None] + np.arange(WINDOW_BYTES + _WIDEST - 1)
    symbols = _BYTE_TO_SYMBOL.take(data.take(positions, mode="clip"))
    return np.where(positions < stops[:, None], symbols, _PADDING_ID)


def _init_network(
    n_languages: int, filters_per_width: int, rng: np.random.Generator
) -> _Network:
    fan_in = np.repeat(FILTER_WIDTHS, filters_per_width) * _EMBEDDING_SIZE
    filter_mask = np.arange(_WIDEST * _EMBEDDING_SIZE)[:, None] < fan_in
    weights = (
        rng.normal(0, 0.3, (_PADDING_ID + 1, _EMBEDDING_SIZE)),
        rng.normal(0, 1, filter_mask.shape) * filter_mask / np.sqrt(fan_in),
        np.zeros(len(fan_in)),
        rng.normal(0, 0.1, (len(fan_in), n_languages)),
        np.zeros(n_languages),
    )
    return _Network(*(values.astype(np.float32) for values in weights))


def _train(
    excerpts: pa.Array,
    lang_counts: np.ndarray,
    filters_per_width: int,
    steps: int,
    seed: int,
) -> _Network:
    """Train with Adam on random crops of excerpts, grouped by language as in ``lang_counts``."""
    rng = np.random.default_rng(seed)
    (data, offsets), lang_offsets = flatten_bytes(excerpts), sizes_to_offsets(
        lang_counts
    )
    network = _init_network(len(lang_counts), filters_per_width, rng)
    first_moments, second_moments = (
        [np.zeros(weights.shape) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        labels = rng.integers(len(lang_counts), size=_WINDOWS_PER_BATCH)
        excerpt_idx = lang_offsets[labels] + rng.integers(lang_counts[labels])
        # About half of the crops are short, to mimic short texts and the last window of long ones.
        lengths = rng.integers(_WIDEST, 2 * WINDOW_BYTES, len(labels))
        max_offset = np.maximum(
            offsets[excerpt_idx + 1] - offsets[excerpt_idx] - lengths, 0
        )
        starts = offsets[excerpt_idx] + rng.integers(max_offset + 1)
        windows = _extract_windows(
            data, starts, np.minimum(starts + lengths, offsets[excerpt_idx + 1])
        )

        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        grads = network.gradient(windows, labels)
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and its language labels."""

    languages: tuple[str, ...]
    network: _Network | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities as a length-weighted mean over its windows."""
        data, offsets = flatten_bytes(texts)
        lengths = np.diff(offsets)
        window_counts = -(-lengths // WINDOW_BYTES)
        text_idx = parent_indices(window_counts)
        starts = offsets[text_idx] + WINDOW_BYTES * concat_ranges(0, window_counts)
        stops = offsets[text_idx + 1]
        weights = np.minimum(stops - starts, WINDOW_BYTES) / lengths[text_idx]
        mean_probs = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_idx), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            _, activations = self.network.convolve(
                _extract_windows(data, starts[batch], stops[batch])
            )
            _, probs = self.network.classify(activations)
            np.add.at(mean_probs, text_idx[batch], probs * weights[batch, None])
        return np.minimum(mean_probs, 1)

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the predicted language, ``lang_pred``, and its probability, ``score``.

        Ties go to the first language by name. Returns ``und`` with score 0 if the text is null or
        contains no letters, or if there was no usable training data.
        """

        def identify_texts(texts: pa.Array) -> pa.Array:
            probs = self.probabilities(texts)
            labels = pa.array(self.languages).take(probs.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [labels, probs.max(axis=1)], ["lang_pred", "score"]
            )

        unknown = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        if self.network is None:
            return unknown
        prediction = make_text_udf(
            identify_texts, "struct<lang_pred: string, score: double>"
        )(text)
        return when(_has_letter(text), prediction).otherwise(unknown)


def _has_letter(text: Column | str) -> Column:
    return regexp_like(text, lit(r"\p{L}"))


def _sample_excerpts(labelled: DataFrame, sample_rows: int, seed: int) -> pa.Table:
    """Sample up to ``sample_rows`` distinct excerpts at random offsets, balanced by language."""
    labelled = labelled.select("lang", "text").dropna(subset="lang")
    lang_counts = materialize(labelled.groupBy("lang").count())
    text_hash = xxhash64("text", lit(seed))
    max_offset = greatest(length("text") - _EXCERPT_CHARACTERS, lit(0))
    excerpts = labelled.filter(_has_letter("text")).select(
        "lang",
        substring(
            "text", pmod(text_hash, max_offset + 1) + 1, _EXCERPT_CHARACTERS
        ).alias("excerpt"),
        (shiftrightunsigned(text_hash, 11) / 2**53).alias("share"),
    )
    # Approximate each row's rank by hash within its language.
    ranked = skew_join(excerpts, lang_counts, ["lang"]).withColumn(
        "rank", col("share") * col("count")
    )
    sample = ranked.filter(col("rank") < sample_rows).distinct()
    sample = (
        sample.orderBy("rank", "lang", "excerpt")
        .limit(sample_rows)
        .select("lang", "excerpt")
    )
    return sample.toArrow().sort_by([("lang", "ascending"), ("excerpt", "ascending")])


def fit_language_identifier(
    labelled: DataFrame,
    sample_rows: int = 20_000,
    filters_per_width: int = 16,
    steps: int = 1_200,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a model to predict ``lang`` from ``text`` on excerpts of up to ``sample_rows`` rows.

    Rows with a null language or no letters are skipped, duplicate rows count once and other
    columns are ignored. Training is deterministic regardless of input partitioning.
    """
    with scratch_scope(labelled.sparkSession):
        sample = _sample_excerpts(labelled, sample_rows, seed)
    if not sample.num_rows:
        return LanguageIdentifier((), None)
    languages, lang_counts = sample["lang"].value_counts().flatten()
    excerpts = sample["excerpt"].combine_chunks()
    network = _train(excerpts, lang_counts.to_numpy(), filters_per_width, steps, seed)
    return LanguageIdentifier(tuple(languages.to_pylist()), network)
