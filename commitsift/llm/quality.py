"""A quality classifier based on regularised quadratic discriminant analysis (Friedman, JASA 1989).

Good and bad documents are each modelled as a Gaussian over 12 document-level features. Only sums of
the features and their pairwise products are collected, so the model is fitted on every labelled
document at a constant cost to the driver.
"""

import string
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, col, posexplode

from commitsift.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    to_list_array,
    parent_indices,
    run_start_mask,
    hash_integers,
)
from commitsift.llm.texts import split_words, make_text_udf
from commitsift.operators.prefilter import bloom_filter

STATISTICS = (
    "words",
    "mean word length",
    "capitals",
    "symbols",
    "exclamation marks",
    "sentence marks",
    "line breaks",
    "short words",
    "words without a letter or digit",
    "words that repeat the one before",
    "repeated word pairs",
    "commonest word",
)
KEEP_THRESHOLD = 0.3

_PROSE_MARKS = ".,;:?'\"()-"
_SYMBOLS = "".join(char for char in string.punctuation if char not in _PROSE_MARKS)
_IS_ALPHANUMERIC = np.array([code > 127 or chr(code).isalnum() for code in range(256)])

# Smooth ratios with this pseudocount of words, so very short texts do not produce extreme values.
_PRIOR_WORDS = 20
_BYTES_PER_WORD = 6


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text, taking logs of sizes and square roots of ratios."""
    data, offsets = flatten_bytes(texts)
    histogram = np.array(
        [np.bincount(data[a:b], minlength=256) for a, b in pairwise(offsets)]
    )
    words = split_words(texts)
    word_counts = words.counts()
    hashes = words.hashes()
    text_indices = parent_indices(word_counts)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(word_counts))

    def count_characters(characters: str) -> np.ndarray:
        return histogram[:, list(characters.encode())].sum(axis=1)

    def sort_and_mark_run_starts(values: np.ndarray) -> np.ndarray:
        values = values.copy()
        for start, stop in pairwise(words.offsets.tolist()):
            values[start:stop].sort()
        return run_start_mask(text_indices, values)

    prev_hashes = np.where(run_start_mask(text_indices), 0, np.roll(hashes, 1))
    run_starts = np.flatnonzero(sort_and_mark_run_starts(hashes))
    max_word_freq = np.zeros(len(word_counts), np.int64)
    np.maximum.at(
        max_word_freq, text_indices[run_starts], np.diff(run_starts, append=len(hashes))
    )

    smoothed_words = word_counts + _PRIOR_WORDS
    smoothed_bytes = sum_per_text(words.lengths + 1) + _PRIOR_WORDS * _BYTES_PER_WORD
    ratios = [
        (count_characters(string.ascii_uppercase) + 2) / smoothed_bytes,
        count_characters(_SYMBOLS) / smoothed_bytes,
        count_characters("!") / smoothed_bytes,
        (count_characters(".,?") + 3) / smoothed_bytes,
        np.minimum(count_characters("\n") / smoothed_words, 1),
        (sum_per_text(words.lengths <= 3) + _PRIOR_WORDS / 3) / smoothed_words,
        sum_per_text(~_IS_ALPHANUMERIC[words.letters[words.starts]]) / smoothed_words,
        sum_per_text(hashes == prev_hashes) / smoothed_words,
        sum_per_text(
            ~sort_and_mark_run_starts(
                hash_integers(prev_hashes * GOLDEN_GAMMA + hashes)
            )
        )
        / smoothed_words,
        max_word_freq / smoothed_words,
    ]
    return np.column_stack(
        [
            np.log(smoothed_words),
            np.log(smoothed_bytes / smoothed_words),
            *np.sqrt(ratios),
        ]
    )


class _Gaussian(NamedTuple):
    """Parameters of one class: its mean, the Cholesky factor of its covariance and its log prior."""

    mean: np.ndarray
    cholesky: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Compute the joint log density, up to a constant shared by all classes."""
        whitened = features - self.mean
        for i, cholesky_row in enumerate(self.cholesky):
            whitened[:, i] -= (whitened[:, :i] * cholesky_row[:i]).sum(axis=1)
            whitened[:, i] /= cholesky_row[i]
        mahalanobis = np.square(whitened).sum(axis=1)
        return self.log_prior - np.log(self.cholesky.diagonal()).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A two-class Gaussian classifier. The covariances are factorised once, at fit time."""

    bad: _Gaussian
    good: _Gaussian

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, ridge: float
    ) -> "QualityModel":
        """Fit from ``moments[label]``, each class's sum of outer products of ``[1, *features]``."""

        def compute_mean_and_scatter(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            mean = sums[0, 1:] / max(sums[0, 0], 1)
            return mean, sums[1:, 1:] - sums[0, 0] * np.outer(mean, mean)

        class_counts = moments[:, 0, 0]
        log_priors = np.log((class_counts + 1) / (class_counts.sum() + 2))
        if not class_counts.all():
            zero_mean = np.zeros(len(STATISTICS))
            identity = np.eye(len(STATISTICS))
            return cls(
                *(_Gaussian(zero_mean, identity, log_prior) for log_prior in log_priors)
            )

        means, scatters = zip(*map(compute_mean_and_scatter, moments))
        pooled_covariance = sum(scatters) / class_counts.sum()
        variances = (
            compute_mean_and_scatter(moments.sum(axis=0))[1].diagonal()
            / class_counts.sum()
        )
        shrinkage_target = np.diag(np.maximum(variances, 1e-4))
        gaussians = []
        for mean, scatter, count, log_prior in zip(
            means, scatters, class_counts, log_priors
        ):
            # Shrink further towards the pooled covariance when a class has few samples per feature.
            shrinkage = max(pooling, len(STATISTICS) / (count + len(STATISTICS)))
            covariance = (
                1 - shrinkage
            ) * scatter / count + shrinkage * pooled_covariance
            covariance = (1 - ridge) * covariance + ridge * shrinkage_target
            gaussians.append(_Gaussian(mean, np.linalg.cholesky(covariance), log_prior))
        return cls(*gaussians)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of features."""
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is good. Null is scored as an empty string."""

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(document_statistics(texts)))

        return make_text_udf(score_texts, "double")(text)


def _class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer product of ``[1, *statistics]`` with itself for each ``quality`` label."""
    augmented_features = array_prepend("statistics", 1.0)
    sums = (
        examples.select(
            "quality", "statistics", posexplode(augmented_features).alias("i", "x")
        )
        .select("quality", "i", "x", posexplode(augmented_features).alias("j", "y"))
        .groupBy("quality", "i", "j")
        .agg(F.sum(col("x") * col("y")))
    )
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for *index, total in sums.collect():
        moments[*index] = total
    return moments


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, pooling: float = 0.1, ridge: float = 0.1
) -> QualityModel:
    """Fit a model on the ``documents`` (``doc_id``, ``text``) that have a ``quality`` in ``labels``.

    Each class covariance is shrunk by ``pooling`` towards the pooled covariance, then by ``ridge``
    towards the overall feature variances. Labels other than 0 and 1, null ids and extra columns are
    ignored. Labels are deduplicated but documents are not. If either class has no examples (e.g.
    empty inputs), every text is scored with the smoothed prior of the good class.
    """
    if not (0 <= pooling <= 1 and 0 < ridge <= 1):
        raise ValueError(
            "pooling must lie between 0 and 1, and ridge above 0 and at most 1"
        )

    def extract_features(texts: pa.Array) -> pa.Array:
        offsets = len(STATISTICS) * np.arange(len(texts) + 1)
        return to_list_array(document_statistics(texts).ravel(), offsets)

    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    features = bloom_filter(
        documents.select("doc_id", "text"), valid_labels, ["doc_id"]
    ).select(
        "doc_id",
        make_text_udf(extract_features, "array<double>")("text").alias("statistics"),
    )
    moments = _class_moments(features.join(valid_labels.distinct(), "doc_id"))
    return QualityModel.from_moments(moments, pooling, ridge)
