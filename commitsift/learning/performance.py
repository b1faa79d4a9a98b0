"""Score all commits to find performance-related changes that the patterns miss."""

import logging
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import left, lit

from commitsift.learning.tokens import (
    commit_tokens,
    fit_scorer,
    held_out_auc,
    prune_files_to_paths,
    save_model_in_background,
    with_score,
)
from commitsift.operators.reviews import get_reviewed_commits, compute_majority_verdicts
from commitsift.schemas import COMMIT_KEY, HASH_FIRST_KEY
from commitsift.sinks.versions import resolve_location
from commitsift.storage import materialize

logger = logging.getLogger(__name__)


class ScoringResult(NamedTuple):
    """Scored rows and the ROC AUC on the held-out set."""

    scores: DataFrame
    held_out_auc: float | None


def is_held_out() -> Column:
    """Return whether a commit is in the 25% held-out set.

    Splitting by commit hash keeps duplicates from cloned repositories in the same split.
    """
    return left("commit_hash", lit(1)).isin(*"0123")


def _score_all(commits: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Score commits before deduplicating them, so only keys and scores are shuffled."""
    tokenized = commits.select(*COMMIT_KEY, commit_tokens().alias("tokens"))
    return with_score(tokenized, model).dropDuplicates(HASH_FIRST_KEY)


def classify_commits(
    commits: DataFrame, reviews: DataFrame, model_dir: str
) -> ScoringResult:
    """Train on manual review verdicts, save the model, and score every commit."""
    held_out = is_held_out().alias("held_out")
    labels = compute_majority_verdicts(reviews)
    reviewed = get_reviewed_commits(commits, reviews, "message", prune_files_to_paths())
    examples = materialize(
        reviewed.join(labels, HASH_FIRST_KEY).select(
            held_out, "verdict", commit_tokens().alias("tokens")
        )
    )
    model = fit_scorer(examples, "verdict", regularization=0.002)
    with save_model_in_background(commits.sparkSession, model, model_dir):
        auc = held_out_auc(with_score(examples, model), "verdict")
    logger.info("Performance classifier: held-out AUC %s", auc)
    scores = _score_all(commits, model).join(labels, HASH_FIRST_KEY, "left")
    return ScoringResult(scores.select(*COMMIT_KEY, held_out, "verdict", "score"), auc)


def score_commits(commits: DataFrame, model_dir: str) -> DataFrame:
    """Score commits with the model saved by :func:`classify_commits`."""
    version_dir = resolve_location(commits.sparkSession, model_dir)
    return _score_all(commits, LogisticRegressionModel.load(version_dir))
