"""Classify performance matches into the optimisation categories used in manual reviews."""

import logging
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, avg, col, lit

from commitsift.frames import collect_config_rows
from commitsift.functions.patterns import PatternSets
from commitsift.learning.performance import is_held_out
from commitsift.learning.tokens import (
    commit_tokens,
    prune_files_to_paths,
    save_model_in_background,
    with_features,
)
from commitsift.operators.mining import (
    DEFAULT_CANDIDATE_FILTER,
    CommitGate,
    distinct_commits,
    find_performance_matches,
)
from commitsift.operators.reviews import categories, get_reviewed_commits
from commitsift.schemas import COMMIT_KEY, HASH_FIRST_KEY
from commitsift.sinks.versions import resolve_location
from commitsift.storage import checkpoint, materialize

logger = logging.getLogger(__name__)


class CategorizationResult(NamedTuple):
    """Categorised matches and the held-out accuracy per category."""

    matches: DataFrame
    held_out_accuracy: dict[str, float]


def _fit(train_df: DataFrame, max_categories: int) -> PipelineModel | None:
    """Fit a Naive Bayes classifier, or return None if there are no categories.

    Naive Bayes only aggregates counts in a single pass, so training is deterministic.
    """
    category_df = train_df.select("reviewed_category").distinct()
    names = sorted(
        name
        for (name,) in collect_config_rows(category_df, max_categories, "categories")
    )
    if not names:
        return None
    label = array_position(lit(names), col("reviewed_category")) - 1
    # Nearly all hashed features are unused, so add-one smoothing would dominate small classes.
    classifier = NaiveBayes(smoothing=0.1).fit(
        with_features(train_df.withColumn("label", label))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=names
    )
    return PipelineModel([classifier, label_decoder])


def categorize_matches(
    commits: DataFrame,
    patterns: PatternSets,
    reviews: DataFrame,
    model_dir: str,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
    max_categories: int = 500,
) -> CategorizationResult:
    """Train on categorised commits, including non-matches, save the model and classify all matches.

    The model stores a weight per category and hashed feature and must fit in one process's memory.
    Input with more than ``max_categories`` distinct categories is rejected; increase that memory
    when raising the limit.
    """
    labels = categories(reviews)
    tokens = commit_tokens().alias("tokens")
    reviewed = get_reviewed_commits(
        commits.filter(~is_held_out()), reviews, "message", prune_files_to_paths()
    )
    train_df = reviewed.join(labels, HASH_FIRST_KEY).select("reviewed_category", tokens)
    model = _fit(checkpoint(train_df), max_categories)

    matches = find_performance_matches(commits, patterns, tokens, gate=candidate_filter)
    if model is None:
        predictions = matches.withColumn("predicted_category", lit(None).cast("string"))
    else:
        predictions = model.transform(with_features(matches))
    labelled = predictions.join(labels, HASH_FIRST_KEY, "left")
    held_out = is_held_out().alias("held_out")
    with (
        save_model_in_background(commits.sparkSession, model, model_dir)
        if model
        else nullcontext()
    ):
        result = materialize(
            labelled.select(
                *COMMIT_KEY, held_out, "reviewed_category", "predicted_category"
            )
        )

    is_correct = col("predicted_category").eqNullSafe(col("reviewed_category"))
    test_df = result.filter("held_out").dropna(subset="reviewed_category")
    accuracy_df = test_df.groupBy("reviewed_category").agg(avg(is_correct.cast("int")))
    accuracy = dict(
        sorted(collect_config_rows(accuracy_df, max_categories, "categories"))
    )
    logger.info("Category model: held-out accuracy %s", accuracy)
    return CategorizationResult(result, accuracy)


def categorize_commits(commits: DataFrame, model_dir: str) -> DataFrame:
    """Classify commits with the model saved by :func:`categorize_matches`."""
    model = PipelineModel.load(resolve_location(commits.sparkSession, model_dir))
    tokenized = commits.select(*COMMIT_KEY, commit_tokens().alias("tokens"))
    return distinct_commits(
        model.transform(with_features(tokenized)), "predicted_category"
    )
