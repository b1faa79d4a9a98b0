"""Predict from metadata alone which repositories are likely to contain performance matches."""

import logging

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    datediff,
    desc,
    lit,
    lower,
    sequence,
    transform,
)

from commitsift.functions.dates import to_utc_date
from commitsift.functions.patterns import PatternSets
from commitsift.learning.performance import ScoringResult
from commitsift.learning.tokens import (
    fit_scorer,
    held_out_auc,
    order_of_magnitude,
    save_model_in_background,
    token,
    with_score,
)
from commitsift.operators.mining import (
    DEFAULT_CANDIDATE_FILTER,
    CommitGate,
    is_performance_match,
)
from commitsift.operators.ordering import with_position
from commitsift.operators.search import CATALOG_COLUMN_MAPPING
from commitsift.operators.skew import skew_join
from commitsift.schemas import CATALOG_HEADERS
from commitsift.sinks.csv import publish_csv
from commitsift.sinks.versions import resolve_location
from commitsift.storage import materialize

logger = logging.getLogger(__name__)


def repo_tokens() -> Column:
    """Build feature tokens for a repository's language, popularity and activity period.

    Star counts are encoded cumulatively, one token per power of two, so adjacent buckets share
    weights. Description words are excluded because they only added noise in cross-validation.
    """
    star_buckets = sequence(
        lit(0), coalesce(order_of_magnitude(col("stargazers_count")), lit(0))
    )
    active_days = datediff(to_utc_date("pushed_at"), to_utc_date("created_at"))
    metadata_tokens = array(
        token("language", lower("language")),
        token("fork", col("fork")),
        token("forks", order_of_magnitude(col("forks_count"), 4.0)),
        token("active_days", order_of_magnitude(active_days, 4.0)),
    )
    return concat(
        metadata_tokens, transform(star_buckets, lambda bucket: token("stars", bucket))
    )


def predict_yield(
    repos: DataFrame,
    commits: DataFrame,
    patterns: PatternSets,
    output_dir: str,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> ScoringResult:
    """Train on whether scanned repositories have a performance match, then score all repositories.

    The model is saved to ``model`` under ``output_dir``. Unscanned repositories are published to
    ``work_list`` as a catalog, sorted by descending score to prioritise cloning.
    """
    labels = commits.groupBy(col("repo_url").alias("html_url")).agg(
        bool_or(is_performance_match(patterns, candidate_filter)).alias("has_match")
    )
    examples = materialize(
        skew_join(repos, labels, ["html_url"], "left").withColumns(
            {"held_out": col("repo_id") % 4 == 0, "tokens": repo_tokens()}
        )
    )
    model = fit_scorer(examples, "has_match", regularization=0.01)
    scored = with_score(examples, model)
    with save_model_in_background(repos.sparkSession, model, f"{output_dir}/model"):
        unscanned = scored.filter(col("has_match").isNull()).withColumnsRenamed(
            CATALOG_COLUMN_MAPPING
        )
        ranked = with_position(unscanned, "serial_no", [desc("score"), "repo_id"])
        publish_csv(
            ranked, f"{output_dir}/work_list", {**CATALOG_HEADERS, "score": "Score"}
        )
        auc = held_out_auc(scored, "has_match")
    logger.info("Repository yield model: held-out AUC %s", auc)
    return ScoringResult(
        scored.select("repo_id", "held_out", "has_match", "score"), auc
    )


def score_repos(repos: DataFrame, output_dir: str) -> DataFrame:
    """Add a ``score`` column to repositories using the model saved by :func:`predict_yield`."""
    model = LogisticRegressionModel.load(
        resolve_location(repos.sparkSession, f"{output_dir}/model")
    )
    return with_score(repos.withColumn("tokens", repo_tokens()), model)
