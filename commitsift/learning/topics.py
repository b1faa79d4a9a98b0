"""Unsupervised clustering of performance matches by commit message."""

import logging
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    struct,
)

from commitsift.functions import text
from commitsift.functions.patterns import PatternSets
from commitsift.operators.mining import (
    DEFAULT_CANDIDATE_FILTER,
    CommitGate,
    find_performance_matches,
)
from commitsift.operators.ordering import top_per_group
from commitsift.schemas import COMMIT_KEY
from commitsift.storage import checkpoint

logger = logging.getLogger(__name__)

# Centroids are dense vectors, so use fewer features than the classifiers do.
_NUM_HASHED_FEATURES = 1 << 13


class Topic(NamedTuple):
    """A topic's match count and most distinctive words."""

    size: int
    leading_words: list[str]


class ClusteringResult(NamedTuple):
    """Matches with their assigned ``topic``, and a summary of each topic."""

    matches: DataFrame
    topics: dict[int, Topic]


def _with_normalized_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=_NUM_HASHED_FEATURES
    )
    return Normalizer(inputCol="counts", outputCol="features").transform(
        hashing_tf.transform(df)
    )


def _describe_topics(clustered: DataFrame, num_top_words: int) -> dict[int, Topic]:
    """Return each topic's size and top words.

    Words are ranked by their count in the topic times the topic's share of their total count.
    """
    topic_counts = collect_list(struct("topic", "count"))
    word_weights = (
        clustered.select("topic", explode("words").alias("word"))
        .groupBy("word", "topic")
        .count()
        .groupBy("word")
        .agg(F.sum("count").alias("total"), topic_counts.alias("per_topic"))
        .select("word", "total", inline("per_topic"))
        .withColumn("weight", F.pow("count", 2) / col("total"))
    )
    top_words_df = top_per_group(
        word_weights, num_top_words, "rank", [desc("weight"), "word"], ["topic"]
    )
    top_words = sorted(top_words_df.select("topic", "rank", "word").collect())
    return {
        topic_id: Topic(size, [row.word for row in top_words if row.topic == topic_id])
        for topic_id, size in sorted(clustered.groupBy("topic").count().collect())
    }


def cluster_matches(
    commits: DataFrame,
    patterns: PatternSets,
    num_topics: int = 8,
    num_top_words: int = 8,
    seed: int = 1,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> ClusteringResult:
    """Cluster performance matches with k-means on L2-normalised bag-of-words vectors.

    Matches whose message contains no words are excluded.
    """
    matches = find_performance_matches(
        commits, patterns, "message", gate=candidate_filter
    )
    tokenized = matches.select(*COMMIT_KEY, text.word_set("message").alias("words"))
    vectors = checkpoint(_with_normalized_features(tokenized)).filter(
        array_size("words") > 0
    )
    if vectors.isEmpty():
        clustered = vectors.withColumn("topic", lit(0))
    else:
        # The block solver fails when there are fewer distinct vectors than clusters.
        k_means = KMeans(
            k=num_topics, seed=seed, tol=1e-2, solver="row", predictionCol="topic"
        )
        clustered = k_means.fit(vectors).transform(vectors)
    topics = _describe_topics(clustered, num_top_words)
    for topic_id, topic in topics.items():
        logger.info(
            "Topic %d: %d matches; %s",
            topic_id,
            topic.size,
            ", ".join(topic.leading_words),
        )
    word_count = array_size("words").alias("word_count")
    return ClusteringResult(clustered.select(*COMMIT_KEY, word_count, "topic"), topics)
