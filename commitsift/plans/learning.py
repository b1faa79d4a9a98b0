"""Plans for model training and inference."""

from pyspark.sql import DataFrame, SparkSession

from commitsift.learning.categories import categorize_matches
from commitsift.learning.performance import classify_commits
from commitsift.learning.repo_yield import predict_yield
from commitsift.learning.topics import cluster_matches
from commitsift.sources.tables import Tables
from commitsift.storage import scratch_folder


def classify_performance_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a performance commit classifier on manual review labels and score every commit."""
    tables = Tables(spark, data_dir)
    model_dir = scratch_folder(spark, "model")
    return classify_commits(
        tables["commits"], tables["commit_reviews"], model_dir
    ).scores


def categorize_performance_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify performance matches into the optimisation categories from manual reviews."""
    tables = Tables(spark, data_dir)
    model_dir = scratch_folder(spark, "model")
    reviews = tables["commit_reviews"]
    return categorize_matches(
        tables["commits"], tables.patterns(), reviews, model_dir
    ).matches


def predict_repo_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each repository is to have a performance commit, to prioritise cloning."""
    tables = Tables(spark, data_dir)
    out_dir = scratch_folder(spark, "yield")
    return predict_yield(
        tables["repos"], tables["commits"], tables.patterns(), out_dir
    ).scores


def cluster_match_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster performance matches into eight topics by commit message."""
    tables = Tables(spark, data_dir)
    return cluster_matches(tables["commits"], tables.patterns()).matches
