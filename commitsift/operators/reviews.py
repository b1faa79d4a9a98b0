"""Aggregate the manual reviews of each commit into a single label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, min_by, struct

from commitsift.operators.prefilter import bloom_filter
from commitsift.schemas import COMMIT_KEY, HASH_FIRST_KEY


def get_reviewed_commits(
    commits: DataFrame, reviews: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return the commit key and ``columns`` of each commit that has a review.

    A Bloom filter drops nearly all unreviewed commits before the shuffle.
    """
    prefiltered = bloom_filter(commits, reviews, HASH_FIRST_KEY)
    deduped = prefiltered.select(*COMMIT_KEY, *columns).dropDuplicates(HASH_FIRST_KEY)
    return deduped.join(
        reviews.select(HASH_FIRST_KEY).distinct(), HASH_FIRST_KEY, "left_semi"
    )


def compute_majority_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the majority ``verdict`` on whether each commit is performance work, omitting ties."""
    vote = col("is_performance")
    return (
        reviews.groupBy(*HASH_FIRST_KEY)
        .agg((count_if(vote) - count_if(~vote)).alias("margin"))
        .filter(col("margin") != 0)
        .select(*COMMIT_KEY, (col("margin") > 0).alias("verdict"))
    )


def categories(reviews: DataFrame) -> DataFrame:
    """Return each commit's most frequent category as ``reviewed_category``.

    Ties are broken by the smallest category value.
    """
    top_category = min_by("category", struct(-col("count"), "category"))
    return (
        reviews.dropna(subset="category")
        .groupBy(*COMMIT_KEY, "category")
        .count()
        .groupBy(*HASH_FIRST_KEY)
        .agg(top_category.alias("reviewed_category"))
    )
