"""Commit history statistics that do not depend on any pattern."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    percentile_approx,
    when,
    year,
)

from commitsift.functions import changes
from commitsift.functions.dates import to_utc_date
from commitsift.operators.catalog import FIRST_PAGE_COMMITS
from commitsift.operators.components import connected_components
from commitsift.operators.generations import compute_generations
from commitsift.operators.mining import distinct_commits
from commitsift.operators.ordering import with_position
from commitsift.operators.skew import skew_join
from commitsift.storage import materialize


def summarize_histories(commits: DataFrame) -> DataFrame:
    """Return each repository's commit, merge and author counts and its commit date range."""
    is_merge = (array_size("parents") >= 2).alias("is_merge")
    return (
        distinct_commits(commits, "author_name", "commit_date", is_merge)
        .groupBy("repo_url")
        .agg(
            F.count("*").alias("commit_number"),
            least(F.count("*"), lit(FIRST_PAGE_COMMITS)).alias("first_page_number"),
            count_if("is_merge").alias("merge_commits"),
            count_distinct("author_name").alias("authors"),
            F.min("commit_date").alias("first_commit_date"),
            F.max("commit_date").alias("last_commit_date"),
        )
    )


def number_topologically(commits: DataFrame) -> DataFrame:
    """Number each repository's commits so that parents precede children regardless of date."""
    order_by = ["generation", "commit_date", "commit_hash"]
    numbered = with_position(
        compute_generations(commits), "history_no", order_by, within=["repo_url"]
    )
    return numbered.drop("commit_date")


def repo_families(commits: DataFrame) -> DataFrame:
    """Group repositories that are connected through shared commit hashes.

    Each repository containing a hash is linked only to the smallest URL with that hash (``owner``).
    This produces the same connected components as linking every pair.
    """
    repo_url = col("repo_url")
    owner = col("owner")
    count = col("count")
    shared_hashes = (
        commits.groupBy("commit_hash")
        .agg(F.min(repo_url).alias("owner"), F.max(repo_url).alias("last_holder"))
        .filter(owner != col("last_holder"))
        .drop("last_holder")
    )
    commits_with_owner = skew_join(
        distinct_commits(commits), shared_hashes, ["commit_hash"], "left"
    )
    edge_counts = materialize(commits_with_owner.groupBy(repo_url, owner).count())
    edges = edge_counts.select(
        lit("").alias("scope"), repo_url.alias("one"), owner.alias("other")
    )
    components = connected_components(edges).select(
        col("node").alias("repo_url"), "component"
    )

    family_members = materialize(
        edge_counts.groupBy(repo_url)
        .agg(
            F.sum(when(owner.isNull(), 0).otherwise(count)).alias("shared_commits"),
            F.sum(when(owner != repo_url, 0).otherwise(count)).alias("owned_commits"),
        )
        .join(components, "repo_url", "left")
        .withColumn("family_url", coalesce("component", repo_url))
    )
    family_stats = family_members.groupBy("family_url").agg(
        F.count("*").alias("family_size"),
        F.sum("owned_commits").alias("family_commits"),
    )
    return skew_join(family_members, family_stats, ["family_url"]).select(
        "repo_url", "family_url", "family_size", "family_commits", "shared_commits"
    )


def churn_quantiles(
    commits: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate yearly percentiles of lines and files changed per commit.

    The relative rank error is at most ``1 / accuracy``. Commits without file entries are excluded.
    """
    commit_sizes = distinct_commits(
        commits.filter(changes.files_changed() > 0),
        year(to_utc_date("commit_date")).alias("commit_year"),
        changes.lines_changed().alias("lines"),
        changes.files_changed().alias("files"),
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    yearly_stats = commit_sizes.groupBy("commit_year").agg(
        F.count("*").alias("commit_number"),
        lit(list(percentiles)).alias("pct"),
        percentile_approx("lines", quantiles, accuracy).alias("approx_lines"),
        percentile_approx("files", quantiles, accuracy).alias("approx_files"),
    )
    estimates = inline(arrays_zip("pct", "approx_lines", "approx_files"))
    return yearly_stats.select("commit_year", "commit_number", estimates).select(
        "commit_year", "pct", "commit_number", "approx_lines", "approx_files"
    )
