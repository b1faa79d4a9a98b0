"""Reports on the files changed by performance commits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    when,
)

from commitsift.functions import changes
from commitsift.functions.patterns import PatternSets
from commitsift.operators.components import connected_components
from commitsift.operators.mining import (
    DEFAULT_CANDIDATE_FILTER,
    CommitGate,
    is_performance_match,
    find_performance_matches,
)
from commitsift.operators.ordering import top_per_group
from commitsift.operators.skew import skew_join
from commitsift.schemas import COMMIT_KEY, FILE_KEY


def top_matched_files(
    commits: DataFrame,
    patterns: PatternSets,
    limit: int = 5,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Return each repository's top source paths by performance match count, ignoring renames."""
    match_entries = when(
        is_performance_match(patterns, candidate_filter),
        changes.lines_changed_per_file(),
    )
    file_changes = commits.withColumn("match_entries", match_entries).select(
        *COMMIT_KEY,
        "match_entries",
        explode(candidate_filter.source_paths()).alias("path")
    )
    path_entries = F.filter("match_entries", lambda entry: entry["path"] == col("path"))
    file_stats = (
        file_changes.select(
            *FILE_KEY, changes.total(path_entries["lines"]).alias("match_lines")
        )
        .distinct()
        .groupBy("repo_url", "path")
        .agg(
            count("match_lines").alias("matches"),
            count("*").alias("all_commits"),
            F.sum("match_lines").alias("match_lines"),
        )
        .filter(col("matches") > 0)
    )
    order_by = [desc("matches"), desc("match_lines"), "path"]
    return top_per_group(file_stats, limit, "file_rank", order_by, ["repo_url"]).select(
        "repo_url", "path", "file_rank", "matches", "all_commits", "match_lines"
    )


def file_lineages(commits: DataFrame) -> DataFrame:
    """Map each renamed ``path`` to ``lineage_path``, the smallest path linked to it by renames."""
    path_pairs = arrays_zip(
        col("files.path").alias("one"), col("files.old_path").alias("other")
    )
    rename_edges = commits.select(col("repo_url").alias("scope"), inline(path_pairs))
    return connected_components(rename_edges).toDF("repo_url", "path", "lineage_path")


def matches_by_lineage(
    commits: DataFrame,
    patterns: PatternSets,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Count performance matches per file, following renames."""
    lineages = file_lineages(commits)
    paths = array_compact("files.path").alias("paths")
    matched_paths = find_performance_matches(
        commits, patterns, paths, gate=candidate_filter
    ).select(*COMMIT_KEY, explode("paths").alias("path"))
    match_counts = (
        skew_join(matched_paths, lineages, ["repo_url", "path"], "left")
        .groupBy("repo_url", coalesce("lineage_path", "path").alias("lineage_path"))
        .agg(count_distinct("commit_hash").alias("matches"))
    )
    lineage_key = ["repo_url", "lineage_path"]
    return match_counts.join(
        lineages.groupBy(*lineage_key).count(), lineage_key, "left"
    ).select(*lineage_key, coalesce("count", lit(1)).alias("path_count"), "matches")
