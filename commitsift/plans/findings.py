"""Plans for analysing performance work in matching commits."""

from pyspark.sql import DataFrame, SparkSession

from commitsift.reports import aftermath, files, matches
from commitsift.sources.tables import Tables


def match_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pattern set's monthly match rate among candidate commits."""
    tables = Tables(spark, data_dir)
    return matches.monthly_trend(tables["commits"], tables.patterns())


def match_rate_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare performance commit rates across languages and star count buckets."""
    tables = Tables(spark, data_dir)
    return matches.rate_by_popularity(
        tables["repos"], tables["commits"], tables.patterns()
    )


def match_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sizes of matching and non-matching candidate commits."""
    tables = Tables(spark, data_dir)
    return matches.size_comparison(tables["commits"], tables.patterns())


def churn_by_file_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each matching commit's churn into its C-family and Python shares."""
    tables = Tables(spark, data_dir)
    return matches.churn_by_file_type(tables["commits"], tables.patterns())


def top_match_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 authors by match count for each pattern set."""
    tables = Tables(spark, data_dir)
    return matches.top_authors(tables["commits"], tables.patterns())


def unique_matches_across_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate matches across repository clones and mirrors."""
    tables = Tables(spark, data_dir)
    return matches.unique_matches(tables["commits"], tables.patterns(), tables["repos"])


def approx_match_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author and repository counts for each pattern set's matches."""
    tables = Tables(spark, data_dir)
    return matches.estimate_reach(tables["commits"], tables.patterns())


def top_matched_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five source files per repository by performance commit count."""
    tables = Tables(spark, data_dir)
    return files.top_matched_files(tables["commits"], tables.patterns())


def matches_by_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count performance commits per file, following renames."""
    tables = Tables(spark, data_dir)
    return files.matches_by_lineage(tables["commits"], tables.patterns())


def reverted_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reverted matches to identify failed optimisations."""
    tables = Tables(spark, data_dir)
    return aftermath.find_reverted_matches(tables["commits"], tables.patterns())


def match_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how soon and how often a performance commit's source files change within 30 days."""
    tables = Tables(spark, data_dir)
    return aftermath.measure_follow_ups(tables["commits"], tables.patterns())
