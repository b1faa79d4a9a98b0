"""Individual discovery, mining and consolidation steps, each applied to a full table.

Each step runs one filter, join or derived column in isolation, which helps debug jobs that return
unexpected row counts.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from commitsift.functions import changes, dates, urls
from commitsift.operators import mining
from commitsift.operators.catalog import with_commit_counts
from commitsift.operators.mining import DEFAULT_CANDIDATE_FILTER, distinct_commits
from commitsift.operators.ordering import with_position
from commitsift.operators.results import deduplicate_results
from commitsift.operators.search import (
    CATALOG_COLUMN_MAPPING,
    DEFAULT_SEARCH,
    Search,
    rank_by_stars,
)
from commitsift.plans.discovery import SEARCHED_COLUMNS, WINDOWS
from commitsift.schemas import MATCH_COLUMNS, RESULT_HEADERS
from commitsift.sources.results import parse_valid_result_records
from commitsift.sources.search_pages import explode_page_items, parse_pages
from commitsift.sources.tables import Tables


def _filter_repos(tables: Tables, search: Search) -> DataFrame:
    return tables["repos"].filter(search.condition()).select(SEARCHED_COLUMNS)


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repositories whose language is Python (case-insensitive)."""
    return _filter_repos(
        Tables(spark, data_dir), Search(language=DEFAULT_SEARCH.language)
    )


def filter_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repositories with more than 20 stars."""
    return _filter_repos(Tables(spark, data_dir), Search(stars=DEFAULT_SEARCH.stars))


def filter_forks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repositories that have been forked at least once."""
    return _filter_repos(Tables(spark, data_dir), Search(forks=DEFAULT_SEARCH.forks))


def filter_pushed_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repositories whose last push was after 2010-01-01."""
    return _filter_repos(
        Tables(spark, data_dir), Search(pushed_after=DEFAULT_SEARCH.pushed_after)
    )


def filter_created_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repositories created in 2020."""
    search = Search(created_from=date(2020, 1, 1), created_to=date(2020, 12, 31))
    return _filter_repos(Tables(spark, data_dir), search)


def filter_fork_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repositories that are not forks."""
    return _filter_repos(
        Tables(spark, data_dir), Search(fork_status=DEFAULT_SEARCH.fork_status)
    )


def search_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repositories covered by the creation windows, and the rest by exclusion reason."""
    created_date = dates.to_utc_date("created_at")
    coverage_status = (
        when(WINDOWS.covers(), "covered")
        .when(created_date < WINDOWS.start, "too_old")
        .when(created_date < WINDOWS.horizon, "partial_window")
        .otherwise("too_young")
    )
    repos_by_status = Tables(spark, data_dir)["repos"].groupBy(
        coverage_status.alias("standing")
    )
    return repos_by_status.agg(
        count("*").alias("repos"),
        F.min(created_date).alias("first_day"),
        F.max(created_date).alias("last_day"),
    )


def join_creation_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign repositories to creation windows, dropping those outside every window."""
    repos = WINDOWS.assign(Tables(spark, data_dir)["repos"])
    return repos.select("repo_id", "created_at", "window_start")


def sort_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank repositories by stars within each creation window."""
    repos = WINDOWS.assign(Tables(spark, data_dir)["repos"])
    repo_stars = repos.select("repo_id", "html_url", "window_start", "stargazers_count")
    return rank_by_stars(repo_stars, ["window_start"])


def union_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items from all valid search responses, including retries and duplicates."""
    pages = parse_pages(Tables(spark, data_dir)["search_pages"])
    page_cols = ["crawl_id", "window_start", "page_no", "page_id"]
    return explode_page_items(pages, *page_cols).select(
        *page_cols, "item_no", "repo_id", "html_url"
    )


def project_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the full snapshot onto the catalog's column names."""
    repos = Tables(spark, data_dir)["repos"].withColumnsRenamed(CATALOG_COLUMN_MAPPING)
    return repos.select(
        "repo_id", "name", "description", *CATALOG_COLUMN_MAPPING.values()
    )


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive serial numbers to close gaps left by manual catalog edits."""
    catalog = Tables(spark, data_dir)["repo_catalog"].select("serial_no", "repo_url")
    return with_position(catalog, "new_serial_no", ["serial_no"])


def project_repo_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL of every catalog entry, including duplicates."""
    return Tables(spark, data_dir)["repo_catalog"].select("serial_no", "repo_url")


def join_commit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog entry's commit count, or null if the repository is unknown."""
    tables = Tables(spark, data_dir)
    enriched_catalog = with_commit_counts(tables["repo_catalog"], tables["commits"])
    return enriched_catalog.select("serial_no", "repo_url", "commit_number")


def join_catalog_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct commits of repositories in the catalog."""
    tables = Tables(spark, data_dir)
    commits = distinct_commits(tables["commits"], "commit_date")
    return mining.filter_by_catalog(commits, tables["repo_catalog"])


def filter_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commits of any size that touch a C, C++ or CUDA file."""
    commits = Tables(spark, data_dir)["commits"].filter(
        DEFAULT_CANDIDATE_FILTER.touches_source()
    )
    return distinct_commits(commits, changes.files_changed().alias("files_changed"))


def filter_small_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commits that change fewer than ten files, regardless of file type."""
    commits = Tables(spark, data_dir)["commits"].filter(
        DEFAULT_CANDIDATE_FILTER.is_small()
    )
    return distinct_commits(commits, changes.files_changed().alias("files_changed"))


def filter_message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commits whose message matches any pattern."""
    tables = Tables(spark, data_dir)
    return distinct_commits(
        tables["commits"].filter(tables.patterns().matches_any()), "message"
    )


def project_match_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each commit onto the ten columns of a result record."""
    return mining.build_commit_records(Tables(spark, data_dir)["commits"]).select(
        *RESULT_HEADERS
    )


def commit_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the web URL of each commit."""
    commits = distinct_commits(Tables(spark, data_dir)["commits"])
    return commits.withColumn("commit_url", urls.commit_url())


def project_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the project name from each distinct repository URL in the commit table."""
    repo_urls = Tables(spark, data_dir)["commits"].select("repo_url").distinct()
    return repo_urls.withColumn("project_name", urls.project_name("repo_url"))


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format commit dates as ISO timestamps for result files, and ingestion dates for run names."""
    return distinct_commits(
        Tables(spark, data_dir)["commits"],
        dates.format_iso_timestamp("commit_date").alias("commit_date_text"),
        dates.run_stamp(dates.to_utc_date("ingested_at")).alias("run_stamp"),
    )


def merge_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records from all result files, including duplicates."""
    return parse_valid_result_records(Tables(spark, data_dir)["result_files"]).select(
        MATCH_COLUMNS
    )


def dedup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid records from all result files."""
    return deduplicate_results(
        parse_valid_result_records(Tables(spark, data_dir)["result_files"])
    )
