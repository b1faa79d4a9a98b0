"""Plans for discovering repositories from the metadata snapshot and raw search responses."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from commitsift.jobs import discovery as jobs
from commitsift.operators import crawls, search
from commitsift.operators.search import (
    DEFAULT_SEARCH,
    CreationWindows,
    Forks,
    ResultLimit,
    Search,
)
from commitsift.plans import RUN_DATE
from commitsift.reports import discovery as reports
from commitsift.sources.search_pages import explode_page_items, parse_pages
from commitsift.sources.tables import Tables
from commitsift.storage import scratch_folder

WINDOWS = CreationWindows.for_run(RUN_DATE)

SEARCHES = {
    "default": DEFAULT_SEARCH,
    "recent": replace(
        DEFAULT_SEARCH, stars=100, forks=10, pushed_after=date(2023, 1, 1)
    ),
    "cuda_window": Search(
        "CUDA", created_from=date(2020, 3, 24), created_to=date(2020, 4, 7)
    ),
    "forks_only": Search(stars=0, fork_status=Forks.ONLY),
}

SEARCHED_COLUMNS = [
    "repo_id",
    "html_url",
    "language",
    "stargazers_count",
    "forks_count",
    "pushed_at",
    "created_at",
    "fork",
]


def discover_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the numbered catalog of popular Python repositories."""
    repos = Tables(spark, data_dir)["repos"]
    return jobs.discover(repos, scratch_folder(spark, "catalogs"), RUN_DATE)


def search_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four predefined searches in a single scan."""
    hits = search.run_searches(Tables(spark, data_dir)["repos"], SEARCHES)
    return hits.select("search_name", *SEARCHED_COLUMNS)


def search_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repositories per language after each default filter, to help tune thresholds."""
    return reports.filter_funnel(
        Tables(spark, data_dir)["repos"], DEFAULT_SEARCH, WINDOWS
    )


def search_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-window crawl plan for the default search, including the final partial window."""
    windows = replace(WINDOWS, include_partial=True)
    return reports.build_crawl_plan(
        Tables(spark, data_dir)["repos"], DEFAULT_SEARCH, windows
    )


def top_repos_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three search hits by stars in each creation window."""
    repos = Tables(spark, data_dir)["repos"].drop("name", "description")
    hits = search.number_hits(repos, DEFAULT_SEARCH, WINDOWS, ResultLimit(3))
    return hits.select(
        "repo_id", "window_start", "star_rank", "serial_no", "repo_url", "stars"
    )


def top_repos_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a corpus of the top 100 search hits by stars in each language."""
    return reports.top_per_language(
        Tables(spark, data_dir)["repos"], DEFAULT_SEARCH, WINDOWS, 100
    )


def scan_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse search responses into typed item rows, with one error row per invalid response."""
    pages = parse_pages(Tables(spark, data_dir)["search_pages"])
    items = explode_page_items(pages, "page_id", "error_kind", keep_errors=True)
    return items.select("page_id", "item_no", *items.drop("page_id", "item_no").columns)


def discover_from_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write each crawl's catalog from its raw search responses."""
    pages = Tables(spark, data_dir)["search_pages"]
    out_dir = scratch_folder(spark, "crawls")
    return jobs.publish_crawl_catalogs(
        pages, f"{out_dir}/catalogs", f"{out_dir}/quarantine"
    )


def search_crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete searches and the page to resume each from."""
    return crawls.find_crawl_gaps(parse_pages(Tables(spark, data_dir)["search_pages"]))


def upsert_repos_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert search results into the snapshot, keeping each repository's latest fetched record."""
    tables = Tables(spark, data_dir)
    out_dir = scratch_folder(spark, "snapshot")
    return jobs.upsert_repos(
        tables["search_pages"],
        f"{out_dir}/repos",
        f"{out_dir}/quarantine",
        initial=tables["repos"],
    )
