"""Jobs that discover repositories and keep their metadata up to date."""

from contextlib import AbstractContextManager
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame

from commitsift.functions.dates import RUN_DATE_FORMAT
from commitsift.operators.crawls import build_crawl_catalogs, merge_into_snapshot
from commitsift.operators.search import (
    DEFAULT_SEARCH,
    NO_LIMIT,
    CreationWindows,
    ResultLimit,
    Search,
    build_catalog,
)
from commitsift.schemas import CATALOG_HEADERS, REPOS
from commitsift.session import alongside, get_parallelism
from commitsift.sinks.csv import publish_catalog, write_csv, write_headers_only
from commitsift.sinks.replacing import staging_for, replace_with_backup
from commitsift.sinks.tables import append_new, publish_table, read_or_seed
from commitsift.sources.search_pages import get_failed_pages, parse_pages
from commitsift.storage import list_names


def run_name(search: Search, run_date: date) -> str:
    """Return the catalog name for a run: ``repositories_LANGUAGE_MMddyyyy``."""
    language = quote(search.language or "all", safe="+# ")
    return f"repositories_{language}_{run_date:{RUN_DATE_FORMAT}}"


def discover(
    repos: DataFrame,
    output_dir: str,
    run_date: date,
    search: Search = DEFAULT_SEARCH,
    limit: ResultLimit = NO_LIMIT,
) -> DataFrame:
    """Search ``repos`` and publish the numbered catalog as CSV, named by language and run date."""
    catalog = build_catalog(repos, search, CreationWindows.for_run(run_date), limit)
    publish_catalog(
        catalog, f"{output_dir}/{run_name(search, run_date)}", is_sorted=True
    )
    return catalog


def _quarantine_in_background(
    parsed_pages: DataFrame, quarantine: str
) -> AbstractContextManager:
    spark = parsed_pages.sparkSession
    return alongside(
        spark, append_new, get_failed_pages(parsed_pages), quarantine, ["page_id"]
    )


def publish_crawl_catalogs(
    pages: DataFrame, output_dir: str, quarantine: str
) -> DataFrame:
    """Publish one CSV catalog per crawl in ``pages``, and append failed pages to ``quarantine``.

    Each catalog is written to the ``crawl_id=N`` partition under ``output_dir``. Only the
    partitions of crawls present in ``pages`` are overwritten.
    """
    spark = pages.sparkSession
    parsed = parse_pages(pages)
    with _quarantine_in_background(parsed, quarantine):
        catalogs = build_crawl_catalogs(parsed)
    sort_keys = ["crawl_id", "serial_no"]
    sorted_df = catalogs.repartitionByRange(
        get_parallelism(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    crawls, nonempty_crawls = (
        df.select("crawl_id").distinct() for df in (pages, catalogs)
    )
    with staging_for(spark, output_dir) as staging_dir:
        write_csv(sorted_df, staging_dir, CATALOG_HEADERS, split_by=["crawl_id"])
        write_headers_only(
            crawls.join(nonempty_crawls, "crawl_id", "left_anti"),
            staging_dir,
            CATALOG_HEADERS,
        )
        for partition in list_names(spark, staging_dir, "crawl_id=*"):
            replace_with_backup(
                spark, f"{staging_dir}/{partition}", f"{output_dir}/{partition}"
            )
    return catalogs


def upsert_repos(
    pages: DataFrame, table: str, quarantine: str, initial: DataFrame | None = None
) -> DataFrame:
    """Upsert search results into the repository ``table``, seeded from ``initial`` if it is new.

    The ``outcome`` column records how the latest merge affected each row.
    """
    existing = read_or_seed(pages.sparkSession, table, REPOS, initial)
    parsed = parse_pages(pages)
    with _quarantine_in_background(parsed, quarantine):
        return publish_table(merge_into_snapshot(existing, parsed), table)
