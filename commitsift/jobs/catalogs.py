"""Jobs that export, enrich, refresh, merge and shard catalogs."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from commitsift.operators import catalog as operators
from commitsift.operators.ordering import greatest_per_group
from commitsift.operators.search import DEFAULT_SEARCH, CreationWindows, Search
from commitsift.schemas import CATALOG, ENRICHED_CATALOG_HEADERS
from commitsift.session import alongside
from commitsift.sinks.csv import (
    catalog_headers,
    publish_catalog,
    publish_csv,
    publish_csv_file,
)
from commitsift.sinks.tables import publish_table, read_or_seed
from commitsift.sources.catalogs import (
    parse_catalog_files,
    read_catalog,
    read_catalog_text,
)
from commitsift.sources.csv_files import QUARANTINE_COLUMNS
from commitsift.storage import is_file, materialize


def export(catalog: DataFrame, output_dir: str) -> DataFrame:
    """Publish a catalog as ``csv`` and as a typed ``table``; return the rows read from the CSV."""
    with alongside(catalog.sparkSession, publish_table, catalog, f"{output_dir}/table"):
        csv_dir = publish_catalog(catalog, f"{output_dir}/csv")
    return read_catalog(catalog.sparkSession, csv_dir).select(*catalog_headers(catalog))


def enrich(catalog: DataFrame, commits: DataFrame, location: str) -> DataFrame:
    """Add commit counts to a typed catalog and publish it as CSV."""
    enriched = materialize(operators.with_commit_counts(catalog, commits))
    publish_catalog(enriched, location)
    return enriched


def enrich_in_place(
    location: str, commits: DataFrame, max_commit_count: int | None = None
) -> str:
    """Overwrite the CSV catalog at ``location``, adding the commit count as the last column.

    Existing counts are dropped. All other values, including extra columns, are preserved as
    written. The output keeps the input's layout (single file or directory), and the previous
    version is retained as a hidden backup.
    """
    count_header = ENRICHED_CATALOG_HEADERS["commit_number"]
    raw_catalog, headers = read_catalog_text(commits.sparkSession, location)
    retained_headers = {
        name: header for name, header in headers.items() if header != count_header
    }
    enriched = operators.with_commit_counts(raw_catalog, commits, max_commit_count)
    headers = {**retained_headers, "commit_number": count_header}
    if is_file(commits.sparkSession, location):
        return publish_csv_file(enriched, location, headers, order_by=["serial_no"])
    return publish_csv(enriched.orderBy("serial_no"), location, headers)


def _publish_shards(
    df: DataFrame, shards: int, location: str, headers: Mapping[str, str]
) -> None:
    sorted_df = df.repartitionById(shards, "shard").sortWithinPartitions(
        "shard", "serial_no"
    )
    publish_csv(sorted_df, location, headers, split_by=["shard"])


def write_equal_shards(
    catalog: DataFrame,
    shards: int,
    location: str,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish a catalog as contiguous, equal-sized shards, one file per ``shard=N`` partition."""
    sharded = operators.with_equal_shards(catalog, shards)
    _publish_shards(sharded, shards, location, headers or catalog_headers(catalog))
    return sharded


def write_balanced_shards(
    catalog: DataFrame,
    commits: DataFrame,
    shards: int,
    location: str,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish shards balanced by commit count, keeping the first catalog entry for each URL."""
    assignments = operators.assign_balanced_shards(catalog, commits, shards)
    deduplicated = greatest_per_group(catalog, ["repo_url"], [-catalog.serial_no])
    sharded = deduplicated.join(assignments, "repo_url")
    _publish_shards(sharded, shards, location, headers or catalog_headers(catalog))
    return assignments


def refresh(
    repos: DataFrame,
    table: str,
    run_date: date,
    search: Search = DEFAULT_SEARCH,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Update the catalog ``table`` from ``repos``. ``initial`` seeds the table if it is new."""
    existing = read_or_seed(repos.sparkSession, table, CATALOG, initial)
    windows = CreationWindows.for_run(run_date)
    return publish_table(
        operators.refresh_from_snapshot(existing, repos, search, windows), table
    )


def _quarantine_invalid(records: DataFrame, quarantine: str) -> None:
    publish_table(
        records.filter(~records.is_valid).select(QUARANTINE_COLUMNS), quarantine
    )


def validate_files(catalog_files: DataFrame, quarantine: str) -> DataFrame:
    """Parse catalog files and publish the raw invalid records to ``quarantine``."""
    records = parse_catalog_files(catalog_files)
    _quarantine_invalid(records, quarantine)
    return records


def merge_files(catalog_files: DataFrame, location: str, quarantine: str) -> DataFrame:
    """Merge the valid records from catalog files into one CSV catalog, deduplicated by URL."""
    records = parse_catalog_files(catalog_files)
    with alongside(records.sparkSession, _quarantine_invalid, records, quarantine):
        merged = operators.merge_catalog_records(records)
        publish_catalog(merged, location, is_sorted=True)
    return merged
