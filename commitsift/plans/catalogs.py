"""Plans for maintaining the catalog of repositories to mine."""

from pyspark.sql import DataFrame, SparkSession

from commitsift.jobs import catalogs as jobs
from commitsift.operators.catalog import parse_urls
from commitsift.plans import RUN_DATE
from commitsift.reports import audits, discovery
from commitsift.schemas import ENRICHED_CATALOG_HEADERS
from commitsift.sources.results import parse_valid_result_records
from commitsift.sources.tables import Tables
from commitsift.storage import scratch_folder

SHARDS = 9


def parse_repo_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the catalog URLs and parse them into owner, repository and project."""
    return parse_urls(Tables(spark, data_dir)["repo_catalog"])


def enrich_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each repository's commit count and write the enriched catalog.

    Use :func:`commitsift.jobs.catalogs.enrich_in_place` for a catalog stored as CSV.
    """
    tables = Tables(spark, data_dir)
    return jobs.enrich(
        tables["repo_catalog"], tables["commits"], scratch_folder(spark, "catalog")
    )


def shard_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as nine contiguous shards of equal size."""
    catalog = Tables(spark, data_dir)["repo_catalog"]
    sharded = jobs.write_equal_shards(catalog, SHARDS, scratch_folder(spark, "shards"))
    return sharded.select("serial_no", "list_position", "shard", "name", "repo_url")


def balance_shards_by_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as nine shards balanced by commit count."""
    tables = Tables(spark, data_dir)
    out_dir = scratch_folder(spark, "shards")
    return jobs.write_balanced_shards(
        tables["repo_catalog"], tables["commits"], SHARDS, out_dir
    )


def write_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog to CSV and return the rows read back from the export."""
    return jobs.export(
        Tables(spark, data_dir)["repo_catalog"], scratch_folder(spark, "catalog")
    )


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the catalog from the snapshot and append the repositories that now qualify."""
    tables = Tables(spark, data_dir)
    table_path = scratch_folder(spark, "catalog")
    return jobs.refresh(
        tables["repos"], table_path, RUN_DATE, initial=tables["repo_catalog"]
    )


def scan_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse historical catalog files into typed records and quarantine the invalid ones."""
    files = Tables(spark, data_dir)["catalog_files"]
    return jobs.validate_files(files, scratch_folder(spark, "quarantine")).select(
        "file_id",
        "record_no",
        "language",
        "run_date",
        *ENRICHED_CATALOG_HEADERS,
        "is_valid",
    )


def merge_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all historical catalog files into one catalog, deduplicated by repository."""
    files = Tables(spark, data_dir)["catalog_files"]
    out_dir = scratch_folder(spark, "merged")
    return jobs.merge_files(files, f"{out_dir}/catalog", f"{out_dir}/quarantine")


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List changes between consecutive runs of each search, to decide what to mine again."""
    return discovery.catalog_changes(Tables(spark, data_dir)["catalog_files"])


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalog with bundles, scanned histories and results."""
    tables = Tables(spark, data_dir)
    return audits.catalog_coverage(
        tables["repo_catalog"],
        tables["commits"],
        tables["repo_bundles"],
        parse_valid_result_records(tables["result_files"]),
    )
