"""Plans for parsing, auditing, merging and exporting result files."""

from pyspark.sql import DataFrame, SparkSession

from commitsift.jobs import results as jobs
from commitsift.plans import RUN_TIME
from commitsift.reports import audits
from commitsift.schemas import MATCH_COLUMNS
from commitsift.sources.results import parse_result_files
from commitsift.sources.tables import Tables
from commitsift.storage import scratch_folder

EXPORT_SIZE_CAP = 1024 * 1024


def scan_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse result files into typed records, realigning legacy rows and flagging invalid ones."""
    records = parse_result_files(Tables(spark, data_dir)["result_files"])
    return records.select("file_id", "record_no", "layout", *MATCH_COLUMNS)


def audit_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality per result file, to find runs that must be repeated."""
    return audits.audit_result_files(Tables(spark, data_dir)["result_files"])


def consolidate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the result files into one deduplicated, size-capped dataset.

    Use :func:`commitsift.jobs.results.consolidate_folder` for files stored in a directory.
    """
    files = Tables(spark, data_dir)["result_files"]
    return jobs.consolidate(files, scratch_folder(spark, "consolidated"), RUN_TIME)


def merge_results_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the result files, preserving each row's provenance."""
    files = Tables(spark, data_dir)["result_files"]
    return jobs.merge_per_file(files, scratch_folder(spark, "merged"))


def backfill_legacy_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate matches and backfill missing fields in legacy records from the commit table."""
    tables = Tables(spark, data_dir)
    table_path = scratch_folder(spark, "repaired")
    return jobs.backfill(tables["result_files"], tables["commits"], table_path)


def write_size_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all commits to files of at most 1 MiB and return each commit's output file."""
    commits = Tables(spark, data_dir)["commits"]
    return jobs.export_commits(
        commits, scratch_folder(spark, "export"), EXPORT_SIZE_CAP
    )
