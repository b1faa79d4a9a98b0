"""Jobs that consolidate result files from multiple runs into one clean dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, posexplode, substring_index, when

from commitsift import storage
from commitsift.frames import evaluate_once
from commitsift.functions import csv, urls
from commitsift.functions.dates import RUN_TIME_FORMAT
from commitsift.operators import results
from commitsift.operators.mining import build_commit_records
from commitsift.schemas import MATCH_COLUMNS, MATCH_KEY, RESULT_HEADERS
from commitsift.session import alongside
from commitsift.sinks.csv import DEFAULT_SIZE_CAP, publish_size_capped
from commitsift.sinks.tables import publish_table, upsert
from commitsift.sources.csv_files import (
    QUARANTINE_COLUMNS,
    read_csv_files,
    read_input_folder,
    is_file_start,
)
from commitsift.sources.results import (
    parse_valid_result_records,
    is_valid_record,
    parse_with_partial_dedup,
)


def merged_name(run_time: datetime) -> str:
    """Return the output name for a consolidation run: ``merged_yyyyMMddHHmmss``."""
    return f"merged_{run_time:{RUN_TIME_FORMAT}}"


def consolidate(
    result_files: DataFrame,
    output_dir: str,
    run_time: datetime,
    size_cap: int = DEFAULT_SIZE_CAP,
) -> DataFrame:
    """Deduplicate valid records and publish them as CSV files of at most ``size_cap`` bytes.

    The files are written to ``merged_yyyyMMddHHmmss``, partitioned by pattern set. Invalid records
    are written to the table ``merged_yyyyMMddHHmmss.quarantine``.
    """
    location = f"{output_dir}/{merged_name(run_time)}"
    # Lineage columns keep invalid records distinct, so one pass can produce both outputs.
    lineage_cols = [
        when(~is_valid_record(), col(name)).alias(name) for name in QUARANTINE_COLUMNS
    ]
    records = parse_with_partial_dedup(result_files).select(
        *MATCH_COLUMNS, *lineage_cols
    )
    records = storage.materialize(records.distinct())
    valid_df = records.filter(col("record").isNull()).select(MATCH_COLUMNS)
    invalid_df = records.filter(col("record").isNotNull()).select(QUARANTINE_COLUMNS)
    with alongside(
        records.sparkSession, publish_table, invalid_df, f"{location}.quarantine"
    ):
        publish_size_capped(valid_df, location, size_cap, ["pattern_set"])
    return valid_df


def consolidate_folder(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    run_time: datetime,
    size_cap: int = DEFAULT_SIZE_CAP,
) -> DataFrame:
    """Recursively consolidate the CSV files under ``raw_dir`` without modifying the input."""
    files = read_input_folder(spark, raw_dir, output_dir)
    return consolidate(files, output_dir, run_time, size_cap)


def merge_per_file(result_files: DataFrame, table: str) -> DataFrame:
    """Publish valid records, deduplicated within each file but not across files."""
    records = parse_valid_result_records(result_files)
    return publish_table(results.deduplicate_results_per_file(records), table)


def backfill(result_files: DataFrame, commits: DataFrame, table: str) -> DataFrame:
    """Upsert one backfilled row per match into ``table``, and return the table."""
    return upsert(
        results.backfill(parse_valid_result_records(result_files), commits),
        table,
        MATCH_KEY,
    )


def export_commits(
    commits: DataFrame, location: str, size_cap: int = DEFAULT_SIZE_CAP
) -> DataFrame:
    """Publish all commits as size-capped result files.

    Returns an index read from the written files: each commit's ``record_bytes`` and ``file_name``.
    """
    csv_dir = publish_size_capped(
        storage.materialize(build_commit_records(commits)), location, size_cap
    )
    files = read_csv_files(commits.sparkSession, csv_dir)
    records = files.select(
        "*", posexplode(csv.records("content")).alias("index", "record")
    )
    records = records.filter((col("index") > 0) | ~is_file_start(files))
    commit_url_expr = csv.cell(
        csv.cells(col("record")), list(RESULT_HEADERS).index("commit_url")
    )
    commit_url = col("link")
    return evaluate_once(records, link=commit_url_expr).select(
        urls.extract_repo_url(commit_url).alias("repo_url"),
        urls.extract_commit_hash(commit_url).alias("commit_hash"),
        (octet_length("record") + 1).cast("bigint").alias("record_bytes"),
        substring_index("path", "/", -2).alias("file_name"),
    )
