"""Jobs that mine a commit table and store the matches."""

import logging
import uuid
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from commitsift import schemas
from commitsift.functions.dates import RUN_DATE_FORMAT, to_utc_date
from commitsift.functions.patterns import PatternSets
from commitsift.operators.mining import (
    DEFAULT_CANDIDATE_FILTER,
    CommitGate,
    file_changes,
    build_match_records,
)
from commitsift.operators.results import drop_seen
from commitsift.operators.source_code import get_matched_sources, filter_usable_pairs
from commitsift.reports.patterns import sample_for_review
from commitsift.schemas import CATALOG_COLUMNS, FILE_KEY, HASH_FIRST_KEY
from commitsift.session import alongside, get_parallelism
from commitsift.sinks.csv import publish_csv, publish_results
from commitsift.sinks.settings import require_same_settings
from commitsift.sinks.tables import append_new, publish_table
from commitsift.sources.catalogs import split_catalog_records
from commitsift.sources.csv_files import QUARANTINE_COLUMNS
from commitsift.sources.patterns import load_pattern_files, parse_pattern_files
from commitsift.sources.results import parse_valid_result_records
from commitsift.sources.tables import require_schema
from commitsift.storage import checkpoint, exists, materialize

logger = logging.getLogger(__name__)

_RUN_PARTITIONS = ["run_date", "pattern_set"]
_REVIEW_HEADERS = {
    "pattern_id": "Pattern",
    "sample_rank": "Rank",
    "commit_url": "Commit URL",
    "message": "Message",
    "verdict": "Is Performance",
}


class MiningRun(NamedTuple):
    """The stored matches for one run date and the match count per pattern set."""

    matches: DataFrame
    counts: dict[str, int]


def result_name(run_date: date) -> str:
    """Return the CSV output name for a run: ``result_MMddyyyy``."""
    return f"result_{run_date:{RUN_DATE_FORMAT}}"


def store_matches(matches: DataFrame, table: str) -> DataFrame:
    """Append new matches, partitioned by ``run_date`` and pattern set; return the full table."""
    return append_new(matches, table, HASH_FIRST_KEY, _RUN_PARTITIONS)


def report_run(
    matches: DataFrame, patterns: PatternSets, output_dir: str, run_date: date
) -> MiningRun:
    """Publish the matches for ``run_date`` as CSV, and count them by pattern set."""
    run_matches = matches.filter(col("run_date") == run_date).drop("run_date")
    csv_location = f"{output_dir}/{result_name(run_date)}"
    counts = dict.fromkeys(patterns.names, 0)
    with alongside(matches.sparkSession, publish_results, run_matches, csv_location):
        counts.update(run_matches.groupBy("pattern_set").count().collect())
    logger.info("Matches per pattern set: %s", counts)
    return MiningRun(run_matches, counts)


def mine(
    catalog: DataFrame,
    commits: DataFrame,
    patterns: PatternSets,
    output_dir: str,
    run_date: date,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> MiningRun:
    """Mine the repositories listed in ``catalog``.

    Matches are appended to the ``matches`` table under ``output_dir``. Those for the run date are
    also published there as CSV in ``result_MMddyyyy``, one subdirectory per pattern set.
    Rerunning a date requires the same patterns and candidate filter.
    """
    settings_location = f"{output_dir}/_runs/{run_date}"
    require_same_settings(
        commits.sparkSession, settings_location, patterns, candidate_filter
    )
    matches = build_match_records(
        commits, patterns, catalog, candidate_filter
    ).withColumn("run_date", lit(run_date))
    return report_run(
        store_matches(matches, f"{output_dir}/matches"), patterns, output_dir, run_date
    )


def _report_skipped_patterns(pattern_files: DataFrame, table: str) -> None:
    is_invalid = col("pattern_status").isin("empty", "malformed")
    skipped = publish_table(
        parse_pattern_files(pattern_files).filter(is_invalid), table
    )
    for row in skipped.collect():
        source = f"{row.file_name}, record {row.record_no}"
        logger.warning(
            "Skipping %s pattern %r (%s)", row.pattern_status, row.pattern, source
        )


def _report_skipped_listings(listings: DataFrame, table: str) -> None:
    listings_without_url = listings.filter(col("repo_url").isNull())
    skipped = publish_table(listings_without_url.select(QUARANTINE_COLUMNS), table)
    if count := skipped.count():
        logger.warning("Skipping %d catalog records that have no URL cell", count)


def mine_from_lists(
    catalog_files: DataFrame,
    pattern_files: DataFrame,
    commits: DataFrame,
    output_dir: str,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Mine using manually edited catalog and pattern files; skip and report invalid records.

    Publishes the tables ``skipped_patterns``, ``skipped_listings`` and ``matches``.
    """
    patterns = load_pattern_files(pattern_files)
    _report_skipped_patterns(pattern_files, f"{output_dir}/skipped_patterns")
    repo_url = get("cells", CATALOG_COLUMNS.index("repo_url"))
    listings = split_catalog_records(catalog_files).withColumn("repo_url", repo_url)
    spark = commits.sparkSession
    with alongside(
        spark, _report_skipped_listings, listings, f"{output_dir}/skipped_listings"
    ):
        matches = build_match_records(commits, patterns, listings, candidate_filter)
        return publish_table(matches, f"{output_dir}/matches", ["pattern_set"])


def mine_new_commits(
    catalog: DataFrame,
    commits: DataFrame,
    patterns: PatternSets,
    result_files: DataFrame,
    results_dir: str,
    run_date: date,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Mine commits not already in ``result_files``; add the matches to ``results_dir`` as CSV."""
    matches = build_match_records(commits, patterns, catalog, candidate_filter)
    new_matches = materialize(
        drop_seen(matches, parse_valid_result_records(result_files))
    )
    output_name = f"{result_name(run_date)}_{uuid.uuid4().hex[:8]}"
    publish_results(new_matches, f"{results_dir}/{output_name}")
    return new_matches


def append_daily_runs(
    commits: DataFrame,
    patterns: PatternSets,
    table: str,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Append matches with their commit's UTC ingestion date as ``run_date``; return the table."""
    matches = build_match_records(
        commits, patterns, gate=candidate_filter, run_date=to_utc_date("ingested_at")
    )
    # Range partitioning writes one file for a low-volume day and spreads a large one across tasks.
    num_partitions = get_parallelism(commits.sparkSession)
    range_keys = [*_RUN_PARTITIONS, *HASH_FIRST_KEY]
    return store_matches(matches.repartitionByRange(num_partitions, *range_keys), table)


def load_commits(batch: DataFrame, output_dir: str) -> DataFrame:
    """Append a batch to the ``commits`` and ``file_changes`` tables, and return the latter.

    Each append is idempotent, so a load that fails between the two writes can be retried.
    """
    deduplicated = require_schema(batch, schemas.COMMITS).dropDuplicates(HASH_FIRST_KEY)
    commit_table = f"{output_dir}/commits"
    change_table = f"{output_dir}/file_changes"
    is_first_load = not exists(batch.sparkSession, commit_table)
    if not is_first_load:
        deduplicated = materialize(deduplicated)
    stored_commits = append_new(deduplicated, commit_table, HASH_FIRST_KEY)
    changes = file_changes(stored_commits if is_first_load else deduplicated)
    return append_new(changes, change_table, [*HASH_FIRST_KEY, "entry_no"])


def export_source_pairs(
    commits: DataFrame,
    patterns: PatternSets,
    file_versions: DataFrame,
    output_dir: str,
    candidate_filter: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Publish the matches' before/after code to ``pairs`` and skipped files to ``skipped``."""
    sources = get_matched_sources(commits, patterns, file_versions, candidate_filter)
    skipped = sources.dropna(subset="skip_reason").select(*FILE_KEY, "skip_reason")
    with alongside(
        commits.sparkSession, publish_table, skipped, f"{output_dir}/skipped"
    ):
        return publish_table(filter_usable_pairs(sources), f"{output_dir}/pairs")


def write_review_sheet(
    commits: DataFrame,
    patterns: PatternSets,
    reviews: DataFrame,
    location: str,
    sample_size: int = 20,
) -> DataFrame:
    """Publish a CSV sample of unreviewed matches per pattern, with an empty verdict column."""
    sample = checkpoint(sample_for_review(commits, patterns, reviews, sample_size))
    sheet = sample.withColumn("verdict", lit("")).orderBy("pattern_id", "sample_rank")
    publish_csv(sheet, location, _REVIEW_HEADERS)
    return sample
