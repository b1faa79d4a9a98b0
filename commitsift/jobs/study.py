"""End-to-end pipeline for one language: discover, count commits, shard, mine and consolidate."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from commitsift.functions.patterns import PatternSets
from commitsift.jobs.catalogs import write_equal_shards
from commitsift.jobs.discovery import run_name
from commitsift.operators.catalog import with_commit_counts
from commitsift.operators.mining import (
    DEFAULT_CANDIDATE_FILTER,
    CommitGate,
    build_match_records,
)
from commitsift.operators.ordering import greatest_per_group
from commitsift.operators.search import (
    NO_LIMIT,
    CreationWindows,
    ResultLimit,
    Search,
    build_catalog,
)
from commitsift.operators.skew import skew_join
from commitsift.schemas import CATALOG, MATCHES
from commitsift.session import alongside
from commitsift.sinks.csv import DEFAULT_SIZE_CAP, publish_catalog, publish_size_capped
from commitsift.sinks.settings import settings_marker
from commitsift.sinks.tables import publish_table, read_table
from commitsift.sinks.versions import resolve_location
from commitsift.storage import exists, touch

logger = logging.getLogger(__name__)

_ENRICHED_CATALOG_SCHEMA = f"{CATALOG}, commit_number bigint"
_PATTERN_SET_COLUMNS = ["pattern_set"]


class StudyResult(NamedTuple):
    """Matches enriched with repository statistics from the catalog, and row counts per stage."""

    matches: DataFrame
    stage_rows: dict[str, int]


def run_study(
    repos: DataFrame,
    commits: DataFrame,
    patterns: PatternSets,
    search: Search,
    output_dir: str,
    run_date: date,
    shards: int = 9,
    gate: CommitGate = DEFAULT_CANDIDATE_FILTER,
    size_cap: int = DEFAULT_SIZE_CAP,
    limit: ResultLimit = NO_LIMIT,
) -> StudyResult:
    """Run all stages, writing to a subdirectory of ``output_dir`` named by language and run date.

    Each stage writes a completion marker keyed by the settings it depends on, and is skipped if
    that marker exists. Rerunning therefore resumes an interrupted study, and changing a setting
    recomputes only the affected outputs.
    """
    spark = repos.sparkSession
    run_dir = f"{output_dir}/{run_name(search, run_date)}"

    def run_stage(
        output_name: str, publish: Callable[[str], object], *settings: object
    ) -> str:
        location = f"{run_dir}/{output_name}"
        marker = settings_marker(search, limit, *settings)
        if not exists(spark, f"{resolve_location(spark, location)}/{marker}"):
            publish(location)
            touch(spark, f"{resolve_location(spark, location)}/{marker}")
        return location

    def discover(location: str) -> None:
        windows = CreationWindows.for_run(run_date)
        publish_table(build_catalog(repos, search, windows, limit), location)

    def enrich(location: str) -> None:
        publish_table(with_commit_counts(discovered, commits), location)

    def mine(location: str) -> None:
        publish_table(
            build_match_records(commits, patterns, discovered, gate),
            location,
            _PATTERN_SET_COLUMNS,
        )

    def publish_catalog_and_shards() -> None:
        enriched = read_table(
            spark, run_stage("enriched", enrich), _ENRICHED_CATALOG_SCHEMA
        )
        run_stage("catalog", partial(publish_catalog, enriched))
        run_stage("shards", partial(write_equal_shards, enriched, shards), shards)

    discovered = read_table(spark, run_stage("discovered", discover), CATALOG)
    # Mining needs only the discovered URLs, so it runs concurrently with enrichment and sharding.
    with alongside(spark, publish_catalog_and_shards):
        matches = read_table(spark, run_stage("matches", mine, patterns, gate), MATCHES)
        consolidate = partial(
            publish_size_capped,
            matches,
            size_cap=size_cap,
            split_by=_PATTERN_SET_COLUMNS,
        )
        run_stage("consolidated", consolidate, patterns, gate, size_cap)
    catalog = read_table(spark, f"{run_dir}/enriched", _ENRICHED_CATALOG_SCHEMA)

    # The shards and consolidated files have the same row counts as their source tables.
    stage_row_counts = {
        "discover": discovered.count(),
        **dict.fromkeys(["enrich", "shard"], catalog.count()),
        **dict.fromkeys(["mine", "consolidate"], matches.count()),
    }
    logger.info("Rows per stage: %s", stage_row_counts)

    repo_stats = catalog.select("repo_url", "serial_no", "stars", "commit_number")
    deduplicated_stats = greatest_per_group(
        repo_stats, ["repo_url"], [-col("serial_no")]
    )
    return StudyResult(
        skew_join(matches, deduplicated_stats, ["repo_url"]), stage_row_counts
    )
