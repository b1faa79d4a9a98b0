"""Streaming jobs over incoming commit files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from commitsift.functions import changes
from commitsift.functions.dates import MICROS_PER_HOUR, to_utc_date
from commitsift.functions.patterns import PatternSets
from commitsift.operators.mining import (
    DEFAULT_CANDIDATE_FILTER,
    CommitGate,
    build_match_records,
    matches,
)
from commitsift.operators.skew import deduplicate_stream
from commitsift.schemas import COMMIT_KEY
from commitsift.sinks.settings import require_same_settings
from commitsift.streaming.sinks import (
    get_checkpoint_location,
    start_append_stream,
    start_upsert_stream,
)

COMMIT_COUNTS_KEY = ["repo_url"]
DAILY_TOTALS_KEY = ["pattern_set", "commit_day"]

_LATENESS_THRESHOLD_HOURS = 24


def start_mining(
    commits: DataFrame,
    patterns: PatternSets,
    table: str,
    gate: CommitGate = DEFAULT_CANDIDATE_FILTER,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each match to ``table`` the first time its commit arrives."""
    require_same_settings(
        commits.sparkSession, get_checkpoint_location(table), patterns, gate
    )
    return start_append_stream(
        build_match_records(commits, patterns, gate=gate), table, interval
    )


def start_commit_counts(
    commits: DataFrame, table: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each repository's commit count, latest commit and last ingest time into ``table``."""
    latest_commit = F.max(struct("commit_date", "commit_hash"))
    counts = (
        deduplicate_stream(
            commits.select(*COMMIT_KEY, "commit_date", "ingested_at"), COMMIT_KEY
        )
        .groupBy(*COMMIT_COUNTS_KEY)
        .agg(
            count("*").alias("commit_number"),
            latest_commit["commit_hash"].alias("last_commit_hash"),
            latest_commit["commit_date"].alias("last_commit_date"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
    return start_upsert_stream(counts, table, COMMIT_COUNTS_KEY, interval)


def start_daily_totals(
    commits: DataFrame,
    patterns: PatternSets,
    table: str,
    gate: CommitGate = DEFAULT_CANDIDATE_FILTER,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert match totals per pattern set and commit day; late data updates earlier days."""
    require_same_settings(
        commits.sparkSession, get_checkpoint_location(table), patterns, gate
    )
    delay_micros = unix_micros("ingested_at") - unix_micros("commit_date")
    matches_df = matches(
        commits,
        patterns,
        to_utc_date("commit_date").alias("commit_day"),
        changes.lines_changed().alias("lines_changed"),
        (delay_micros > _LATENESS_THRESHOLD_HOURS * MICROS_PER_HOUR).alias("is_late"),
        gate=gate,
    )
    totals = matches_df.groupBy(*DAILY_TOTALS_KEY).agg(
        count("*").alias("matches"),
        F.sum("lines_changed").alias("lines_changed"),
        count_if("is_late").alias("late_matches"),
    )
    return start_upsert_stream(totals, table, DAILY_TOTALS_KEY, interval)
