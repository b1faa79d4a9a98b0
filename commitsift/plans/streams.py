"""Plans that run each streaming job over the available files and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from commitsift.schemas import MATCHES
from commitsift.sinks.tables import read_table, read_upserted
from commitsift.sources.tables import Tables
from commitsift.storage import scratch_folder
from commitsift.streaming import commits, deliveries
from commitsift.streaming.sinks import await_all


def mine_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine commits incrementally, writing each match once."""
    tables = Tables(spark, data_dir)
    table_path = scratch_folder(spark, "matches")
    commits.start_mining(
        tables.stream("commits"), tables.patterns(), table_path
    ).awaitTermination()
    return read_table(spark, table_path, MATCHES)


def stream_commit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each repository's commit count and latest commit."""
    tables = Tables(spark, data_dir)
    table_path = scratch_folder(spark, "counts")
    commits.start_commit_counts(tables.stream("commits"), table_path).awaitTermination()
    return read_upserted(spark, table_path, commits.COMMIT_COUNTS_KEY)


def stream_daily_match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update match totals per pattern set and commit date."""
    tables = Tables(spark, data_dir)
    table_path = scratch_folder(spark, "totals")
    commit_stream = tables.stream("commits")
    commits.start_daily_totals(
        commit_stream, tables.patterns(), table_path
    ).awaitTermination()
    return read_upserted(spark, table_path, commits.DAILY_TOTALS_KEY)


def stream_repo_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert discovered repositories as search responses arrive."""
    pages = Tables(spark, data_dir).stream("search_pages")
    out_dir = scratch_folder(spark, "repos")
    await_all(
        deliveries.start_repo_updates(
            pages, f"{out_dir}/table", f"{out_dir}/quarantine"
        )
    )
    return read_upserted(spark, f"{out_dir}/table", deliveries.REPO_UPDATES_KEY)


def stream_consolidate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate result files as they arrive."""
    files = Tables(spark, data_dir).stream("result_files")
    out_dir = scratch_folder(spark, "results")
    await_all(
        deliveries.start_consolidating(
            files, f"{out_dir}/table", f"{out_dir}/quarantine"
        )
    )
    return read_table(spark, f"{out_dir}/table", MATCHES)
