"""Plans for mining the commit table for small C, C++ and CUDA commits with matching messages."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from commitsift.jobs import mining as jobs
from commitsift.jobs.study import run_study
from commitsift.operators import mining, source_code
from commitsift.operators.search import DEFAULT_SEARCH
from commitsift.plans import RUN_DATE
from commitsift.reports import progress
from commitsift.schemas import CHANGE_METRICS, MATCH_KEY
from commitsift.sources.tables import Tables
from commitsift.storage import scratch_folder


def mine_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the catalog repositories, write the matches and return their result records."""
    tables = Tables(spark, data_dir)
    out_dir = scratch_folder(spark, "mining")
    patterns = tables.patterns()
    return jobs.mine(
        tables["repo_catalog"], tables["commits"], patterns, out_dir, RUN_DATE
    ).matches


def mine_from_list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the repositories in the catalog files using the draft pattern files."""
    tables = Tables(spark, data_dir)
    out_dir = scratch_folder(spark, "mining")
    return jobs.mine_from_lists(
        tables["catalog_files"], tables["pattern_files"], tables["commits"], out_dir
    ).select(*MATCH_KEY, "commit_url", *CHANGE_METRICS)


def skip_seen_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine only the commits that are not already in a result file."""
    tables = Tables(spark, data_dir)
    return jobs.mine_new_commits(
        tables["repo_catalog"],
        tables["commits"],
        tables.patterns(),
        tables["result_files"],
        scratch_folder(spark, "results"),
        RUN_DATE,
    ).select(*MATCH_KEY, "commit_url", *CHANGE_METRICS)


def append_daily_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the matches as one run per scan date and summarise the stored runs."""
    tables = Tables(spark, data_dir)
    table_path = scratch_folder(spark, "matches")
    stored_matches = jobs.append_daily_runs(
        tables["commits"], tables.patterns(), table_path
    )
    return progress.summarize_runs(stored_matches)


def discover_mine_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study end to end for CUDA repositories."""
    tables = Tables(spark, data_dir)
    out_dir = scratch_folder(spark, "study")
    cuda_search = replace(DEFAULT_SEARCH, language="CUDA")
    study = run_study(
        tables["repos"],
        tables["commits"],
        tables.patterns(),
        cuda_search,
        out_dir,
        RUN_DATE,
    )
    catalog_cols = ["serial_no", "stars", "commit_number"]
    size_cols = ["lines_changed", "files_changed"]
    return study.matches.select(*MATCH_KEY, *catalog_cols, "commit_url", *size_cols)


def load_commit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the raw commits, and return their flattened file changes."""
    raw_commits = spark.read.parquet(Tables(spark, data_dir).location("commits"))
    return jobs.load_commits(raw_commits, scratch_folder(spark, "history"))


def select_candidate_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select small commits that touch a source file, regardless of message."""
    return mining.describe_candidates(Tables(spark, data_dir)["commits"])


def commit_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commit's project name, URL and churn metrics."""
    return mining.compute_commit_churn(Tables(spark, data_dir)["commits"])


def count_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per pattern set across the catalog repositories."""
    tables = Tables(spark, data_dir)
    return progress.match_totals(
        tables["repo_catalog"], tables["commits"], tables.patterns()
    )


def running_match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running match totals per pattern set in catalog order."""
    tables = Tables(spark, data_dir)
    catalog = tables["repo_catalog"]
    return progress.running_match_totals(catalog, tables["commits"], tables.patterns())


def mining_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the commits remaining after each filter, per catalog repository."""
    tables = Tables(spark, data_dir)
    return progress.mining_funnel(
        tables["repo_catalog"], tables["commits"], tables.patterns()
    )


def source_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source code before and after each matching commit."""
    tables = Tables(spark, data_dir)
    out_dir = scratch_folder(spark, "sources")
    return jobs.export_source_pairs(
        tables["commits"], tables.patterns(), tables["file_versions"], out_dir
    )


def changed_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List functions added, deleted or modified by matching commits in both source code tables."""
    tables = Tables(spark, data_dir)
    commits = tables["commits"]
    patterns = tables.patterns()

    def get_changed_functions(table_name: str) -> DataFrame:
        sources = source_code.get_matched_sources(commits, patterns, tables[table_name])
        changes = source_code.extract_changed_functions(
            source_code.filter_usable_pairs(sources)
        )
        return changes.withColumn("source_table", lit(table_name))

    return get_changed_functions("code_versions").unionByName(
        get_changed_functions("file_versions")
    )


def keyword_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each commit's changed lines that contain concurrency keywords."""
    return source_code.count_keyword_line_changes(
        Tables(spark, data_dir)["file_versions"]
    )
