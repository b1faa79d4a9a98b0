"""Plans for validating, evaluating and extending commit message patterns."""

from pyspark.sql import DataFrame, SparkSession

from commitsift.jobs.mining import write_review_sheet
from commitsift.reports import patterns as reports
from commitsift.reports import vocabulary
from commitsift.sources.patterns import load_pattern_files, parse_pattern_files
from commitsift.sources.tables import Tables
from commitsift.storage import scratch_folder


def scan_pattern_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate draft patterns before they are used in a long-running job."""
    records = parse_pattern_files(Tables(spark, data_dir)["pattern_files"])
    return records.select(
        "file_id", "record_no", "pattern_set", "pattern", "pattern_status"
    )


def tag_pattern_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag commits of any size and language with the pattern sets their messages match."""
    tables = Tables(spark, data_dir)
    return reports.tag_commits(tables["commits"], tables.patterns())


def explain_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which pattern caused each match, and on which line."""
    tables = Tables(spark, data_dir)
    return reports.explain_matches(tables["commits"], tables.patterns())


def pattern_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each pattern's contribution, to prune those that are redundant or never match."""
    tables = Tables(spark, data_dir)
    return reports.pattern_yield(tables["commits"], tables.patterns())


def pattern_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patterns that match the same commits."""
    tables = Tables(spark, data_dir)
    return reports.pattern_overlap(tables["commits"], tables.patterns())


def pattern_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List commits that fail to match only because of case sensitivity or a line break."""
    tables = Tables(spark, data_dir)
    return reports.near_misses(tables["commits"], tables.patterns())


def compare_pattern_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches gained, retained and lost by each draft pattern set versus each current set."""
    tables = Tables(spark, data_dir)
    drafts = load_pattern_files(tables["pattern_files"])
    return reports.compare_drafts(tables["commits"], drafts, tables.patterns())


def estimate_pattern_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each draft pattern set's match rate among candidate commits."""
    tables = Tables(spark, data_dir)
    return reports.estimate_rates(
        tables["commits"], load_pattern_files(tables["pattern_files"])
    )


def size_gate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the match count varies with the files-per-commit threshold."""
    tables = Tables(spark, data_dir)
    return reports.size_gate_sweep(tables["commits"], tables.patterns())


def sample_matches_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 unreviewed matches per pattern and write a sheet for manual review."""
    tables = Tables(spark, data_dir)
    out_dir = scratch_folder(spark, "sheet")
    reviews = tables["commit_reviews"]
    return write_review_sheet(
        tables["commits"], tables.patterns(), reviews, out_dir
    ).drop("message")


def pattern_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each pattern's precision against manual review labels."""
    tables = Tables(spark, data_dir)
    return reports.pattern_precision(
        tables["commits"], tables.patterns(), tables["commit_reviews"]
    )


def grow_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest additional performance keywords based on the current matches."""
    tables = Tables(spark, data_dir)
    return vocabulary.expand_keywords(tables["commits"], tables.patterns())


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigrams that occur in at least 1% of performance matches."""
    tables = Tables(spark, data_dir)
    phrases = vocabulary.frequent_phrases(tables["commits"], tables.patterns())
    return phrases.withColumnRenamed("matches", "approx_matches")
