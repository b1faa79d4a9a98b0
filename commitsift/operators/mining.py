"""Filter commits by file type, size and message, and build records for the selected commits.

The input may contain exact duplicates of a commit. Every operator filters and projects before
deduplicating, so only the retained rows and columns are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    exists,
    explode,
    inline,
    lit,
    posexplode,
    struct,
)

from commitsift.functions import changes, urls
from commitsift.functions.patterns import PERFORMANCE_SET, PatternSets
from commitsift.operators.skew import deduplicate_stream, skew_join
from commitsift.schemas import COMMIT_KEY, CHANGE_METRICS, MATCH_COLUMNS, MATCH_KEY

# File extensions of C, C++ and CUDA sources.
SOURCE_SUFFIXES = (".cu", ".cuh", ".c", ".h", ".cpp", ".hpp")


@dataclass(frozen=True)
class CommitGate:
    """Filter for candidate commits: those that are small and touch a source file."""

    suffixes: tuple[str, ...] = SOURCE_SUFFIXES
    file_limit: int = 10

    def is_source(self, path: Column) -> Column:
        """Return whether a path has one of the source suffixes."""
        return changes.has_suffix(path, self.suffixes)

    def source_paths(self) -> Column:
        """Return the paths of the commit's source files."""
        return F.filter("files.path", self.is_source)

    def touches_source(self) -> Column:
        """Return whether the commit changes a source file."""
        return exists("files.path", self.is_source)

    def is_small(self) -> Column:
        """Return whether the commit has fewer than ``file_limit`` file entries of any type."""
        return changes.files_changed() < self.file_limit

    def admits(self) -> Column:
        """Return whether the commit is a candidate."""
        return self.is_small() & self.touches_source()


DEFAULT_CANDIDATE_FILTER = CommitGate()


def distinct_commits(commits: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the commit key and ``columns``, and drop duplicate rows."""
    return commits.select(*COMMIT_KEY, *columns).distinct()


def candidates(
    commits: DataFrame,
    *columns: Column | str,
    gate: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Return the commit key and ``columns`` of each candidate."""
    return distinct_commits(commits.filter(gate.admits()), *columns)


def matches(
    commits: DataFrame,
    patterns: PatternSets,
    *columns: Column | str,
    gate: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Return the commit key, ``pattern_set`` and ``columns`` per candidate and matching set.

    For streaming input, only the keys of matches are kept in state.
    """
    matched_set = explode(patterns.matched_sets()).alias("pattern_set")
    matched = commits.filter(gate.admits()).select(*COMMIT_KEY, matched_set, *columns)
    return (
        deduplicate_stream(matched, MATCH_KEY)
        if matched.isStreaming
        else matched.distinct()
    )


def is_performance_match(
    patterns: PatternSets, gate: CommitGate = DEFAULT_CANDIDATE_FILTER
) -> Column:
    """Return whether the commit is a candidate that matches the performance set; never null."""
    return coalesce(gate.admits() & patterns.matches(PERFORMANCE_SET), lit(False))


def find_performance_matches(
    commits: DataFrame,
    patterns: PatternSets,
    *columns: Column | str,
    gate: CommitGate = DEFAULT_CANDIDATE_FILTER,
) -> DataFrame:
    """Return the commit key and ``columns`` of each candidate that matches the performance set."""
    performance_patterns = PatternSets(patterns.members(PERFORMANCE_SET))
    return matches(commits, performance_patterns, *columns, gate=gate).drop(
        "pattern_set"
    )


def get_catalog_urls(catalog: DataFrame) -> DataFrame:
    """Return the distinct non-null ``repo_url`` values of a catalog."""
    return catalog.select("repo_url").dropna().distinct()


def filter_by_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep rows whose exact ``repo_url`` is in the catalog. Catalog duplicates have no effect."""
    return skew_join(df, get_catalog_urls(catalog), ["repo_url"], "left_semi").select(
        df.columns
    )


def _change_metric_columns() -> list[Column]:
    return [
        changes.additions().alias("additions"),
        changes.deletions().alias("deletions"),
        changes.files_changed().alias("files_changed"),
    ]


def _with_derived_columns(df: DataFrame) -> DataFrame:
    """Add the result columns that are derived from others and so do not need to be shuffled."""
    return df.withColumns(
        {
            "project_name": urls.project_name("repo_url"),
            "commit_url": urls.commit_url(),
            "lines_changed": col("additions") + col("deletions"),
        }
    )


def compute_commit_churn(commits: DataFrame) -> DataFrame:
    """Return each commit's project name, URL and counts of changed lines and files."""
    churn = _with_derived_columns(distinct_commits(commits, *_change_metric_columns()))
    return churn.select(*COMMIT_KEY, "project_name", "commit_url", *CHANGE_METRICS)


def build_commit_records(commits: DataFrame) -> DataFrame:
    """Build a result record for every commit."""
    return _with_derived_columns(
        distinct_commits(
            commits, "message", "commit_date", "author_name", *_change_metric_columns()
        )
    )


def build_match_records(
    commits: DataFrame,
    patterns: PatternSets,
    catalog: DataFrame | None = None,
    gate: CommitGate = DEFAULT_CANDIDATE_FILTER,
    **extra_columns: Column,
) -> DataFrame:
    """Build a full result record per candidate and matching set, limited to ``catalog`` if given.

    The change metrics cover all of a commit's files, not only its source files. ``extra_columns``
    are computed from the commit and appended.
    """
    detail_columns = [
        "message",
        "commit_date",
        "author_name",
        *_change_metric_columns(),
    ]
    detail_columns += [column.alias(name) for name, column in extra_columns.items()]
    matched = matches(commits, patterns, *detail_columns, gate=gate)
    if catalog is not None:
        matched = filter_by_catalog(matched, catalog)
    return _with_derived_columns(matched).select(*MATCH_COLUMNS, *extra_columns)


def describe_candidates(
    commits: DataFrame, gate: CommitGate = DEFAULT_CANDIDATE_FILTER
) -> DataFrame:
    """Return each candidate's message, date and file counts: a compact table to test patterns on."""
    return candidates(
        commits,
        "message",
        "commit_date",
        changes.files_changed().alias("files_changed"),
        array_size(gate.source_paths()).cast("bigint").alias("source_files"),
        gate=gate,
    )


def find_pattern_set_hits(
    commits: DataFrame, patterns: PatternSets, *columns: Column | str
) -> DataFrame:
    """Return the sorted matching ``pattern_ids`` per commit and set, with no candidate filter."""
    hits_per_set = [
        struct(lit(name), patterns.hit_ids(name)) for name in patterns.names
    ]
    hits = array(*hits_per_set).cast(
        "array<struct<pattern_set: string, pattern_ids: array<bigint>>>"
    )
    matched = commits.select("*", inline(hits)).filter(array_size("pattern_ids") > 0)
    return distinct_commits(matched, "pattern_set", "pattern_ids", *columns)


def file_changes(unique_commits: DataFrame) -> DataFrame:
    """Explode already deduplicated commits into one row per file entry, numbered from 1."""
    entries = unique_commits.select(
        *COMMIT_KEY, "commit_date", posexplode("files").alias("position", "entry")
    )
    return entries.select(
        *COMMIT_KEY,
        (col("position") + 1).alias("entry_no"),
        "commit_date",
        "entry.path",
        "entry.old_path",
        "entry.change_type",
        changes.suffix("entry.path").alias("suffix"),
        coalesce("entry.additions", lit(0)).alias("additions"),
        coalesce("entry.deletions", lit(0)).alias("deletions"),
    )
