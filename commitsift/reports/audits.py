"""Data quality audits of mining inputs and outputs, to find what needs to be run or rerun."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_prepend,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    posexplode,
    when,
)

from commitsift.functions.dates import EARLIEST_PLAUSIBLE_DAY, utc_midnight
from commitsift.operators.mining import distinct_commits
from commitsift.schemas import COMMIT_KEY
from commitsift.sources.results import parse_result_files, with_pattern_set

_LAYOUTS = ("header", "legacy", "full", "bad")


def audit_result_files(files: DataFrame) -> DataFrame:
    """Report each file's size, records per layout, and distinct commit and repository counts."""
    count_cols = [f"{layout}_records" for layout in _LAYOUTS]
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    counts = (
        parse_result_files(files, keep_headers=True)
        .groupBy("file_id", *COMMIT_KEY)
        .agg(
            *(
                count_if(col("layout") == layout).alias(f"{layout}_records")
                for layout in _LAYOUTS
            )
        )
        .groupBy("file_id", "repo_url")
        .agg(*sum_exprs, count("commit_hash").alias("distinct_commits"))
        .groupBy("file_id")
        .agg(
            *sum_exprs,
            F.sum("distinct_commits").alias("distinct_commits"),
            count("repo_url").alias("distinct_repos"),
        )
    )
    size = F.sum(octet_length("content")).alias("size_bytes")
    file_metadata = (
        with_pattern_set(files).groupBy("file_id", "file_name", "pattern_set").agg(size)
    )
    return file_metadata.join(counts, "file_id", "left").fillna(0)


def audit_commit_scans(commits: DataFrame) -> DataFrame:
    """Count duplicate rows, commits that cannot be mined, and missing parents per repository.

    Each row is exploded into its own hash and its parent hashes, so a single aggregation by hash
    finds both duplicates and missing parents.
    """
    min_timestamp = utc_midnight(EARLIEST_PLAUSIBLE_DAY)
    checks = {
        "no_message": coalesce("message", lit("")) == "",
        "no_diff": col("files.path").isNull(),
        "bad_clock": ~col("commit_date").between(min_timestamp, col("ingested_at")),
        "root_commits": array_size("parents") == 0,
    }
    exploded_hashes = posexplode(
        array_prepend(array_compact("parents"), col("commit_hash"))
    )
    hash_refs = commits.withColumns(checks).select(
        "repo_url", *checks, exploded_hashes.alias("place", "hash")
    )
    is_own_hash = col("place") == 0
    row_count = col("deliveries")
    hash_stats = hash_refs.groupBy("repo_url", "hash").agg(
        count_if(is_own_hash).alias("deliveries"),
        *(bool_or(is_own_hash & col(name)).alias(name) for name in checks),
    )
    return hash_stats.groupBy("repo_url").agg(
        count_if(row_count > 0).alias("commit_number"),
        F.sum(greatest(row_count - 1, lit(0))).alias("replayed_rows"),
        *(count_if(name).alias(name) for name in checks),
        count_if(row_count == 0).alias("missing_parents"),
    )


def catalog_coverage(
    catalog: DataFrame,
    commits: DataFrame,
    bundles: DataFrame,
    result_records: DataFrame,
) -> DataFrame:
    """Report whether each known URL is in the catalog, mirrored, scanned and present in results."""
    repo_refs = (
        catalog.select("repo_url", lit("listings").alias("counts_as"))
        .union(distinct_commits(commits).select("repo_url", lit("scanned_commits")))
        .union(bundles.select("repo_url", when(col("bundle").isNotNull(), "bundles")))
        .union(
            distinct_commits(result_records).select("repo_url", lit("result_commits"))
        )
    )
    count_cols = ["listings", "scanned_commits", "bundles", "result_commits"]
    coverage_status = (
        when(col("listings") == 0, "unlisted")
        .when(col("result_commits") > 0, "has_results")
        .when(col("scanned_commits") > 0, "scanned")
        .when(col("bundles") > 0, "mirrored")
        .otherwise("missing")
    )
    return (
        repo_refs.filter(col("repo_url").isNotNull())
        .groupBy("repo_url")
        .agg(*(count_if(col("counts_as") == name).alias(name) for name in count_cols))
        .withColumn("coverage", coverage_status)
    )
