"""Reports for planning searches and tracking catalog changes."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    struct,
    when,
)

from commitsift.functions.logic import all_of
from commitsift.operators.ordering import (
    greatest_per_group,
    with_position,
    with_running_totals,
)
from commitsift.operators.search import (
    PAGE_SIZE,
    CreationWindows,
    Search,
    top_repos_by_stars,
)
from commitsift.operators.skew import skew_join
from commitsift.sources.catalogs import file_run_date, parse_catalog_files

_FUNNEL_STEPS = {
    "not_forks": "fork_status",
    "starred": "stars",
    "forked": "forks",
    "pushed": "pushed",
}


def filter_funnel(
    repos: DataFrame, search: Search, windows: CreationWindows
) -> DataFrame:
    """Count the repositories remaining per language as the filters are applied cumulatively."""
    filters = search.filters()
    steps = {step: filters.get(name, lit(True)) for step, name in _FUNNEL_STEPS.items()}
    steps["in_windows"] = windows.covers()
    conditions = list(steps.values())
    step_counts = [
        count_if(all_of(conditions[:i])).alias(step) for i, step in enumerate(steps, 1)
    ]
    language = coalesce(lower("language"), lit("unknown")).alias("language")
    return repos.groupBy(language).agg(F.count("*").alias("repos"), *step_counts)


def build_crawl_plan(
    repos: DataFrame, search: Search, windows: CreationWindows
) -> DataFrame:
    """Return each creation window's expected hit count, page count and first serial number."""
    hit_counts = (
        windows.assign(repos.filter(search.condition())).groupBy("window_start").count()
    )
    all_windows = windows.frame(repos.sparkSession)
    count = col("count")
    window_counts = all_windows.join(hit_counts, "window_start", "left").fillna(
        0, "count"
    )
    return with_running_totals(
        window_counts, {"hits_so_far": count}, ["window_no"]
    ).select(
        *all_windows.columns,
        concat_ws("..", "window_start", "window_end").alias("created_range"),
        count.alias("repos"),
        greatest(ceil(count / PAGE_SIZE), lit(1)).alias("pages"),
        (col("hits_so_far") - count + 1).alias("first_serial_no"),
    )


def top_per_language(
    repos: DataFrame, search: Search, windows: CreationWindows, limit: int
) -> DataFrame:
    """Return each language's most-starred hits, ignoring the language filter in ``search``."""
    hits = repos.filter(replace(search, language=None).condition() & windows.covers())
    normalized_hits = hits.dropna(subset="language").withColumn(
        "language", lower("language")
    )
    return top_repos_by_stars(normalized_hits, limit, ["language"]).select(
        "repo_id",
        "language",
        "star_rank",
        "name",
        col("html_url").alias("repo_url"),
        col("stargazers_count").alias("stars"),
    )


def _pair_consecutive_files(catalog_files: DataFrame) -> DataFrame:
    """Pair consecutive files within each folder, returning one row per file in each pair."""
    files = catalog_files.select("folder", "file_id", file_run_date().alias("run_date"))
    ordered = with_position(
        files, "position", ["run_date", "file_id"], within=["folder"]
    )
    previous = ordered.select(
        "folder",
        (col("position") + 1).alias("position"),
        col("file_id").alias("earlier_id"),
    )
    pairs = ordered.withColumnRenamed("file_id", "later_id").join(
        previous, ["folder", "position"]
    )
    exploded_file_id = explode(array("earlier_id", "later_id")).alias("file_id")
    return pairs.select(exploded_file_id, "folder", "earlier_id", "later_id")


def catalog_changes(catalog_files: DataFrame) -> DataFrame:
    """Return repositories added, removed or changed between consecutive catalogs in each folder.

    Invalid records are ignored. Duplicate URLs within a file are reduced to the first valid record.
    """
    valid_records = (
        parse_catalog_files(catalog_files)
        .filter("is_valid")
        .select("file_id", "repo_url", "record_no", "stars", "forks", "last_commit")
    )
    deduplicated = greatest_per_group(
        valid_records, ["file_id", "repo_url"], [-col("record_no")]
    )
    tracked_fields = struct("stars", "forks", "last_commit")
    is_later = col("file_id") == col("later_id")
    before, after = col("before"), col("after")
    change_type = when(before.isNull(), "added").when(after.isNull(), "removed")
    return (
        skew_join(deduplicated, _pair_consecutive_files(catalog_files), ["file_id"])
        .groupBy("later_id", "repo_url", "folder", "earlier_id")
        .agg(
            F.max(when(~is_later, tracked_fields)).alias("before"),
            F.max(when(is_later, tracked_fields)).alias("after"),
        )
        .filter(~before.eqNullSafe(after))
        .select(
            col("later_id").alias("file_id"),
            "repo_url",
            "folder",
            col("earlier_id").alias("previous_file_id"),
            change_type.otherwise("changed").alias("change_type"),
            before["stars"].alias("stars_before"),
            after["stars"].alias("stars_after"),
            before["last_commit"].alias("last_commit_before"),
            after["last_commit"].alias("last_commit_after"),
        )
    )
