"""Validate, refresh, merge and shard the catalog of repositories to process."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    coalesce,
    col,
    count_distinct,
    desc,
    least,
    lit,
    struct,
    substring_index,
    when,
)

from commitsift.frames import evaluate_once
from commitsift.functions import urls
from commitsift.operators.mining import distinct_commits, get_catalog_urls
from commitsift.operators.ordering import (
    greatest_per_group,
    with_position,
    with_running_totals,
)
from commitsift.operators.search import (
    CATALOG_COLUMN_MAPPING,
    CreationWindows,
    Search,
    build_catalog,
    deduplicate_by_url,
)
from commitsift.operators.skew import skew_join
from commitsift.schemas import CATALOG_COLUMNS
from commitsift.storage import checkpoint

# Maximum number of commits returned by a lookup that reads only a repository's first page.
FIRST_PAGE_COMMITS = 30

_DETAIL_COLUMNS = ["name", "description", "stars", "forks", "last_commit"]


def parse_urls(catalog: DataFrame) -> DataFrame:
    """Validate and parse each catalog URL, and add its repository's first serial number."""
    entries = catalog.select(
        "serial_no", "repo_url", urls.repo_slug("repo_url").alias("slug")
    )
    first_entries = entries.groupBy("slug").agg(
        F.min("serial_no").alias("first_serial_no")
    )
    return skew_join(entries, first_entries, ["slug"], "left").select(
        "serial_no",
        "repo_url",
        col("slug").isNotNull().alias("is_valid"),
        substring_index("slug", "/", 1).alias("repo_owner"),
        substring_index("slug", "/", -1).alias("repo_name"),
        urls.project_name("slug").alias("project_name"),
        "first_serial_no",
    )


def with_commit_counts(
    catalog: DataFrame, commits: DataFrame, cap: int | None = None
) -> DataFrame:
    """Set ``commit_number`` to the distinct commit count per owner and repository, across hosts.

    All rows are preserved. The count is null for an invalid URL or an unknown repository.
    ``cap=FIRST_PAGE_COMMITS`` reproduces the result of a single-page lookup.
    """
    count = count_distinct("commit_hash")
    counts = (
        evaluate_once(commits, _slug=urls.repo_slug("repo_url"))
        .groupBy("_slug")
        .agg((count if cap is None else least(count, lit(cap))).alias("commit_number"))
    )
    entries = catalog.drop("commit_number").withColumn(
        "_slug", urls.repo_slug("repo_url")
    )
    return skew_join(entries, counts, ["_slug"], "left").drop("_slug")


def _validate_shard_count(n_shards: int) -> None:
    if n_shards < 1:
        raise ValueError(f"The number of shards must be positive, not {n_shards}")


def with_equal_shards(catalog: DataFrame, n_shards: int) -> DataFrame:
    """Add ``list_position`` and split the catalog into contiguous shards of nearly equal size."""
    _validate_shard_count(n_shards)
    numbered = with_position(catalog, "list_position", ["serial_no"])
    scaled = (col("list_position") - 1) * n_shards
    shard = call_function("div", scaled, lit(max(numbered.count(), 1)))
    return numbered.withColumn("shard", shard.cast("int"))


def _remaining_shard_capacity(initial_loads: list[int], total: int) -> list[float]:
    """Return each shard's remaining capacity when underloaded shards fill to a common target."""
    for n_full in range(len(initial_loads)):
        target_load = (total - sum(initial_loads[:n_full])) / (
            len(initial_loads) - n_full
        )
        if initial_loads[n_full] <= target_load:
            return [max(0.0, target_load - load) for load in initial_loads]
    return []


def assign_balanced_shards(
    catalog: DataFrame, commits: DataFrame, n_shards: int
) -> DataFrame:
    """Assign each catalog URL a ``weight`` (commit count plus one) and a load-balanced ``shard``.

    Each shard is seeded with one of the heaviest repositories. The rest are split by cumulative
    weight into ranges that fill the shards to a common target load. A shard filled this way exceeds
    the target by less than the largest remaining weight.
    """
    _validate_shard_count(n_shards)
    counts = distinct_commits(commits).groupBy("repo_url").count()
    weighted = checkpoint(
        get_catalog_urls(catalog)
        .join(counts, "repo_url", "left")
        .select("repo_url", (coalesce("count", lit(0)) + 1).alias("weight"))
    )
    heaviest_first = [desc("weight"), "repo_url"]
    initial_loads = [
        row.weight for row in weighted.orderBy(heaviest_first).take(n_shards)
    ]
    (total,) = weighted.agg(F.sum("weight")).first()
    boundaries = [
        float(end)
        for end in accumulate(
            initial_loads + _remaining_shard_capacity(initial_loads, total)
        )
    ]

    cumulative = with_running_totals(weighted, {"end": col("weight")}, heaviest_first)
    start = col("end") - col("weight")
    prior_boundaries = F.filter(
        lit(boundaries).cast("array<double>"), lambda end: end <= start
    )
    return cumulative.select(
        "repo_url", "weight", (array_size(prior_boundaries) % n_shards).alias("shard")
    )


def refresh_from_snapshot(
    catalog: DataFrame, repos: DataFrame, search: Search, windows: CreationWindows
) -> DataFrame:
    """Update existing catalog rows from ``repos`` and append new repositories matching ``search``.

    Existing serial numbers never change. ``outcome`` is ``refreshed``, ``unknown`` or ``added``.
    """
    current = deduplicate_by_url(repos)
    updates = current.withColumnsRenamed(CATALOG_COLUMN_MAPPING).select(
        "repo_url", struct(*_DETAIL_COLUMNS).alias("fresh")
    )
    details = coalesce("fresh", struct(*_DETAIL_COLUMNS))
    existing = skew_join(catalog, updates, ["repo_url"], "left").select(
        "serial_no",
        *(details[name].alias(name) for name in _DETAIL_COLUMNS),
        "repo_url",
        when(col("fresh").isNull(), "unknown").otherwise("refreshed").alias("outcome"),
    )
    new_repos = current.join(
        get_catalog_urls(catalog).toDF("html_url"), "html_url", "left_anti"
    )
    last_serial_no = catalog.agg(coalesce(F.max("serial_no"), lit(0))).scalar()
    added = (
        build_catalog(new_repos, search, windows)
        .withColumn("serial_no", col("serial_no") + last_serial_no)
        .select(*CATALOG_COLUMNS, lit("added").alias("outcome"))
    )
    return existing.unionByName(added)


def merge_catalog_records(records: DataFrame) -> DataFrame:
    """Merge parsed records into one catalog, deduplicated by URL, sorted and numbered by stars.

    Keep the latest valid record per URL. ``listed_in`` counts the files that contain the URL.
    """
    entries = records.filter("is_valid").select(
        "repo_url", *_DETAIL_COLUMNS, "run_date", "file_id", "record_no"
    )
    recency_order = ["run_date", "file_id", -col("record_no")]
    per_file = greatest_per_group(entries, ["repo_url", "file_id"], recency_order)
    latest = greatest_per_group(
        per_file, ["repo_url"], recency_order, F.count("*").alias("listed_in")
    )
    return with_position(latest, "serial_no", [desc("stars"), "repo_url"]).select(
        "repo_url", "serial_no", *_DETAIL_COLUMNS, "run_date", "listed_in"
    )
