"""Build catalogs, update snapshots and detect crawl gaps from parsed search pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    try_add,
    when,
)

from commitsift.operators.ordering import greatest_per_group, with_running_totals
from commitsift.operators.search import CATALOG_COLUMN_MAPPING
from commitsift.operators.skew import skew_join
from commitsift.schemas import CATALOG_COLUMNS
from commitsift.sources.search_pages import ITEM_FIELDS, explode_page_items
from commitsift.storage import checkpoint

_SEARCH_KEY = ["crawl_id", "window_start"]
_PAGE_KEY = [*_SEARCH_KEY, "page_no"]


def build_crawl_catalogs(parsed_pages: DataFrame) -> DataFrame:
    """Build a catalog for each crawl, with items numbered in the order they were returned.

    If a page was requested more than once, use its latest successful response. Pages are sorted
    rather than items, and an item's number is its page offset plus its position on the page.
    """
    successful_pages = parsed_pages.filter(col("error_kind").isNull()).select(
        *_PAGE_KEY, "page_id", col("language").alias("page_language"), "items"
    )
    item_count = coalesce(array_size("items"), lit(0))
    pages = with_running_totals(
        greatest_per_group(successful_pages, _PAGE_KEY, ["page_id"]),
        {"items_so_far": item_count},
        order_by=["window_start", "page_no"],
        within=["crawl_id"],
    ).withColumn("offset", col("items_so_far") - item_count)
    return (
        explode_page_items(pages, *_SEARCH_KEY, "page_language", "offset")
        .withColumn("serial_no", col("offset") + col("item_no"))
        .withColumn("language", col("page_language"))
        .withColumnsRenamed(CATALOG_COLUMN_MAPPING)
        .select("crawl_id", *CATALOG_COLUMNS, "language", "window_start")
    )


def merge_into_snapshot(repos: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Upsert items from successful pages into the snapshot, keeping each repository's latest fetch.

    Ties on ``fetched_at`` prefer pages over the snapshot, then the later page or item. ``outcome``
    is ``inserted``, ``updated`` or ``kept``.
    """
    items = explode_page_items(parsed_pages, "page_id", "fetched_at").dropna(
        subset="repo_id"
    )
    versions = repos.unionByName(items, allowMissingColumns=True)
    from_snapshot = col("page_id").isNull()
    latest = greatest_per_group(
        versions,
        ["repo_id"],
        ["fetched_at", "page_id", "item_no"],
        bool_or(from_snapshot).alias("was_stored"),
    )
    outcome = when(from_snapshot, "kept").when(col("was_stored"), "updated")
    return latest.select(
        "repo_id",
        *ITEM_FIELDS,
        "fetched_at",
        outcome.otherwise("inserted").alias("outcome")
    )


def find_crawl_gaps(parsed_pages: DataFrame) -> DataFrame:
    """Report whether each search fetched every page from 1 to the last, and where to resume.

    Page 1 and the page after every requested page are expected. A search ends at the lowest
    expected page that has no successful response or reports no next page.
    """
    is_success = col("error_kind").isNull()
    response = struct("page_id", "has_next", array_size("items").alias("item_count"))
    requested = parsed_pages.groupBy(*_PAGE_KEY).agg(
        F.max(when(is_success, response)).alias("answer"),
        count("*").alias("requests"),
        count_if(~is_success).alias("failed_requests"),
    )
    requested = checkpoint(requested)
    page_no = col("page_no")
    expected = requested.select(
        *_SEARCH_KEY, explode(array(lit(1), try_add(page_no, lit(1)))).alias("page_no")
    )
    end_pages = (
        requested.unionByName(expected, allowMissingColumns=True)
        .filter(page_no >= 1)
        .groupBy(*_PAGE_KEY)
        .agg(F.max("answer.has_next").alias("has_next"))
        .filter(~col("has_next").eqNullSafe(True))
        .groupBy(*_SEARCH_KEY)
        .agg(
            F.min(page_no).alias("end_page"),
            min_by(col("has_next").isNotNull(), page_no).alias("is_complete"),
        )
    )
    reachable_items = when(
        page_no.between(1, col("end_page")), col("answer.item_count")
    )
    return (
        skew_join(requested, end_pages, _SEARCH_KEY)
        .withColumn("resume_page", when(~col("is_complete"), col("end_page")))
        .groupBy(*_SEARCH_KEY, "is_complete", "resume_page")
        .agg(
            coalesce(F.sum(reachable_items), lit(0)).alias("items_found"),
            F.sum("requests").alias("requests"),
            F.sum("failed_requests").alias("failed_requests"),
        )
    )
