"""Streaming jobs over incoming search responses and result files.

Each job runs two queries over one source: one that maintains the table, and a stateless one that
quarantines invalid input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from commitsift.operators.ordering import greatest_per_group
from commitsift.operators.search import CATALOG_COLUMN_MAPPING
from commitsift.operators.skew import deduplicate_stream
from commitsift.schemas import MATCH_COLUMNS
from commitsift.sources.results import (
    get_invalid_records,
    is_valid_record,
    parse_result_files,
)
from commitsift.sources.search_pages import (
    get_failed_pages,
    explode_page_items,
    parse_pages,
)
from commitsift.streaming.sinks import start_append_stream, start_upsert_stream

REPO_UPDATES_KEY = ["repo_id"]


def start_repo_updates(
    pages: DataFrame, table: str, quarantine_table: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert each repository's latest record, occurrence count and first and last seen times."""
    parsed_pages = parse_pages(pages.dropDuplicates(["page_id"])).withColumn(
        "ids", col("items.id")
    )
    detail_columns = ["name", *CATALOG_COLUMN_MAPPING.values()]
    order_columns = ["fetched_at", "page_id", "item_no"]
    is_first_on_page = array_position("ids", col("repo_id")) == col("item_no")
    search_hits = (
        explode_page_items(parsed_pages, "page_id", "fetched_at", "ids")
        .dropna(subset="repo_id")
        .withColumnsRenamed(CATALOG_COLUMN_MAPPING)
        .select(
            "repo_id",
            *detail_columns,
            *order_columns,
            is_first_on_page.alias("is_first_on_page")
        )
    )
    repos = greatest_per_group(
        search_hits,
        REPO_UPDATES_KEY,
        order_columns,
        count_if("is_first_on_page").alias("sightings"),
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
    ).select("repo_id", *detail_columns, "sightings", "first_seen_at", "last_seen_at")
    return [
        start_upsert_stream(repos, table, REPO_UPDATES_KEY, interval),
        start_append_stream(
            get_failed_pages(parse_pages(pages)), quarantine_table, interval
        ),
    ]


def start_consolidating(
    result_files: DataFrame,
    table: str,
    quarantine_table: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append valid records to ``table``, deduplicated across all files.

    The state store holds a SHA-256 digest instead of each full record, as messages can be long.
    """
    records = parse_result_files(result_files)
    digest = unhex(sha2(to_json(struct(*MATCH_COLUMNS), {"timeZone": "UTC"}), 256))
    valid_df = records.filter(is_valid_record()).select(
        *MATCH_COLUMNS, digest.alias("digest")
    )
    deduplicated_df = deduplicate_stream(valid_df, ["digest"]).drop("digest")
    return [
        start_append_stream(deduplicated_df, table, interval),
        start_append_stream(get_invalid_records(records), quarantine_table, interval),
    ]
