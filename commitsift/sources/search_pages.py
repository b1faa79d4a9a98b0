"""Read and parse raw repository search responses, landed as one row per request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    json_object_keys,
    lit,
    make_valid_utf8,
    posexplode_outer,
    transform,
    when,
    xxhash64,
)

from commitsift.frames import evaluate_once

ITEM_FIELDS = {
    "name": "string",
    "description": "string",
    "stargazers_count": "bigint",
    "forks_count": "bigint",
    "pushed_at": "timestamp",
    "html_url": "string",
    "language": "string",
    "created_at": "timestamp",
    "fork": "boolean",
}

_ITEM_SCHEMA = "struct<id: bigint, {}>".format(
    ", ".join(map(": ".join, ITEM_FIELDS.items()))
)
_ENVELOPE_SCHEMA = "page struct<items: string>, corrupt string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "timeZone": "UTC",
}


def read_page_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read one response per ``*.json`` file, using its modification time as ``fetched_at``."""
    reader = spark.read.format("binaryFile")
    return reader.load(
        directory, pathGlobFilter="*.json", recursiveFileLookup=True
    ).select(
        xxhash64("path", "modificationTime").alias("page_id"),
        "path",
        col("modificationTime").alias("fetched_at"),
        lit(200).alias("status_code"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )


def parse_pages(pages: DataFrame, fail_fast: bool = False) -> DataFrame:
    """Add each page's typed ``items`` and its ``error_kind``, which is null for a valid page.

    The error kind is ``http`` if the status is not 200, or ``json`` if the body is not exactly one
    JSON object. An invalid page has no items; with ``fail_fast`` it fails the query instead.
    """
    # The JSON parser ignores content after the first value, so wrap the body in an outer object
    # to detect trailing content. The envelope's only other key is the hash of the body, which
    # the body itself cannot spoof.
    sentinel_key = F.hex(xxhash64("body"))
    wrapped_body = concat(lit('{"page":'), "body", lit(',"'), sentinel_key, lit('":0}'))
    is_http_ok = col("status_code").eqNullSafe(200)
    has_expected_keys = json_object_keys(wrapped_body) == array(
        lit("page"), sentinel_key
    )
    envelope = when(
        is_http_ok & has_expected_keys,
        from_json(wrapped_body, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    is_valid_json = col("envelope.page").isNotNull() & col("envelope.corrupt").isNull()
    error_kind = when(~is_http_ok, "http").when(~is_valid_json, "json")
    validated_df = evaluate_once(pages, envelope=envelope).withColumn(
        "error_kind", error_kind
    )
    is_valid = col("error_kind").isNull()
    if fail_fast:
        error_message = format_string(
            "Search page %d is bad: %s", "page_id", "error_kind"
        )
        validated_df = validated_df.filter(
            assert_true(is_valid, error_message).isNull()
        )

    # One non-object element nulls the whole typed array, so fall back to parsing each element.
    items_json = col("envelope.page.items")
    items = coalesce(
        from_json(items_json, f"array<{_ITEM_SCHEMA}>", _STRICT_JSON_OPTIONS),
        transform(
            from_json(items_json, "array<string>"),
            lambda item: from_json(item, _ITEM_SCHEMA, _STRICT_JSON_OPTIONS),
        ),
    )
    has_items = is_valid & items_json.startswith("[")
    return validated_df.withColumn("items", when(has_items, items)).drop("envelope")


def explode_page_items(
    parsed_pages: DataFrame, *page_columns: str, keep_errors: bool = False
) -> DataFrame:
    """Return one row per item, with ``page_columns``, a 1-based ``item_no`` and the item fields.

    With ``keep_errors``, each invalid page yields one row with null fields and ``item_no`` 0.
    """
    exploded_df = parsed_pages.select(
        "*", posexplode_outer("items").alias("position", "item")
    )
    should_keep = col("position").isNotNull()
    if keep_errors:
        should_keep |= col("error_kind").isNotNull()
    return exploded_df.filter(should_keep).select(
        *page_columns,
        coalesce(col("position") + 1, lit(0)).alias("item_no"),
        col("item.id").alias("repo_id"),
        *(f"item.{name}" for name in ITEM_FIELDS),
    )


def get_failed_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the raw pages that have an HTTP or JSON error, with their ``error_kind``."""
    return parsed_pages.filter(col("error_kind").isNotNull()).drop("items")
