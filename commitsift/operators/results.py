"""Deduplicate and backfill the valid records of result files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from commitsift.operators.ordering import greatest_per_group
from commitsift.operators.prefilter import bloom_filter
from commitsift.schemas import (
    COMMIT_KEY,
    CHANGE_METRICS,
    HASH_FIRST_KEY,
    MATCH_COLUMNS,
    MATCH_KEY,
)
from commitsift.storage import materialize

_DETAIL_COLUMNS = ["message", "commit_date", "author_name"]


def deduplicate_results(records: DataFrame) -> DataFrame:
    """Deduplicate records across all files. Nulls compare equal."""
    return records.select(MATCH_COLUMNS).distinct()


def deduplicate_results_per_file(records: DataFrame) -> DataFrame:
    """Deduplicate records within each file, adding the first record number and occurrence count."""
    return (
        records.groupBy("file_id", *MATCH_COLUMNS)
        .agg(F.min("record_no").alias("first_record_no"), count("*").alias("copies"))
        .select("file_id", "first_record_no", "copies", *MATCH_COLUMNS)
    )


def drop_seen(matches: DataFrame, records: DataFrame) -> DataFrame:
    """Drop matches whose commit already appears in ``records`` under any pattern set."""
    seen_keys = records.select(*COMMIT_KEY).dropDuplicates(HASH_FIRST_KEY)
    return matches.join(seen_keys, HASH_FIRST_KEY, "left_anti").select(matches.columns)


def backfill(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Keep one record per match and backfill legacy records from ``commits``.

    Full records take precedence over legacy ones, then the most recently collected is kept.
    ``filled_from`` gives the source of the message, date and author: ``file``, ``history`` or
    ``missing``.
    """
    projected = records.select(
        *MATCH_KEY,
        *_DETAIL_COLUMNS,
        *CHANGE_METRICS,
        "collected_at",
        "file_id",
        "record_no",
        "layout",
    )
    is_full = col("layout") == "full"
    precedence = [is_full, "collected_at", "file_id", "record_no"]
    match_key = [*HASH_FIRST_KEY, "pattern_set"]
    deduped = materialize(greatest_per_group(projected, match_key, precedence))
    prefiltered = bloom_filter(commits, deduped.filter(~is_full), HASH_FIRST_KEY)
    history = prefiltered.select(*COMMIT_KEY, struct(*_DETAIL_COLUMNS).alias("history"))
    details = when(is_full, struct(*_DETAIL_COLUMNS)).otherwise(col("history"))
    filled_from = when(is_full, "file").when(col("history").isNotNull(), "history")
    return deduped.join(
        history.dropDuplicates(HASH_FIRST_KEY), HASH_FIRST_KEY, "left"
    ).select(
        *MATCH_KEY,
        filled_from.otherwise("missing").alias("filled_from"),
        *(details[name].alias(name) for name in _DETAIL_COLUMNS),
        *CHANGE_METRICS,
    )
