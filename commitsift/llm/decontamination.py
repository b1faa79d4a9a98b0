"""Detect and remove training documents that contain benchmark passages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    when,
)

from commitsift.llm.inverted_index import build_index, find_passages, indexed_documents
from commitsift.llm.texts import deduplicate_by_doc_id
from commitsift.operators.prefilter import bloom_anti_join
from commitsift.storage import materialize_with_cleanup


def measure_contamination(
    index: DataFrame, benchmark: DataFrame, window: int = 10, max_gap: int = 2
) -> DataFrame:
    """Measure benchmark overlap per indexed document; see ``find_passages`` for matching rules.

    Returns one row per ``doc_id`` with ``n_words``, ``n_hit`` (words covered by exact matches), the
    sorted ``item_ids`` that match exactly and the ``near_item_ids`` that match only with gaps.
    """
    is_exact = col("exact")
    preceding = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_start = greatest(
        "start", F.max(when(is_exact, col("stop"))).over(preceding)
    )
    match_stats = (
        find_passages(index, benchmark, window, max_gap)
        .withColumn("gained", greatest(col("stop") - uncovered_start, lit(0)))
        .groupBy("doc_id")
        .agg(
            F.sum(when(is_exact, col("gained"))).alias("n_hit"),
            collect_set(when(is_exact, col("item_id"))).alias("exactly"),
            collect_set("item_id").alias("at_all"),
        )
    )
    exact_ids, matched_ids = (coalesce(name, array()) for name in ("exactly", "at_all"))
    return (
        indexed_documents(index)
        .join(match_stats, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            sort_array(exact_ids).alias("item_ids"),
            sort_array(array_except(matched_ids, exact_ids)).alias("near_item_ids"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, max_gap: int = 0
) -> DataFrame:
    """Deduplicate documents by id and drop those matching a benchmark window; keep all columns."""
    matches = materialize_with_cleanup(
        documents.sparkSession,
        lambda: find_passages(build_index(documents), benchmark, window, max_gap),
    )
    return bloom_anti_join(deduplicate_by_doc_id(documents), matches, ["doc_id"])
