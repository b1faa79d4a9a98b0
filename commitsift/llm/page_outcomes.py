"""Propagate document labels to web pages with matching text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    instr,
    lit,
    nullif,
    regexp_replace,
    substr,
    xxhash64,
)

from commitsift.llm.html_extraction import main_text
from commitsift.operators.prefilter import bloom_filter
from commitsift.storage import materialize


def _text_fingerprint(text: Column) -> Column:
    """Hash the text with whitespace removed. Return null for blank text."""
    return nullif(xxhash64(regexp_replace(text, r"(?U)\s+", "")), xxhash64(lit("")))


def label_pages(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each page's ``url`` and ``is_bad`` label, used to compute host reputation.

    A page is labelled if its main text, with or without the title, matches a labelled document.
    It is bad if any matching document has ``quality`` 0 or ``toxic`` 1. ``is_bad`` is null for
    unmatched pages. Only hashes of the texts are shuffled.
    """
    is_bad = greatest(col("quality") == 0, col("toxic") == 1).alias("is_bad")
    fingerprint_labels = materialize(
        bloom_filter(documents.select("doc_id", "text").dropna(), labels, ["doc_id"])
        .select("doc_id", _text_fingerprint(col("text")).alias("wording"))
        .join(labels.select("doc_id", is_bad), "doc_id")
        .groupBy("wording")
        .agg(F.max("is_bad").alias("is_bad"))
    )
    text = col("text")
    page_fingerprints = pages.select("url", main_text("html").alias("text")).select(
        "url",
        _text_fingerprint(text).alias("whole"),
        _text_fingerprint(substr(text, instr(text, "\n") + 1)).alias("body"),
    )
    return (
        page_fingerprints.join(
            fingerprint_labels.toDF("whole", "as_whole"), "whole", "left"
        )
        .join(fingerprint_labels.toDF("body", "as_body"), "body", "left")
        .select("url", greatest("as_whole", "as_body").alias("is_bad"))
    )
