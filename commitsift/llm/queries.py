"""Predefined queries that apply each operator to the tables in a data directory.

Every query takes ``(spark, data_dir)``. Queries with large outputs return digests instead, so runs
can be compared cheaply. Models are never trained on their held-out fold.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from commitsift.llm import inverted_index, nearest_neighbours
from commitsift.llm.bpe import BytePairTokenizer
from commitsift.llm.decontamination import measure_contamination
from commitsift.llm.html_extraction import main_text
from commitsift.llm.jaccard_join import near_duplicate_groups
from commitsift.llm.language_id import LanguageIdentifier, fit_language_identifier
from commitsift.llm.language_model import fit_language_model
from commitsift.llm.page_outcomes import label_pages
from commitsift.llm.part_enum import Similarity
from commitsift.llm.quality import KEEP_THRESHOLD, QualityModel, fit_quality_model
from commitsift.llm.url_filter import Rule, host_reputation, classify_urls
from commitsift.storage import materialize_with_cleanup

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _is_held_out(folds: int = 5, fold: int = 0) -> Column:
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold).alias("held_out")


def standard_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on an 80% training split of the labelled documents."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def standard_language_identifier(
    spark: SparkSession, data_dir: str
) -> LanguageIdentifier:
    """Fit the language identifier on a sample from an 80% training split of the documents."""
    return fit_language_identifier(
        read_table(spark, data_dir, "documents").filter(~_is_held_out())
    )


def standard_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the 50,257-token byte-level BPE from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    return BytePairTokenizer.from_file(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(documents, Similarity(width=4, threshold=0.85))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation."""
    pages, documents, labels = (
        read_table(spark, data_dir, name) for name in ("pages", "documents", "labels")
    )
    reputation = materialize_with_cleanup(
        spark, lambda: host_reputation(label_pages(pages, documents, labels))
    )
    classified = classify_urls(pages.select("page_id", "url"), reputation, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "lower_bound"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and predict its label."""
    score = standard_quality_model(spark, data_dir).score("text").alias("score")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(), score
    )
    return scored.withColumn("predicted", (col("score") >= KEEP_THRESHOLD).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7, fold=2)
    model = fit_language_model(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        lit(model.smoothing.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    round_trip = standard_tokenizer().round_trip("text").alias("trip")
    documents = read_table(spark, data_dir, "documents")
    token_ids = col("trip.ids")
    return documents.select("doc_id", round_trip).select(
        "doc_id",
        size(token_ids).cast("bigint").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language."""
    prediction = (
        standard_language_identifier(spark, data_dir).identify("text").alias("found")
    )
    documents = read_table(spark, data_dir, "documents")
    return documents.select("doc_id", prediction).select(
        "doc_id", _is_held_out(), "found.*"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = pages.select("page_id", "url", main_text("html").alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = nearest_neighbours.build_index(embeddings, k=20)
    return nearest_neighbours.search_index(
        index, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark."""

    def build() -> DataFrame:
        index = inverted_index.build_index(read_table(spark, data_dir, "documents"))
        return measure_contamination(
            index, read_table(spark, data_dir, "benchmark"), window=10
        )

    return materialize_with_cleanup(spark, build).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_item_ids").cast("bigint").alias("n_near_items"),
    )
