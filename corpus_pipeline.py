"""Convert raw documents to token ids: filter, deduplicate, decontaminate and tokenize a corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
training tables and the benchmark, and processes the full text of every document. Filtering stages
pass all columns through unchanged, regardless of their names, and return empty output for empty
input. Only ``doc_id`` and ``text`` affect the result, so any other column may be null.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from commitsift.llm.decontamination import drop_contaminated
from commitsift.llm.jaccard_join import drop_near_duplicates
from commitsift.llm.part_enum import Similarity
from commitsift.llm.quality import KEEP_THRESHOLD
from commitsift.llm.queries import (
    read_table,
    standard_language_identifier,
    standard_quality_model,
    standard_tokenizer,
)
from commitsift.storage import materialize_with_cleanup

MIN_LANGUAGE_SCORE = 0.35


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality score. Rows are scored independently, and null text is treated as empty."""
    return docs.filter(
        standard_quality_model(spark, sf_dir).score("text") >= KEEP_THRESHOLD
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows not confidently identified as a trained language, including text with no letters."""
    prediction = standard_language_identifier(spark, sf_dir).identify("text")
    return docs.filter(prediction["score"] >= MIN_LANGUAGE_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, plus all documents without words.

    Rows with a null id are dropped. For duplicate ids, the row with the greatest text is kept.
    """
    return drop_near_duplicates(docs, Similarity(width=5, threshold=0.8))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Documents without words are kept. Null ids are dropped, and only one row per id is checked.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; null text produces no tokens."""
    encoded_df = docs.withColumn("token_ids", standard_tokenizer().encode("text")).drop(
        "text"
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("tokenization", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet on shared storage, read by the next stage, and
    deleted once that stage's own output is written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        if num_stages > 1:
            docs = materialize_with_cleanup(spark, partial(run_stages, num_stages - 1))
        _, stage = STAGES[num_stages - 1]
        return stage(spark, docs, sf_dir)

    return materialize_with_cleanup(spark, partial(run_stages, len(STAGES)))
