import pytest
from pyspark.sql.functions import col, lit

from commitsift.operators import prefilter
from commitsift.operators.prefilter import bloom_anti_join, bloom_filter
from tests.support import collect_sorted_column


@pytest.fixture
def rows(spark):
    return spark.range(20_000).withColumns(
        {"word": lit("clashes"), "bits": lit("clashes")}
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, rows):
    keys = spark.range(0, 30_000, 3).select(col("id").cast("int"))
    candidate_ids = collect_sorted_column(bloom_filter(rows, keys, ["id"]), "id")
    assert set(candidate_ids) >= set(range(0, 20_000, 3))
    assert len(candidate_ids) < 6_700


def test_bloom_anti_join_is_exact_with_saturated_filter(spark, rows, monkeypatch):
    monkeypatch.setattr(prefilter, "FILTER_WORDS", 128)
    unmatched_df = bloom_anti_join(rows, spark.range(0, 20_000, 2), ["id"])
    assert unmatched_df.columns == rows.columns
    assert collect_sorted_column(unmatched_df, "id") == list(range(1, 20_000, 2))
