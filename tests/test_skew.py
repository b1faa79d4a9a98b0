import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from commitsift.operators.skew import skew_join
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_df(spark, num_rows):
    """Build a DataFrame with skewed join keys: 1/3 are 0, 1/6 are null and 1/6 are -1 (unmatched)."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 == 1, None).when(row_id % 6 == 2, -1)
    return spark.range(num_rows).withColumn("key", key.otherwise(row_id))


def squares(spark, num_rows):
    return spark.range(num_rows).select(
        col("id").alias("key"), (col("id") ** 2).alias("square")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    df = make_skewed_df(spark, 90_000)
    lookup_df = squares(spark, 1_000)
    assert_same_rows(
        skew_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_skew_join_splits_hot_key_across_partitions(spark):
    num_rows = 600_000
    joined_df = skew_join(
        make_skewed_df(spark, num_rows), squares(spark, num_rows), ["key"], "left"
    )
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("id"), F.max("square"))
        .collect()
    )
    assert max(row[1] for row in partition_stats) < num_rows / 4
