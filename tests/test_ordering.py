import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from commitsift.frames import create_literal_df
from commitsift.operators.ordering import (
    greatest_per_group,
    top_per_group,
    with_position,
    with_running_totals,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "name string, id bigint, amount bigint"


@pytest.fixture
def rows():
    """Return skewed rows: about 50% with a hot key, 10% with a null key, the rest in small groups."""
    rng = random.Random(1)
    names = rng.choices(["hot", None, *"abcdwxyz"], [10, 2, *[1] * 8], k=2_000)
    ids = rng.sample(range(10**6), len(names))
    return [(name, row_id, rng.randint(-3, 9)) for name, row_id in zip(names, ids)]


def group_rows(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1]))
    return [list(group) for _, group in groupby(sorted_rows, lambda row: row[0])]


def test_positions_are_consecutive(spark, rows):
    numbered_df = with_position(
        create_literal_df(spark, rows, SCHEMA), "position", [desc("id")]
    )
    expected = enumerate(sorted((row[1] for row in rows), reverse=True), 1)
    assert dict(numbered_df.select("position", "id").collect()) == dict(expected)


def test_running_totals_over_all_rows(spark, rows):
    amounts = {"total": col("amount"), "seen": lit(1)}
    totals = with_running_totals(
        create_literal_df(spark, rows, SCHEMA), amounts, ["id"]
    )
    expected = accumulate(row[2] for row in sorted(rows, key=lambda row: row[1]))
    assert dict(totals.select("seen", "total").collect()) == dict(
        enumerate(expected, 1)
    )


def test_running_totals_reset_per_group(spark, rows):
    df = create_literal_df(spark, rows, SCHEMA)
    totals = with_running_totals(df, {"total": col("amount")}, ["id"], within=["name"])
    expected = {
        row[1]: total
        for group in group_rows(rows)
        for row, total in zip(group, accumulate(row[2] for row in group))
    }
    assert dict(totals.select("id", "total").collect()) == expected


def test_with_position_splits_hot_key_across_partitions(spark, rows):
    numbered_df = with_position(
        create_literal_df(spark, rows, SCHEMA), "position", ["id"], ["name"]
    )
    partition_counts = (
        numbered_df.groupBy(spark_partition_id()).agg(F.count("position")).collect()
    )
    assert max(count for _, count in partition_counts) < len(rows) / 4


@pytest.mark.parametrize("limit", [0, 3, 1_001])
def test_top_per_group_below_and_above_pushdown_threshold(spark, rows, limit):
    rows = [*rows, *(("hot", -i, 0) for i in range(1, 200))]
    top_df = top_per_group(
        create_literal_df(spark, rows, SCHEMA), limit, "rank", ["id"], ["name"]
    )
    expected = {
        row[1]: rank
        for group in group_rows(rows)
        for rank, row in enumerate(group[:limit], 1)
    }
    assert dict(top_df.select("id", "rank").collect()) == expected


def test_greatest_per_group_preserves_null_fields_and_sorts_nulls_last(spark):
    df = create_literal_df(
        spark, [("a", None, 5), ("a", 1, None), ("b", None, 7)], SCHEMA
    )
    greatest_df = greatest_per_group(df, ["name"], ["id"], F.count("*").alias("rows"))
    assert sorted(greatest_df.select("name", "id", "amount", "rows").collect()) == [
        ("a", 1, None, 2),
        ("b", None, 7, 1),
    ]
