"""Skew-tolerant row numbers, running totals and top-N per group.

A plain window function processes each group in one task. Here rows are first range-partitioned by
the sort order into slices, so a large group spans many tasks. Each slice is summed independently
and then offset by the total of the preceding slices. The slices are checkpointed because their
boundaries come from a sample and must not change between the two passes.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from commitsift.session import get_parallelism
from commitsift.storage import checkpoint

_SLICE = "_slice"
_GROUP = "_group"
_ROW_ID = "_row_id"

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33

Order = Sequence[Column | str]


def _slice_offsets(
    sliced_df: DataFrame, measures: Sequence[Column | str]
) -> list[Column]:
    """Return each measure's sum over all preceding slices. Collects one row per slice."""
    sums = sliced_df.groupBy(_SLICE).agg(*map(F.sum, measures))
    sums_by_slice = {row[0]: row[1:] for row in sums.collect()}
    zeros = (0,) * len(measures)
    ordered_sums = [
        sums_by_slice.get(i, zeros) for i in range(max(sums_by_slice, default=0) + 1)
    ]
    return [
        lit(list(accumulate(totals, initial=0))).cast("array<bigint>")[col(_SLICE)]
        for totals in zip(*ordered_sums)
    ]


def _join_group_offsets(sliced_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``_carried``, the group's sums over preceding slices; null in the group's first slice."""
    preceding = (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = struct(*(F.sum(name).over(preceding).alias(name) for name in names))
    offsets_df = (
        sliced_df.groupBy(_GROUP, _SLICE)
        .agg(*(F.sum(name).alias(name) for name in names))
        .select(_GROUP, _SLICE, offsets.alias("_carried"))
        .filter(col("_carried")[names[0]].isNotNull())
    )
    # Only a slice's first group can span earlier slices, so at most one row per slice is broadcast.
    return sliced_df.join(broadcast(offsets_df), [_GROUP, _SLICE], "left")


def with_running_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    order_by: Order,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's running total, including the current row, per ``within`` group.

    The measures must be non-null integers, and ``order_by`` must break any ties that would affect
    the result.
    """
    names = list(measures)
    group_column = {_GROUP: struct(*within)} if within else {}
    sliced_df = checkpoint(
        df.withColumns(dict(measures))
        .repartitionByRange(*within, *order_by)
        .withColumn(_SLICE, spark_partition_id())
    ).withColumns(group_column)
    if within:
        sliced_df = _join_group_offsets(sliced_df, names)
        offsets = [coalesce(col("_carried")[name], lit(0)) for name in names]
    else:
        offsets = _slice_offsets(sliced_df, names)
    window = (
        Window.partitionBy(_SLICE, *within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = [
        (F.sum(name).over(window) + offset).alias(name)
        for name, offset in zip(names, offsets)
    ]
    # Hash partitioning on so few slice IDs would give some tasks several slices and others none.
    repartitioned_df = sliced_df.repartitionById(
        get_parallelism(df.sparkSession), _SLICE
    )
    return repartitioned_df.select(*df.columns, *totals)


def with_position(
    df: DataFrame, output_col: str, order_by: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers starting at 1 for each ``within`` group.

    Without groups, the result is also sorted by row number.
    """
    if within:
        return with_running_totals(df, {output_col: lit(1)}, order_by, within)
    sliced_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {_SLICE: spark_partition_id(), _ROW_ID: monotonically_increasing_id()}
        )
    )
    (slice_offset,) = _slice_offsets(sliced_df, [lit(1)])
    index_in_slice = col(_ROW_ID).bitwiseAND((1 << _POSITION_BITS) - 1)
    position = slice_offset + index_in_slice + 1
    return sliced_df.withColumn(output_col, position).drop(_SLICE, _ROW_ID)


def top_per_group(
    df: DataFrame, limit: int, rank_col: str, order_by: Order, within: Sequence[str]
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, with their 1-based rank in ``rank_col``.

    Up to ``windowGroupLimitThreshold``, Spark applies the per-group limit before the shuffle.
    Larger limits and ungrouped rankings use range-partitioned slices.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if within and limit <= threshold:
        window = Window.partitionBy(*within).orderBy(*order_by)
        ranked = df.withColumn(rank_col, row_number().over(window))
    else:
        ranked = with_position(df, rank_col, order_by, within)
    return ranked.filter(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def greatest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, *aggregates: Column
) -> DataFrame:
    """Return each group's row with the greatest ``order_by`` values, plus ``aggregates``.

    Nulls sort lowest. This uses an aggregate rather than a window, so large groups are partially
    aggregated before the shuffle.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    top_rows = df.groupBy(*keys).agg(
        max_by(values, struct(*order_by)).alias("_winner"), *aggregates
    )
    return top_rows.select("*", "_winner.*").drop("_winner")
