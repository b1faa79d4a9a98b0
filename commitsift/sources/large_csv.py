"""Read CSV files that are too large for a single column value as record-aligned chunks.

Tasks read a file's lines in parallel, but cannot tell whether a newline is inside a quoted cell.
Lines are therefore grouped into blocks, and each block's final quote state is computed for both
initial states, inside and outside quotes. These two flags are enough to find record boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    last,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from commitsift.functions import csv
from commitsift.storage import materialize, materialize_with_cleanup


def _concat_in_order(order_by: str, separator: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_by, "text")))["text"], separator
    )


def _group_into_blocks(lines: DataFrame, lines_per_block: int) -> DataFrame:
    text = col("text")
    return (
        lines.groupBy(
            "uri", "modified", "split", expr(f"line div {lines_per_block} AS number")
        )
        .agg(concat(_concat_in_order("line", "\n"), lit("\n")).alias("text"))
        .select(
            *("uri", "modified", "text"),
            struct("split", "number").alias("block"),
            csv.has_unclosed_quote(text).alias("opens"),
            csv.has_unclosed_quote(concat(lit('"'), text)).alias("leaves_open"),
        )
    )


def _assign_chunk_numbers(quote_flags: DataFrame) -> DataFrame:
    """Assign blocks to chunks. A block starting inside quotes joins the previous block's chunk."""
    file_window = Window.partitionBy("uri").orderBy("block")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens = col("opens")
    leaves_open = col("leaves_open")
    # Each block preserves the quote state, flips it, or resets it to a fixed value.
    flip_count = coalesce(
        F.sum((opens & ~leaves_open).cast("int")).over(preceding), lit(0)
    )
    reset = when(opens == leaves_open, opens.cast("int") - col("flips"))
    state = coalesce(last(reset, ignorenulls=True).over(preceding), lit(0)) + col(
        "flips"
    )
    return (
        quote_flags.withColumn("flips", flip_count)
        .withColumn("starts_record", (state % 2 == 0).cast("int"))
        .select(
            "uri",
            "block",
            (F.sum("starts_record").over(file_window) - 1).alias("piece"),
        )
    )


def read_in_chunks(
    spark: SparkSession,
    paths: Sequence[str],
    options: Mapping[str, str],
    threshold_bytes: int,
    lines_per_block: int,
) -> DataFrame:
    """Read files larger than ``threshold_bytes`` into one row per chunk.

    The columns are ``uri``, ``modified``, ``piece`` (the 0-based chunk index) and ``text``.
    """

    def build_chunks() -> DataFrame:
        lines = spark.read.options(**options).text(list(paths), lineSep="\n")
        lines = lines.filter(col("_metadata.file_size") > threshold_bytes).select(
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_modification_time").alias("modified"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("line"),
            make_valid_utf8("value").alias("text"),
        )
        blocks = materialize(_group_into_blocks(lines, lines_per_block))
        return (
            blocks.join(_assign_chunk_numbers(blocks.drop("text")), ["uri", "block"])
            .groupBy("uri", "modified", "piece")
            .agg(_concat_in_order("block", "").alias("text"))
        )

    return materialize_with_cleanup(spark, build_chunks)
