"""Mitigate data skew by splitting hot keys across tasks.

One repository can hold a large share of all commits. Adaptive query execution splits such a key
only when both sides of a join come directly from a shuffle, which rules out joins to an aggregate,
so those joins are salted here.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    create_map,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from commitsift.session import get_parallelism
from commitsift.storage import materialize

_SALT = "_salt"

# Keys with fewer rows than this are not worth salting.
_MIN_ROWS_PER_SALT_BUCKET = 10_000


def salt_buckets_per_key(
    df: DataFrame, keys: Sequence[str], weight: Column, bucket_size: int
) -> Column:
    """Return an expression for each key's salt bucket count, at about ``bucket_size`` weight each.

    Only the heaviest keys are collected, at most one per task. Any other key weighs less than the
    average load per task, so it gets a single bucket.
    """
    # Hash keys as strings so the expression also works on a table with different numeric types.
    key_hash = xxhash64(lit(""), *(col(key).cast("string") for key in keys))
    hot_keys = (
        df.groupBy(key_hash.alias("key"))
        .agg(ceil(F.sum(weight) / bucket_size).alias("pieces"))
        .filter(col("pieces") > 1)
        .orderBy(desc("pieces"), "key")
        .take(get_parallelism(df.sparkSession))
    )
    if not hot_keys:
        return lit(1)
    bucket_counts = create_map(
        *(lit(value).cast("bigint") for row in hot_keys for value in row)
    )
    # Map lookups are linear scans, so rule out non-skewed keys with a hash set lookup first.
    return when(
        key_hash.isin([row.key for row in hot_keys]), bucket_counts[key_hash]
    ).otherwise(1)


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _needs_shuffle(df: DataFrame) -> bool:
    return "Exchange " in df._jdf.queryExecution().executedPlan().toString()


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    If either side is broadcastable this is a plain join. Otherwise each hot key is salted across
    several tasks, and only that key's ``lookup_df`` rows are replicated to each of them. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if _is_broadcastable(lookup_df) or _is_broadcastable(df):
        return df.join(lookup_df, list(on), how)
    if _needs_shuffle(df):
        # The input is scanned three times, which is cheap only if it comes directly from storage.
        df = materialize(df)
    bucket_size = max(
        _MIN_ROWS_PER_SALT_BUCKET, df.count() // (4 * get_parallelism(df.sparkSession))
    )
    num_buckets = salt_buckets_per_key(df, on, lit(1), bucket_size)
    salted = df.withColumn(_SALT, pmod(xxhash64("*"), num_buckets))
    replicated = lookup_df.withColumn(_SALT, explode(sequence(lit(0), num_buckets - 1)))
    return salted.join(replicated, [*on, _SALT], how).drop(_SALT)


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row for each ``key`` over the lifetime of a stream.

    Unlike in batch mode, streaming ``dropDuplicates`` removes nothing before the shuffle, so all
    duplicates of a hot key would go to one task. Each Arrow batch is therefore deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key)).append_column(
                "_row", pa.arange(0, batch.num_rows)
            )
            first_rows = keys.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )
