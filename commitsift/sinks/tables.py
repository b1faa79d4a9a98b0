"""Rerunnable overwrite, append and upsert operations for Parquet tables."""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from commitsift import storage
from commitsift.frames import create_literal_df
from commitsift.operators.ordering import greatest_per_group
from commitsift.sinks.versions import current_version, new_version, resolve_location

_BATCH_ID = "_batch_id"


def read_table(
    spark: SparkSession, location: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a plain or versioned Parquet table, with its columns in the order of ``schema``."""
    if schema is None:
        return spark.read.parquet(resolve_location(spark, location))
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.read.schema(struct)
        .parquet(resolve_location(spark, location))
        .select(struct.names)
    )


def read_or_seed(
    spark: SparkSession, location: str, schema: str, seed_rows: DataFrame | None
) -> DataFrame:
    """Read a table before an overwrite. If uninitialized, return ``seed_rows`` or no rows."""
    if storage.exists(spark, location):
        existing = read_table(spark, location, schema)
        if current_version(spark, location) or not existing.isEmpty():
            return existing
    return create_literal_df(spark, [], schema) if seed_rows is None else seed_rows


def publish_table(
    rows: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically overwrite the table at ``location`` with ``rows`` and return the written table."""
    spark = rows.sparkSession
    with new_version(spark, location) as version_dir:
        rows.write.partitionBy(*partition_by).parquet(version_dir)
    return spark.read.schema(rows.schema).parquet(version_dir).select(rows.columns)


def append(rows: DataFrame, location: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a plain Parquet table.

    Each write uses its own attempt ID. Otherwise the committer would also commit task outputs
    left behind by a killed write, producing duplicate rows.
    """
    attempt_id = secrets.randbelow(2**31)
    writer = rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )
    writer.partitionBy(*partition_by).parquet(location)


def drop_existing_keys(
    rows: DataFrame, location: str, key: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Drop rows whose ``key`` is already in the same partition of the target table, if it exists.

    The scan is pruned to the top-level partitions present in ``rows``. The table is semi-joined
    to the incoming keys first, so a small load is broadcast and the table is not shuffled.
    """
    spark = rows.sparkSession
    key = [*key, *partition_by]
    if not storage.exists(spark, location):
        return rows
    rows = storage.materialize(rows)
    target = read_table(spark, location, rows.select(key).schema)
    if partition_by:
        partition_values = rows.select(partition_by[0]).distinct().collect()
        target = target.filter(
            col(partition_by[0]).isin([value for (value,) in partition_values])
        )
    return rows.join(target.join(rows, key, "left_semi"), key, "left_anti").select(
        rows.columns
    )


def append_new(
    rows: DataFrame, location: str, key: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append rows whose ``key`` is not yet in their partition and return the full table.

    Idempotent: rerunning a completed or interrupted load adds only the missing rows.
    """
    with storage.scratch_scope(rows.sparkSession):
        append(
            drop_existing_keys(rows, location, key, partition_by),
            location,
            partition_by,
        )
    return read_table(rows.sparkSession, location, rows.schema)


def upsert(rows: DataFrame, location: str, key: Sequence[str]) -> DataFrame:
    """Upsert ``rows`` by ``key`` and publish the result as a new table version."""
    spark = rows.sparkSession
    if not current_version(spark, location):
        return publish_table(rows, location)
    with storage.scratch_scope(spark):
        target, rows = read_table(spark, location, rows.schema), storage.materialize(
            rows
        )
        return publish_table(
            rows.unionByName(target.join(rows, list(key), "left_anti")), location
        )


def batch_upserter(
    location: str, key: Sequence[str], compact_every: int = 50
) -> Callable[[DataFrame, int], None]:
    """Return a callback that upserts micro-batches into a table read by :func:`read_upserted`.

    Most batches only append their changes. Every ``compact_every`` batches the table is compacted
    to one row per key. A replayed batch writes identical rows, which are deduplicated on read. The
    callback retains the last two versions it published, so in-flight reads can finish.
    """
    published_versions = []

    def publish_version(rows: DataFrame) -> None:
        with new_version(rows.sparkSession, location) as version_dir:
            rows.write.parquet(version_dir)
        published_versions.append(version_dir)
        if len(published_versions) > 2:
            storage.remove_owned_folder(rows.sparkSession, published_versions.pop(0))

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        changes = changes.withColumn(_BATCH_ID, lit(batch_id).cast("bigint"))
        version_dir = current_version(spark, location)
        if version_dir is None:
            publish_version(changes)
        elif batch_id % compact_every:
            append(changes, version_dir)
        else:
            history = read_table(spark, location, changes.schema).unionByName(changes)
            publish_version(greatest_per_group(history, key, [_BATCH_ID]))

    return upsert_batch


def read_upserted(spark: SparkSession, location: str, key: Sequence[str]) -> DataFrame:
    """Return the latest row per ``key`` from a table written by :func:`batch_upserter`."""
    return greatest_per_group(read_table(spark, location), key, [_BATCH_ID]).drop(
        _BATCH_ID
    )
