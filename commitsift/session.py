"""Recommended SparkSession settings and helpers for parallelism and concurrent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

# These only tune speed and resource use. Results are the same in any session and time zone.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Large pattern sets would otherwise generate a method too long for the JIT compiler.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Data may be replayed years later, so streaming state never expires and must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, using ``RECOMMENDED_SETTINGS`` as defaults.

    Values from ``spark-submit`` or ``spark-defaults.conf`` also override those defaults.
    """
    overrides = {**(settings or {}), **({"spark.master": master} if master else {})}
    # Values from spark-submit and spark-defaults.conf are visible only after the JVM starts.
    # Pass the overrides here because JVM options must be set at launch.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(overrides.items())))
    merged_settings = {
        **RECOMMENDED_SETTINGS,
        **dict(SparkConf().getAll()),
        **overrides,
    }
    return (
        SparkSession.builder.config(map=merged_settings)
        .appName("commitsift")
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks for work whose cost Spark cannot infer from its size in bytes.

    A cluster may still be scaling up, so its current core count is only a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def alongside(spark: SparkSession, action: Callable, *arguments) -> Iterator[None]:
    """Run an independent action, such as writing a side output, in a background thread.

    Exiting the ``with`` block waits for the action to finish. An exception in either the block or
    the action is propagated.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action), *arguments)
        yield
        future.result()
