"""Restartable streaming sinks."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from commitsift.session import get_parallelism
from commitsift.sinks.tables import batch_upserter

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_query_start_lock = Lock()


@contextmanager
def _configure_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Match the state partition count to session parallelism for queries started in the block.

    A query copies the session config on its first start, which permanently fixes its number of
    state stores. Each store writes files in every micro-batch, while too few leave cores idle.
    """
    with _query_start_lock:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
        spark.conf.set(_SHUFFLE_PARTITIONS_CONF, get_parallelism(spark))
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_CONF, original_partitions)


def get_checkpoint_location(location: str) -> str:
    """Return the checkpoint location of the stream that writes to ``location``."""
    return f"{location.rstrip('/')}.checkpoint"


def _create_stream_writer(
    df: DataFrame, location: str, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return df.writeStream.option(
        "checkpointLocation", get_checkpoint_location(location)
    ).trigger(**trigger)


def start_append_stream(
    df: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics.

    The query triggers every ``interval``, such as ``"1 minute"``. Without an interval, it processes
    all available input and then stops.
    """
    with _configure_state_partitions(df.sparkSession):
        return (
            _create_stream_writer(df, location, interval)
            .format("parquet")
            .start(location)
        )


def start_upsert_stream(
    aggregates: DataFrame,
    location: str,
    key: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch's updated groups. See :func:`start_append_stream` for triggers."""
    upsert_batch = batch_upserter(location, key)
    writer = (
        _create_stream_writer(aggregates, location, interval)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )
    with _configure_state_partitions(aggregates.sparkSession):
        return writer.start()


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()
