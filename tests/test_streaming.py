"""Test that streaming matches batch output regardless of input order, batching, replays or restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from commitsift.plans.statements import build_statement
from commitsift.schemas import MATCHES
from commitsift.sinks.tables import batch_upserter, read_table, read_upserted
from commitsift.sources.tables import SCHEMAS, Tables, read_parquet_stream
from commitsift.streaming import commits, deliveries, sinks
from commitsift.streaming.sinks import await_all
from tests.support import assert_same_rows, commit, run_sql, table


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")


@pytest.fixture
def restarts(spark, data_dir, tmp_path):
    """Write a shuffled table in batches of overlapping files, yielding a new stream per batch."""

    def generate_streams(table_name):
        arrow_table = pq.read_table(data_dir / f"{table_name}.parquet")
        num_rows = arrow_table.num_rows
        shuffled = arrow_table.take(random.Random(8).sample(range(num_rows), num_rows))
        input_dir = tmp_path / "arriving"
        input_dir.mkdir()
        for batch_ranges in ([(0, 4), (3, 6)], [(1, 10)]):
            for start, end in batch_ranges:
                chunk = shuffled[num_rows * start // 10 : num_rows * end // 10]
                pq.write_table(chunk, input_dir / f"{start}.parquet")
            yield read_parquet_stream(
                spark, str(input_dir), SCHEMAS[table_name], files_per_batch=1
            )

    return generate_streams


def test_daily_totals(spark, data_dir, restarts, output):
    patterns = Tables(spark, str(data_dir)).patterns()
    for stream in restarts("commits"):
        commits.start_daily_totals(stream, patterns, output).awaitTermination()
    expected = run_sql(data_dir, build_statement("stream_daily_match_totals"))
    assert_same_rows(read_upserted(spark, output, commits.DAILY_TOTALS_KEY), expected)


def test_counts_recover_from_crash_before_checkpoint(
    spark, data_dir, restarts, output, monkeypatch
):
    def upsert_then_fail(*args):
        batch_upserter(output, commits.COMMIT_COUNTS_KEY)(*args)
        raise OSError("lost before the batch was checkpointed")

    for stream in restarts("commits"):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(sinks, "batch_upserter", lambda *_: upsert_then_fail)
            commits.start_commit_counts(stream, output).awaitTermination()
        commits.start_commit_counts(stream, output).awaitTermination()
    expected = run_sql(data_dir, build_statement("stream_commit_counts"))
    assert_same_rows(read_upserted(spark, output, commits.COMMIT_COUNTS_KEY), expected)


def test_most_duplicates_are_dropped_before_shuffle(spark, tmp_path, output):
    input_dir = str(tmp_path / "arriving")
    table(spark, "commits", [commit(1)] * 5_000 + [commit(2)]).write.parquet(input_dir)
    query = commits.start_commit_counts(
        read_parquet_stream(spark, input_dir, SCHEMAS["commits"]), output
    )
    query.awaitTermination()
    (dedupe_op,) = (
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    )
    assert dedupe_op.numRowsTotal == 2
    assert dedupe_op.customMetrics["numDroppedDuplicateRows"] < 100


def test_state_partitions_use_default_parallelism_without_changing_session_conf(
    spark, data_dir, output
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    query = commits.start_commit_counts(
        Tables(session, str(data_dir)).stream("commits"), output
    )
    query.awaitTermination()
    partition_counts = {
        op.numShufflePartitions for op in query.lastProgress.stateOperators
    }
    assert partition_counts == {spark.sparkContext.defaultParallelism}
    assert session.conf.get("spark.sql.shuffle.partitions") == "200"


def test_repo_updates(spark, data_dir, restarts, output, quarantine):
    for stream in restarts("search_pages"):
        await_all(deliveries.start_repo_updates(stream, output, quarantine))
    expected = run_sql(data_dir, build_statement("stream_repo_updates"))
    assert_same_rows(
        read_upserted(spark, output, deliveries.REPO_UPDATES_KEY), expected
    )
    invalid_pages_sql = f"SELECT page_id, error_kind FROM ({build_statement('scan_search_pages')}) WHERE item_no = 0"
    quarantine_df = (
        read_table(spark, quarantine).select("page_id", "error_kind").distinct()
    )
    assert_same_rows(quarantine_df, run_sql(data_dir, invalid_pages_sql))


def test_continuous_consolidation(spark, data_dir, restarts, output, quarantine):
    for stream in restarts("result_files"):
        await_all(deliveries.start_consolidating(stream, output, quarantine))
    expected = run_sql(data_dir, build_statement("consolidate_results"))
    assert_same_rows(read_table(spark, output, MATCHES), expected)
    invalid_records_sql = f"SELECT file_id, record_no FROM ({build_statement('scan_result_files')}) WHERE layout = 'bad'"
    quarantine_df = (
        read_table(spark, quarantine).select("file_id", "record_no").distinct()
    )
    assert_same_rows(quarantine_df, run_sql(data_dir, invalid_records_sql))
