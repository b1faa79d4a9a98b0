import shutil
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from commitsift import schemas, storage
from commitsift.frames import create_literal_df
from commitsift.session import alongside
from commitsift.sinks.csv import publish_csv
from commitsift.sinks.tables import (
    append_new,
    batch_upserter,
    publish_table,
    read_table,
    read_upserted,
    upsert,
)
from commitsift.sinks.versions import current_version, new_version
from commitsift.sources.csv_files import read_csv_files
from commitsift.sources.tables import Tables
from tests.support import (
    make_arrow_table,
    collect_sorted_column,
    read_csv_records,
    repo,
    table,
)


def pairs(spark, *rows):
    return create_literal_df(spark, rows, "key bigint, value string")


def test_failed_write_preserves_current_version(spark, tmp_path):
    location = str(tmp_path)
    publish_table(spark.range(3), location)
    failing_df = spark.range(100).filter(
        assert_true(col("id") < 99, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        publish_table(failing_df, location)
    assert collect_sorted_column(read_table(spark, location), "id") == [0, 1, 2]


def test_version_is_committed_only_on_context_exit(spark, tmp_path):
    with new_version(spark, str(tmp_path)) as version_dir:
        spark.range(1).write.parquet(version_dir)
        assert current_version(spark, str(tmp_path)) is None
    assert current_version(spark, str(tmp_path)) == version_dir


def test_publish_can_overwrite_its_source_table(spark, tmp_path):
    stored_df = publish_table(spark.range(3), str(tmp_path))
    publish_table(stored_df.filter("id > 0"), str(tmp_path))
    assert collect_sorted_column(read_table(spark, str(tmp_path)), "id") == [1, 2]


def test_tables_reads_latest_version_after_overwrite(spark, tmp_path):
    location = tmp_path / "repos.parquet"
    pq.write_table(make_arrow_table([repo(1)], schemas.REPOS), location)
    publish_table(table(spark, "repos", [repo(2)]), str(location))
    assert collect_sorted_column(Tables(spark, str(tmp_path))["repos"], "repo_id") == [
        2
    ]
    pq.write_table(make_arrow_table([repo(3)], schemas.REPOS), location)
    assert collect_sorted_column(Tables(spark, str(tmp_path))["repos"], "repo_id") == [
        3
    ]


def test_side_output_error_fails_job(spark, tmp_path):
    failing_df = spark.range(1).filter(
        assert_true(col("id") < 0, "side output").isNull()
    )
    with pytest.raises(Exception, match="side output"):
        with alongside(spark, publish_table, failing_df, str(tmp_path / "side")):
            publish_table(spark.range(1), str(tmp_path / "main"))


def test_directory_scan_skips_replaced_and_staged_outputs(spark, tmp_path):
    root = tmp_path / "C++ lists"
    for value in ("old", "new"):
        publish_csv(pairs(spark, (1, value)), str(root / "output"), {"value": "Value"})
    staging_dir = root / ".output.staged-20240101T000000-00000000"
    staging_dir.mkdir()
    (staging_dir / "part.csv").write_text("half written")
    (root / "plain.csv").write_text("plain")
    assert collect_sorted_column(read_csv_files(spark, str(root)), "content") == [
        "Value\nnew\n",
        "plain",
    ]


def test_append_inserts_only_new_keys_per_partition(spark, tmp_path):
    location = str(tmp_path / "table")
    append_new(pairs(spark, (1, "a"), (2, "b")), location, ["key"], ["value"])
    stored_df = append_new(
        pairs(spark, (1, "a"), (2, "a")), location, ["key"], ["value"]
    )
    assert sorted(stored_df.collect()) == [(1, "a"), (2, "a"), (2, "b")]


def test_temporary_files_from_killed_append_are_not_published(spark, tmp_path):
    df = pairs(spark, (1, "a"))
    df.write.parquet(str(tmp_path / "task"))
    committed_task_dir = (
        tmp_path / "table" / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    )
    shutil.copytree(tmp_path / "task", committed_task_dir)
    assert append_new(df, str(tmp_path / "table"), ["key"]).collect() == [(1, "a")]


def test_upsert_replaces_by_key_and_preserves_unmatched_rows(spark, tmp_path):
    upsert(pairs(spark, (1, "a"), (2, "b")), str(tmp_path), ["key"])
    stored_df = upsert(pairs(spark, (2, None), (3, "c")), str(tmp_path), ["key"])
    assert dict(stored_df.collect()) == {1: "a", 2: None, 3: "c"}


def test_batch_upsert_keeps_latest_rows_after_replay_and_compaction(spark, tmp_path):
    batches = [[(1, "a"), (2, "b")], [(2, "c")], [(1, "d"), (3, "e")], [(3, None)]]
    expected = {}
    upsert_batch = batch_upserter(str(tmp_path), ["key"], compact_every=2)
    for batch_id, changes in enumerate(batches):
        for _ in range(2):
            upsert_batch(pairs(spark, *changes), batch_id)
        expected.update(changes)
        assert sorted(read_upserted(spark, str(tmp_path), ["key"]).collect()) == [
            *expected.items()
        ]
    assert len(list(tmp_path.iterdir())) == 2


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in storage.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "table")


def test_failed_csv_write_leaves_only_previous_output(spark, tmp_path):
    location = str(tmp_path / "output")
    publish_csv(spark.range(1), location, {"id": "Id"})
    failing_df = spark.range(100).filter(
        assert_true(col("id") < 99, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        publish_csv(failing_df.coalesce(1), location, {"id": "Id"})
    assert read_csv_records(tmp_path) == [["0"]]


def test_publish_csv_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(ValueError, match="also holds notes.txt"):
        publish_csv(spark.range(1), str(tmp_path), {"id": "Id"})


def test_materialize_with_cleanup_deletes_intermediate_files_and_keeps_result(spark):
    temp_files = []

    def build():
        intermediate_df = storage.materialize(spark.range(3))
        temp_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    assert collect_sorted_column(
        storage.materialize_with_cleanup(spark, build), "id"
    ) == [1, 2]
    assert temp_files and not any(storage.exists(spark, file) for file in temp_files)


def test_shared_path_rejects_inaccessible_directory(tmp_path):
    with pytest.raises(OSError, match="shares with the application"):
        storage.shared_path(str(tmp_path / "made on another machine"))
