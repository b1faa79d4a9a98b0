"""Shared storage: file system access, scratch directories and reliable lineage truncation.

Intermediate data is stored under ``spark.checkpoint.dir``, which every executor can access, so
executor loss never causes data loss.
"""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from commitsift.session import is_local

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_MOUNTED_FOLDER_SETTING = "spark.commitsift.mountedDir"

_scoped_scratch_locations: ContextVar[list[str]] = ContextVar(
    "scratch locations of the innermost scope"
)


def _hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing file rather than a directory."""
    file_system, path = _hadoop_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isFile()


def get_modification_time(spark: SparkSession, location: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    file_system, path = _hadoop_path(spark, location)
    return file_system.getFileStatus(path).getModificationTime()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with its scheme and without a trailing slash."""
    file_system, path = _hadoop_path(spark, location)
    return file_system.makeQualified(path).toString().rstrip("/")


def is_within(spark: SparkSession, location: str, directory: str) -> bool:
    """Return whether ``location`` is at or under ``directory``, comparing qualified paths."""
    return f"{qualify_path(spark, location)}/".startswith(
        f"{qualify_path(spark, directory)}/"
    )


def list_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted entry names matching a glob, or ``[]`` if ``directory`` does not exist."""
    file_system, path = _hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(path, glob_filter)
    )


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Move a file or directory to an unused location, creating parent directories as needed."""
    file_system, path = _hadoop_path(spark, location)
    _, new_path = _hadoop_path(spark, new_location)
    if not (
        file_system.mkdirs(new_path.getParent()) and file_system.rename(path, new_path)
    ):
        raise OSError(f"Could not move {location} to {new_location}")


def remove_owned_folder(spark: SparkSession, location: str) -> None:
    """Recursively delete a directory, which must be one that this run named and created."""
    file_system, path = _hadoop_path(spark, location)
    file_system.delete(path, True)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file and any missing parent directories."""
    file_system, path = _hadoop_path(spark, location)
    file_system.create(path, False).close()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = _create_session_folder(spark, f"file:{tempfile.gettempdir()}")
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir is None or not is_within(spark, checkpoint_dir, shared_dir):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


@cache
def _create_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a per-session directory under ``parent`` that is deleted when the JVM exits."""
    file_system, path = _hadoop_path(spark, f"{parent}/commitsift-{uuid.uuid4().hex}")
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return file_system.makeQualified(path).toString()


def _unique_location(spark: SparkSession, parent: str, prefix: str) -> str:
    location = (
        f"{_create_session_folder(spark, parent)}/{prefix}-{uuid.uuid4().hex[:12]}"
    )
    _scoped_scratch_locations.get([]).append(location)
    return location


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories and tables that this thread created in the block."""
    scratch_locations = []
    token = _scoped_scratch_locations.set(scratch_locations)
    try:
        yield
    finally:
        _scoped_scratch_locations.reset(token)
        for location in scratch_locations:
            remove_owned_folder(spark, location)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when its scope or session ends."""
    return _unique_location(spark, _shared_folder(spark), prefix)


def mounted_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory and return its OS path, for subprocesses started by tasks.

    If the shared directory is not mounted, ``spark.commitsift.mountedDir`` must name one that is.
    """
    mount_dir = spark.conf.get(_MOUNTED_FOLDER_SETTING, None)
    parent = (
        f"file:{os.path.abspath(mount_dir)}" if mount_dir else _shared_folder(spark)
    )
    scheme, _, path = _unique_location(spark, parent, prefix).partition(":")
    if scheme != "file":
        raise ValueError(
            f"{_SHARED_FOLDER_SETTING} is on {scheme}, which git cannot open; set "
            f"{_MOUNTED_FOLDER_SETTING} to a shared folder that is mounted on every executor"
        )
    os.makedirs(path)
    return path


def shared_path(directory: str) -> Path:
    """Return a driver-created directory's path, verifying from a task that the mount is shared."""
    if not os.path.isdir(directory):
        raise OSError(
            f"{directory} is not on storage that this executor shares with the application"
        )
    return Path(directory)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, preserving partitioning."""
    _shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table supports pruning and gives the planner accurate size statistics.
    """
    location = scratch_folder(rows.sparkSession, "table")
    rows.write.partitionBy(*partition_by).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and delete its intermediate tables."""
    location = scratch_folder(spark, "table")
    with scratch_scope(spark):
        rows = build()
        rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)
