"""Overwrite CSV outputs in place, so users and other tools can rely on a stable path.

The new output is staged next to the old one and swapped in with two renames, so a job that fails
mid-write leaves the old output intact. The old output is backed up as ``.NAME.replaced-TIME``.
Spark and most other readers ignore names that start with a dot.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from commitsift import storage

_OUTPUT_ENTRY_REGEX = re.compile(
    r".*\.(csv|crc)|_.*|\w+=.*|\..*\.(replaced|staged)-.*", re.DOTALL
)


def _hidden_sibling_path(spark: SparkSession, location: str, label: str) -> str:
    parent, _, name = storage.qualify_path(spark, location).rpartition("/")
    return f"{parent}/.{name}.{label}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@contextmanager
def staging_for(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a unique staging path next to ``location`` and clean it up on exit."""
    if not storage.is_file(spark, location):
        names = storage.list_names(spark, location, "*")
        if unexpected := [
            name for name in names if not _OUTPUT_ENTRY_REGEX.fullmatch(name)
        ]:
            raise ValueError(
                f"{location} is not a CSV output: it also holds {unexpected[0]}"
            )
    staging_path = _hidden_sibling_path(spark, location, "staged")
    try:
        yield staging_path
    finally:
        storage.remove_owned_folder(spark, staging_path)


def replace_with_backup(spark: SparkSession, staging_path: str, location: str) -> None:
    """Move a staged file or directory to ``location``, backing up any existing output."""
    if not storage.exists(spark, location):
        storage.rename(spark, staging_path, location)
        return
    backup_path = _hidden_sibling_path(spark, location, "replaced")
    storage.rename(spark, location, backup_path)
    try:
        storage.rename(spark, staging_path, location)
    except BaseException:
        storage.rename(spark, backup_path, location)
        raise


@contextmanager
def replacing(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging directory path whose contents replace ``location`` on success."""
    with staging_for(spark, location) as staging_path:
        yield staging_path
        replace_with_backup(spark, staging_path, location)
