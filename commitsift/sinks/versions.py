"""Overwrite a table atomically by publishing a new version.

A versioned location contains directories named ``version-NNNNNN-xxxxxxxx``. A version is published
once its marker file exists, and readers use the latest published version. As a result, a failed job
leaves the old output intact, a job can read the output it is overwriting, and nothing relies on
renames, which object stores lack. Superseded versions are retained until their owner expires them.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from commitsift import storage

_VERSION_NAME_REGEX = r"version-\d{6}-[0-9a-f]{8}"
_PUBLISHED_MARKER = "_PUBLISHED"


def _list_versions(spark: SparkSession, location: str) -> tuple[str, list[str]]:
    """Return the version root directory for ``location`` and its version names, oldest first."""
    root = (
        f"{location}.versions"
        if storage.is_file(spark, location)
        else location.rstrip("/")
    )
    names = storage.list_names(spark, root, "version-*")
    return root, [name for name in names if re.fullmatch(_VERSION_NAME_REGEX, name)]


@contextmanager
def new_version(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield the directory path for a new version and publish it on success."""
    root, names = _list_versions(spark, location)
    next_version = int(names[-1].split("-")[1]) + 1 if names else 1
    version_dir = f"{root}/version-{next_version:06d}-{uuid.uuid4().hex[:8]}"
    yield version_dir
    storage.touch(spark, f"{version_dir}/{_PUBLISHED_MARKER}")


def current_version(spark: SparkSession, location: str) -> str | None:
    """Return the directory of the latest published version, or None if there is none.

    A file at ``location`` modified after that version was published takes precedence, in which
    case the result is also None.
    """
    root, names = _list_versions(spark, location)
    for version_dir in (f"{root}/{name}" for name in reversed(names)):
        if storage.exists(spark, marker := f"{version_dir}/{_PUBLISHED_MARKER}"):
            is_outdated = storage.is_file(spark, location) and (
                storage.get_modification_time(spark, location)
                > storage.get_modification_time(spark, marker)
            )
            return None if is_outdated else version_dir
    return None


def resolve_location(spark: SparkSession, location: str) -> str:
    """Return the path of the current version, falling back to ``location`` itself."""
    return current_version(spark, location) or location
