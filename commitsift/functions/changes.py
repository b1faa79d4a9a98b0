"""Diff statistics and file types of a commit, derived from its nested ``files`` column.

The expressions reference individual fields such as ``files.path``, so Parquet scans can prune the
other nested fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrays_zip,
    coalesce,
    col,
    lit,
    regexp_extract,
    substring_index,
    zip_with,
)

from commitsift.functions.logic import any_of


def total(counts: Column | str) -> Column:
    """Sum an array of line counts, treating nulls (binary files) as zero."""
    zero = lit(0).cast("bigint")
    return aggregate(counts, zero, lambda acc, count: acc + coalesce(count, zero))


def additions() -> Column:
    """Count lines added across all files; null if the diff was unreadable."""
    return total("files.additions")


def deletions() -> Column:
    """Count lines deleted across all files; null if the diff was unreadable."""
    return total("files.deletions")


def lines_changed() -> Column:
    """Return the sum of added and deleted lines."""
    return additions() + deletions()


def files_changed() -> Column:
    """Count the file entries. A rename counts as one entry."""
    return array_size("files.path").cast("bigint")


def lines_changed_per_file() -> Column:
    """Return a ``struct<path, lines>`` per file, where ``lines`` is additions plus deletions."""
    lines = zip_with(
        "files.additions",
        "files.deletions",
        lambda added, deleted: coalesce(added, lit(0)) + coalesce(deleted, lit(0)),
    )
    return arrays_zip(col("files.path").alias("path"), lines.alias("lines"))


def has_suffix(path: Column, suffixes: Sequence[str]) -> Column:
    """Check whether a path ends with any of the suffixes (case-sensitive)."""
    return any_of([path.endswith(file_suffix) for file_suffix in suffixes])


def file_name(path: Column | str) -> Column:
    """Return the part of a path after its last slash."""
    return substring_index(path, "/", -1)


def suffix(path: Column | str) -> Column:
    """Return the file extension including its dot, or an empty string if there is none."""
    return regexp_extract(path, r"\.[^./]*+\z", 0)
