"""Trace the lines removed by a commit back to the commits that introduced them.

Each changed file is traced independently, so a very large history is distributed across tasks. The
traversal jumps to the previous commit that changed the file and looks the file up in that commit's
parents. A commit is diffed only against a parent that lacks the path, to detect renames.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, inline

from commitsift.frames import map_partition_rows
from commitsift.functions.dates import seconds_between
from commitsift.schemas import FILE_KEY
from commitsift.sources.git import commands
from commitsift.sources.git.batches import read_in_batches
from commitsift.sources.git.faults import FaultLog

_FILES_PER_BATCH = 1_000

_ORIGINS_SCHEMA = """
    repo_url string, commit_hash string, path string, pattern_sets string, commit_date timestamp,
    origin_hash string, origin_path string, origin_date timestamp, origin_author string,
    removed_lines bigint
"""


def _lines(read: Callable[[str], bytes], blob: str | None) -> set[str]:
    source = commands.decode(read(blob)) if blob else ""
    return {line for line in source.split("\n") if line.strip(" \t\r")}


def _blame_lines(
    location: str,
    read: Callable[[str], bytes],
    find_hash: commands.HashFinder,
    start_commit: str,
    path: str,
    lines: set[str],
) -> Iterator[tuple]:
    """Yield (hash, path, date, author, line count) for each commit that introduced ``lines``."""
    pending = [(start_commit, path, lines)]
    while pending:
        commit, path, lines = pending.pop()
        if not lines:
            continue
        commit = commands.last_change(location, commit, path, find_hash)
        parents, _, date, author = commands.parse_commit(read(commit))
        for parent in parents:
            if not lines:
                break
            if blob := find_hash("blob", f"{parent}:{path}"):
                old_path = path
                inherited = lines & _lines(read, blob)
            else:
                (files,) = commands.diff_commits(location, [f"{commit} {parent}"])
                change = next((file for file in files if file.path == path), None)
                old_path = change and change.old_path or path
                inherited = (
                    lines & _lines(read, change.blob_before) if change else lines
                )
            pending.append((parent, old_path, inherited))
            lines = lines - inherited
        if lines:
            yield commit, path, date, author, len(lines)


def find_line_origins(commits: DataFrame, faults: FaultLog) -> DataFrame:
    """Return one row per entry in the commits' ``files`` and origin commit of its removed lines.

    Removed lines are the distinct non-blank lines present before the commit but not after. To find
    a line's origin, start at the commit's parent and repeatedly move to the first parent whose
    version of the file has the line, following renames. ``age_seconds`` is its age at removal.
    """

    def blame_batch(
        locations: Sequence[str], batch: Sequence[tuple]
    ) -> Iterator[tuple]:
        with commands.object_reader(*locations) as read, commands.hash_finder(
            *locations
        ) as find_hash:
            for location, *metadata, parent, old_path, blob_before, blob_after in batch:
                removed = _lines(read, blob_before) - _lines(read, blob_after)
                origins = list(
                    _blame_lines(location, read, find_hash, parent, old_path, removed)
                )
                yield from ((*metadata, *origin) for origin in origins)

    blame_partition = partial(
        read_in_batches, read=blame_batch, faults=faults, row_limit=_FILES_PER_BATCH
    )
    metadata_cols = [*FILE_KEY, "pattern_sets", "commit_date"]
    files = (
        commits.select("*", inline("files"))
        .filter(col("deletions") > 0)
        .select(
            "location",
            *metadata_cols,
            get("parents", 0),
            coalesce("old_path", "path"),
            "blob_before",
            "blob_after",
        )
    )
    return (
        map_partition_rows(files, blame_partition, _ORIGINS_SCHEMA)
        .groupBy(*FILE_KEY, "origin_hash", "pattern_sets")
        .agg(
            F.min("origin_path").alias("origin_path"),
            F.min("origin_author").alias("origin_author"),
            F.sum("removed_lines").alias("removed_lines"),
            F.min(seconds_between("origin_date", "commit_date")).alias("age_seconds"),
        )
    )
