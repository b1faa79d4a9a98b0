"""Generation numbers: the length of each commit's longest chain of known ancestors.

Commit graphs are nearly linear, so traversing parents one join at a time would take about as many
iterations as there are commits. Instead each commit stores *terms* ``(anchor, distance)``, and its
generation is the maximum ``generation(anchor) + distance``, where a null or unknown anchor counts
as 0. The initial anchors are the commit's parents.

Commits are split into blocks of bounded size, and each block is contracted by replacing anchors
with their own terms. Only commits still referenced as anchors, typically one per block boundary,
move to the next level; their generations then resolve the remaining commits with one join. Block
assignment affects only performance. Commits are ordered by date for as long as that co-locates
parents and children.
"""

import math
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    inline,
    least,
    lit,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from commitsift.frames import map_partition_rows
from commitsift.operators.mining import distinct_commits
from commitsift.operators.skew import skew_join
from commitsift.schemas import COMMIT_KEY, HASH_FIRST_KEY
from commitsift.session import get_parallelism
from commitsift.storage import checkpoint, materialize

COMMITS_PER_BLOCK = 100_000

# An anchor with more terms than this is deferred to the next level instead of being substituted,
# which keeps rows small for very wide commit graphs.
_MAX_SUBSTITUTION_TERMS = 16
_TERM_SCHEMA = (
    "repo_url string, commit_hash string, clock bigint, anchor string, distance bigint"
)

Terms = dict[str | None, int]


def _topological_sort(terms_by_commit: dict[str, list[tuple]]) -> Iterator[str]:
    """Yield a block's commit hashes so that each follows its anchors within the block."""
    visited = set()
    for start in terms_by_commit:
        stack = [(start, False)]
        while stack:
            commit_hash, anchors_done = stack.pop()
            if anchors_done:
                yield commit_hash
            elif commit_hash in terms_by_commit and commit_hash not in visited:
                visited.add(commit_hash)
                stack.append((commit_hash, True))
                stack.extend(
                    (anchor, False) for *_, anchor, _ in terms_by_commit[commit_hash]
                )


def _contract_block(
    terms_by_commit: dict[str, list[tuple]], is_complete: bool
) -> Iterator[tuple]:
    """Contract one block's term rows. If ``is_complete``, anchors outside the block are unknown."""
    contracted: dict[str, Terms] = {}
    for commit_hash in _topological_sort(terms_by_commit):
        max_distances: Terms = {}
        for *commit_fields, anchor, distance in terms_by_commit[commit_hash]:
            anchor_terms = contracted.get(anchor)
            if anchor_terms is None or len(anchor_terms) > _MAX_SUBSTITUTION_TERMS:
                anchor_terms = {None if is_complete else anchor: 0}
            for ancestor, hops in anchor_terms.items():
                max_distances[ancestor] = max(
                    max_distances.get(ancestor, 0), distance + hops
                )
        contracted[commit_hash] = max_distances
        yield from ((*commit_fields, *term) for term in max_distances.items())


def _contract_blocks(
    graph: DataFrame,
    locality_key: Column,
    num_partitions: int,
    block_size: int,
    is_complete: bool,
) -> DataFrame:
    """Contract the commits' ``terms`` arrays by block and return one row per remaining term."""

    def contract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        commits = (
            (*key, list(terms)) for key, terms in groupby(rows, itemgetter(0, 1))
        )
        for block in batched(commits, block_size):
            for _, history in groupby(block, itemgetter(0)):
                yield from _contract_block(
                    {sha: terms for _, sha, terms in history}, is_complete
                )

    sort_keys = [xxhash64("repo_url"), "repo_url", locality_key, "commit_hash"]
    sorted_df = graph.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    terms = sorted_df.select(*COMMIT_KEY, "clock", inline("terms"))
    return materialize(map_partition_rows(terms, contract_partition, _TERM_SCHEMA))


def _build_anchor_graph(terms: DataFrame) -> DataFrame:
    """Build the graph of commits still referenced as anchors, setting unknown anchors to null."""
    anchors = (
        terms.select("repo_url", col("anchor").alias("commit_hash")).dropna().distinct()
    )
    anchor_terms = materialize(terms.join(anchors, HASH_FIRST_KEY, "left_semi"))
    known_anchors = anchor_terms.select(
        "repo_url",
        col("commit_hash").alias("anchor"),
        col("commit_hash").alias("known"),
    )
    term = struct(col("known").alias("anchor"), "distance")
    return checkpoint(
        skew_join(
            anchor_terms, known_anchors.distinct(), ["anchor", "repo_url"], "left"
        )
        .groupBy(*COMMIT_KEY, "clock")
        .agg(collect_list(term).alias("terms"))
    )


def _parent_locality_key(level: int) -> Column:
    """Return a min-hash sort key that a commit shares with an anchor about a third of the time."""
    hashes = transform(array_compact("terms.anchor"), lambda x: xxhash64(lit(level), x))
    return least(xxhash64(lit(level), "commit_hash"), array_min(hashes))


def _resolve_generations(terms: DataFrame, anchors: DataFrame) -> DataFrame:
    """Compute generations from terms, given the generations of all anchors."""
    lookup_df = anchors.select(
        "repo_url", col("commit_hash").alias("anchor"), "generation"
    )
    return (
        skew_join(terms, lookup_df, ["anchor", "repo_url"], "left")
        .groupBy(*COMMIT_KEY, "clock")
        .agg(
            F.max(coalesce("generation", lit(0)) + col("distance")).alias("generation")
        )
    )


def compute_generations(
    commits: DataFrame, block_size: int = COMMITS_PER_BLOCK
) -> DataFrame:
    """Return each commit's key, ``commit_date`` and ``generation``.

    The generation is 1 for a commit without known parents, otherwise the maximum parent generation
    plus 1. A parent is known if it appears as a commit in the same repository.
    """
    parents = when(array_size("parents") > 0, col("parents")).otherwise(lit([None]))
    terms = transform(parents, lambda parent: struct(parent, lit(1)))
    graph = distinct_commits(
        commits, unix_micros("commit_date").alias("clock"), "parents"
    )
    graph = graph.select(*COMMIT_KEY, "clock", terms.alias("terms"))

    commit_time = col("clock")
    num_nodes = commits.count()
    num_partitions = get_parallelism(commits.sparkSession)
    levels = [
        _contract_blocks(
            graph, commit_time, num_partitions, block_size, is_complete=False
        )
    ]
    sort_by_time, is_complete = True, False
    while not is_complete:
        graph = _build_anchor_graph(levels[-1])
        num_nodes, prev_num_nodes = graph.count(), num_nodes
        if num_nodes > 0.8 * prev_num_nodes:
            sort_by_time = not sort_by_time
        locality_key = (
            commit_time if sort_by_time else _parent_locality_key(len(levels))
        )
        num_partitions = max(1, math.ceil(num_nodes / block_size))
        is_complete = num_partitions == 1
        levels.append(
            _contract_blocks(
                graph, locality_key, num_partitions, block_size, is_complete
            )
        )

    resolved = levels.pop().withColumnRenamed("distance", "generation")
    while levels:
        resolved = _resolve_generations(levels.pop(), resolved)
        if levels:
            resolved = materialize(resolved)
    return resolved.select(
        *COMMIT_KEY, timestamp_micros(commit_time).alias("commit_date"), "generation"
    )
