"""Compute connected components by recursive graph contraction.

Edges are sorted to co-locate neighbours and split into blocks of bounded size. Each block is
contracted to its local components. A node that appears in several blocks links their components,
and these links form a smaller graph that is solved recursively. No task holds more than one block
in memory, regardless of component size, and the recursion depth is logarithmic.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, xxhash64

from commitsift.frames import map_partition_rows
from commitsift.operators.skew import skew_join
from commitsift.session import get_parallelism
from commitsift.storage import checkpoint, materialize

EDGES_PER_BLOCK = 100_000

# The first level does most of the work, so parallelize it even if it would fit in fewer blocks.
_MIN_EDGES_PER_TASK = 10_000


def _union_find(edges: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Pair each node with the smallest node in its component using union-find."""
    parents = {}

    def find(node: str) -> str:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parents[high] = low
    return ((node, find(node)) for node in parents)


def _compute_components(edges: DataFrame, block_size: int, level: int) -> DataFrame:
    def label_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block in batched(rows, block_size):
            for scope, scope_edges in groupby(block, itemgetter(0)):
                labels = _union_find(edge[1:] for edge in scope_edges)
                yield from ((scope, *label) for label in labels)

    edges = checkpoint(edges.filter(col("one") != col("other")).distinct())
    n_edges = edges.count()
    n_blocks = max(1, math.ceil(n_edges / block_size))
    if level == 0:
        n_blocks = max(
            n_blocks,
            min(get_parallelism(edges.sparkSession), n_edges // _MIN_EDGES_PER_TASK),
        )
    # Sorting by the smaller endpoint hash co-locates edges that share that endpoint.
    min_endpoint_hash = least(
        xxhash64(lit(level), "one"), xxhash64(lit(level), "other")
    )
    order = ["scope", min_endpoint_hash, "one", "other"]
    sorted_edges = edges.repartitionByRange(n_blocks, *order).sortWithinPartitions(
        *order
    )
    node_type = dict(edges.dtypes)["one"]
    labels = materialize(
        map_partition_rows(
            sorted_edges,
            label_blocks,
            f"scope string, node {node_type}, component {node_type}",
        )
    )
    if n_blocks == 1:
        return labels

    min_labels = materialize(
        labels.groupBy("scope", "node").agg(F.min("component").alias("lowest"))
    )
    links = skew_join(labels, min_labels, ["scope", "node"]).select(
        "scope", col("component").alias("one"), col("lowest").alias("other")
    )
    merged = _compute_components(links, block_size, level + 1).withColumnRenamed(
        "node", "lowest"
    )
    return materialize(
        skew_join(min_labels, merged, ["scope", "lowest"], "left").select(
            "scope", "node", coalesce("component", "lowest").alias("component")
        )
    )


def connected_components(
    edges: DataFrame, block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label every connected node with the smallest node in its component.

    ``edges`` has a string ``scope`` and endpoints ``one`` and ``other``, both strings or both
    numeric. The same id in different scopes denotes different nodes. The result has ``scope``,
    ``node`` and ``component``; nodes with only self-loops are excluded.
    """
    if block_size < 2:
        raise ValueError("A block must hold at least two edges")
    return _compute_components(
        edges.select("scope", "one", "other"), block_size, level=0
    )
