"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets form an equivalence *class*, represented in later steps
   by its smallest id.
2. PartEnum signatures are counted across all classes. Prefix filtering keeps only as many of a
   class's rarest shared signatures as are needed to find every match, so common passages produce
   few candidates.
3. Classes that share a retained signature are grouped into tiles of bounded size, and one task
   computes a tile's exact set intersections. This spreads large near-duplicate groups over many
   tasks, verifies each pair once, and avoids emitting a row per pair unless pairs are requested.

``documents`` has ``doc_id`` and ``text``; other columns are ignored. Null or blank text has an
empty shingle set and matches nothing. Rows with a null id are dropped, and duplicate ids keep
their greatest text. Texts are never truncated. Empty input produces empty output.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    posexplode,
    row_number,
)

from commitsift.frames import map_partition_rows
from commitsift.llm.arrays import (
    to_binary_array,
    to_list_array,
    parent_indices,
    run_start_mask,
)
from commitsift.llm.counting import count_keys, estimate_shard_count
from commitsift.llm.part_enum import SIGNATURES_PER_PART, ShingleSets, Similarity
from commitsift.llm.texts import (
    prepare_texts,
    deduplicate_by_doc_id,
    rebatch_by_text_size,
)
from commitsift.llm.tiling import build_tile_layout
from commitsift.operators.components import connected_components
from commitsift.operators.prefilter import bloom_anti_join, bloom_filter
from commitsift.storage import materialize, materialize_with_cleanup

SHINGLES_PER_CELL = 1 << 19

_COLUMNS_PER_PRODUCT = 2048


class SimilarPairs(NamedTuple):
    """The full join result, with pairs inside an equivalence class left implicit.

    ``members`` has each ``doc_id``, its ``n_shingles``, the ``class_id`` shared by documents with
    the same shingle set, and the class size, ``copies``. ``pairs`` has one row per pair of similar
    classes, with ``class_id < other_class_id`` and their ``jaccard`` similarity.
    """

    members: DataFrame
    pairs: DataFrame


class _TileLinks(NamedTuple):
    """A tile's classes and the matrices comparing its ``left`` and ``right`` slices."""

    class_ids: np.ndarray
    copies: np.ndarray
    left: slice
    right: slice
    is_link: np.ndarray
    jaccard: np.ndarray


def _group_identical_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            sets = similarity.shingle_sets(batch["text"])
            fingerprints = to_binary_array(
                sets.fingerprints().ravel(), 2 * np.arange(len(batch) + 1)
            )
            yield pa.record_batch([batch["doc_id"], sets.sizes, fingerprints], names)

    names = ["doc_id", "n_shingles", "fingerprint"]
    doc_fingerprints = materialize(
        texts.mapInArrow(
            compute_fingerprints, "doc_id bigint, n_shingles bigint, fingerprint binary"
        )
    )
    # Materialize aggregates before joining so that adaptive execution can split skewed keys.
    duplicate_classes = materialize(
        doc_fingerprints.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("class_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return doc_fingerprints.join(duplicate_classes, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("copies", lit(1)).alias("copies"),
    )


def _shared_signatures(
    texts: DataFrame, n_shingles: int, similarity: Similarity
) -> DataFrame:
    """Return each text's signatures that also occur in another text, with document frequencies."""

    def extract_signatures(text_array: pa.Array) -> np.ndarray:
        return similarity.signatures(similarity.shingle_sets(text_array)).values

    def select_repeated(_: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        columns = [keys[counts > 1].view(np.int64), counts[counts > 1]]
        return pa.record_batch(columns, ["signature", "holders"])

    def build_signature_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            signatures = similarity.signatures(similarity.shingle_sets(batch["text"]))
            signature_lists = to_list_array(
                signatures.values.view(np.int64), signatures.offsets
            )
            columns = [
                batch["doc_id"].take(signatures.owner),
                signatures.band,
                signatures.spare,
                signature_lists,
            ]
            yield pa.record_batch(columns, ["doc_id", "band", "spare", "signatures"])

    ddl = "signature bigint, holders bigint"
    shared_counts = materialize(
        count_keys(
            texts,
            extract_signatures,
            estimate_shard_count(n_shingles),
            select_repeated,
            ddl,
        )
    )
    doc_signatures = texts.mapInArrow(
        build_signature_batches,
        "doc_id bigint, band bigint, spare bigint, signatures array<bigint>",
    ).select(
        "doc_id", "band", "spare", posexplode("signatures").alias("place", "signature")
    )
    return bloom_filter(doc_signatures, shared_counts, ["signature"]).join(
        shared_counts, "signature"
    )


def _filter_prefix_signatures(shared_signatures: DataFrame) -> DataFrame:
    """Keep the signatures that could be the rarest one a set shares with a similar set.

    For that to hold, differences between the sets must invalidate every rarer signature, and the
    number of differences is bounded. Accumulated from the most frequent signature down, ``saved``
    counts the differences not needed because those signatures are allowed to match.
    """
    most_frequent_first = [desc("holders"), "signature"]
    band_window = Window.partitionBy("doc_id", "band").orderBy(*most_frequent_first)
    part_window = Window.partitionBy("doc_id", "band", "part").orderBy(
        *most_frequent_first
    )
    saves_difference = row_number().over(part_window).isin(1, SIGNATURES_PER_PART)
    return (
        shared_signatures.withColumn("part", floor(col("place") / SIGNATURES_PER_PART))
        .repartition("doc_id")
        .withColumn("saves", saves_difference.cast("int"))
        .withColumn("saved", F.sum("saves").over(band_window))
        .filter("saved >= spare")
        .select("doc_id", "signature")
    )


def _build_candidate_buckets(
    texts: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Bucket classes by shared prefix signature, with the smallest class id as ``leader``."""
    duplicates = members.filter("doc_id != class_id")
    (n_shingles,) = members.filter("doc_id = class_id").agg(F.sum("n_shingles")).first()
    shared_signatures = _shared_signatures(
        bloom_anti_join(texts, duplicates, ["doc_id"]), n_shingles or 0, similarity
    )
    prefix_signatures = materialize(_filter_prefix_signatures(shared_signatures))
    leaders = prefix_signatures.groupBy("signature").agg(
        F.min("doc_id").alias("leader"), count("*").alias("keepers")
    )
    return prefix_signatures.join(
        materialize(leaders.filter("keepers > 1").drop("keepers")), "signature"
    )


def _intersection_sizes(sets: ShingleSets, rows: slice, columns: slice) -> np.ndarray:
    """Compute intersection sizes between two slices of ``sets`` as an incidence matrix product."""
    order = np.argsort(sets.shingles)
    set_idx = parent_indices(sets.sizes)[order]
    is_run_start = run_start_mask(sets.shingles[order])
    run_starts = np.flatnonzero(is_run_start)
    shingle_idx = np.cumsum(is_run_start) - 1
    min_set_idx = np.minimum.reduceat(set_idx, run_starts)
    max_set_idx = np.maximum.reduceat(set_idx, run_starts)
    is_shared = (
        (min_set_idx < max_set_idx)
        & (min_set_idx < rows.stop)
        & (max_set_idx >= columns.start)
    )
    set_idx = set_idx[is_shared[shingle_idx]]
    shingle_idx = (np.cumsum(is_shared) - 1)[shingle_idx[is_shared[shingle_idx]]]

    intersection = np.zeros(
        (rows.stop - rows.start, columns.stop - columns.start), np.int64
    )
    for start in range(0, n_shared := int(is_shared.sum()), _COLUMNS_PER_PRODUCT):
        width = min(_COLUMNS_PER_PRODUCT, n_shared - start)
        chunk = slice(*np.searchsorted(shingle_idx, [start, start + width]))
        incidence = np.zeros((len(sets.sizes), width), np.float32)
        incidence[set_idx[chunk], shingle_idx[chunk] - start] = 1
        intersection += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return intersection


def _compute_tile_links(
    similarity: Similarity, low_cell: int, high_cell: int, tile: list[tuple]
) -> _TileLinks:
    _, _, cells, class_ids, copies, texts = zip(*tile)
    sets = similarity.shingle_sets(pa.array(texts, pa.binary()))
    left = slice(0, cells.count(low_cell))
    right = slice(len(tile) - cells.count(high_cell), len(tile))
    intersection = _intersection_sizes(sets, left, right)
    union = sets.sizes[left, None] + sets.sizes[right] - intersection
    is_link = similarity.is_reached(intersection, union)
    is_link = np.triu(is_link, 1) if low_cell == high_cell else is_link
    return _TileLinks(
        np.array(class_ids),
        np.array(copies),
        left,
        right,
        is_link,
        intersection / union,
    )


def _verify(
    tiles: DataFrame,
    similarity: Similarity,
    report: Callable[[_TileLinks], Iterable],
    ddl: str,
) -> DataFrame:
    """Verify each tile's candidate pairs and convert the links to columns with ``report``."""

    def verify_tiles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for cells, tile in groupby(rows, itemgetter(0, 1)):
            columns = report(_compute_tile_links(similarity, *cells, list(tile)))
            yield from zip(*(column.tolist() for column in columns))

    binary_tiles = tiles.withColumn("text", col("text").cast("binary"))
    return map_partition_rows(binary_tiles, verify_tiles, ddl)


def _links_to_pairs(links: _TileLinks) -> tuple[np.ndarray, ...]:
    rows, columns = np.nonzero(links.is_link)
    left_ids = links.class_ids[links.left][rows]
    right_ids = links.class_ids[links.right][columns]
    return (
        np.minimum(left_ids, right_ids),
        np.maximum(left_ids, right_ids),
        links.jaccard[rows, columns],
    )


def _links_to_star_edges(links: _TileLinks) -> tuple[np.ndarray, ...]:
    """Return each linked class, its component root in the tile, and its linked document count."""
    class_ids, copies, left, right, is_link, _ = links
    directions = [(left, right, is_link), (right, left, is_link.T)]
    link_counts = np.zeros(len(class_ids), np.int64)
    for src, dst, adjacency in directions:
        link_counts[src] += adjacency @ copies[dst]

    roots = np.arange(len(class_ids))
    prev_roots = None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots.copy()
        for src, dst, adjacency in directions:
            min_neighbor_root = np.where(adjacency, roots[dst], len(class_ids)).min(
                axis=1, initial=len(class_ids)
            )
            np.minimum.at(roots, roots[src].copy(), min_neighbor_root)
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return (
        class_ids[link_counts > 0],
        class_ids[roots[link_counts > 0]],
        link_counts[link_counts > 0],
    )


def similar_pairs(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    shingles_per_cell: int = SHINGLES_PER_CELL,
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets and the documents that have each set."""
    spark = documents.sparkSession
    texts = prepare_texts(documents)
    members = materialize_with_cleanup(
        spark, lambda: _group_identical_sets(texts, similarity)
    )
    buckets = materialize_with_cleanup(
        spark, lambda: _build_candidate_buckets(texts, members, similarity)
    )
    tiles, _ = build_tile_layout(
        texts, buckets, members, similarity, shingles_per_cell, tile_cliques=True
    )
    ddl = "class_id bigint, other_class_id bigint, jaccard double"
    return SimilarPairs(members, _verify(tiles, similarity, _links_to_pairs, ddl))


def near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    shingles_per_cell: int = SHINGLES_PER_CELL,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest id in the document's connected component, including its own,
    and ``n_links`` is the number of other documents similar to it.
    """
    spark = documents.sparkSession

    def build_groups() -> DataFrame:
        texts = prepare_texts(documents)
        members = materialize_with_cleanup(
            spark, lambda: _group_identical_sets(texts, similarity)
        )
        buckets = materialize_with_cleanup(
            spark, lambda: _build_candidate_buckets(texts, members, similarity)
        )
        tiles, cliques = build_tile_layout(
            texts, buckets, members, similarity, shingles_per_cell
        )
        ddl = "one bigint, other bigint, linked bigint"
        star_edges = materialize(
            _verify(tiles, similarity, _links_to_star_edges, ddl).union(cliques)
        )
        components = connected_components(star_edges.withColumn("scope", lit("")))
        link_counts = star_edges.groupBy(col("one").alias("node")).agg(
            F.sum("linked").alias("linked")
        )
        classes = materialize(
            components.join(link_counts, "node").withColumnRenamed("node", "class_id")
        )
        return members.join(classes, "class_id", "left").select(
            "doc_id",
            "n_shingles",
            coalesce("component", "class_id").alias("component_id"),
            (col("copies") - 1 + coalesce("linked", lit(0))).alias("n_links"),
        )

    return materialize_with_cleanup(spark, build_groups)


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    duplicates = near_duplicate_groups(documents, similarity).filter(
        "doc_id != component_id"
    )
    return bloom_anti_join(deduplicate_by_doc_id(documents), duplicates, ["doc_id"])
