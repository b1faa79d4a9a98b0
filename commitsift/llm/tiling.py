"""Partition the exact comparison of candidate shingle sets into tiles of bounded size.

Sets that share signatures are grouped into *blocks*. Each block is compared with itself, and with
another block using only the sets that share a signature with it. A large side of a block pair is
salted into *cells*, and a *tile* pairs one cell from each side. Every candidate pair therefore
belongs to exactly one tile.

A block's tile count is quadratic in its cell count, so two kinds of set are first split out of an
oversized block. Near-duplicates within half the allowed distance of their common text are all
similar to each other and form a *clique*. Texts that share a template but have more unique content
than that are all dissimilar and are *outliers* (kind ``loners``). Each kind gets its own block,
which skips self-comparison.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from commitsift.llm.arrays import to_list_array, sizes_to_offsets, parent_indices
from commitsift.llm.part_enum import Similarity
from commitsift.operators.prefilter import bloom_filter
from commitsift.session import get_parallelism
from commitsift.storage import materialize

# Minimum weight of a set in its cell, so that the capacity also bounds the number of sets.
_MIN_WEIGHT = 512
_SAMPLES_PER_BLOCK = 24
_CENTRE_METRICS_SCHEMA = (
    "doc_id bigint, centre bigint, is_close boolean, extras array<bigint>"
)


class TileLayout(NamedTuple):
    """The tiles that need exact comparison and the cliques already known to be similar.

    ``tiles`` has one row per set and tile, sorted by tile: the cells ``low`` and ``high``, the
    set's own ``cell``, and its ``doc_id``, ``copies`` and ``text``. ``cliques`` has each member's
    ``doc_id``, the clique's ``smallest`` id, and ``linked``, the document count of its other sets.
    """

    tiles: DataFrame
    cliques: DataFrame


def _assign_salt() -> Column:
    return pmod(xxhash64("doc_id"), "pieces")


def _all_salts(count_col: str = "pieces") -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _pieces(capacity: int) -> Column:
    """Return an aggregate expression for the number of cells a group of sets needs."""
    weight = F.sum(greatest("n_shingles", lit(_MIN_WEIGHT)))
    return least(ceil(weight / capacity), count("*")).alias("pieces")


def _assign_blocks(buckets: DataFrame, members: DataFrame) -> DataFrame:
    """Assign each set to a block by following its minimum-id neighbour for two hops."""
    leaders = materialize(
        buckets.groupBy("doc_id").agg(F.min("leader").alias("leader"))
    )
    assignments = leaders.join(leaders.toDF("leader", "block"), "leader").join(
        members, "doc_id"
    )
    return assignments.select(
        "doc_id", "copies", "n_shingles", "block", lit("mixed").alias("kind")
    )


def _compare_to_centres(
    texts: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each set's ``centre``, ``is_close`` flag and, if not close, its extra shingles.

    A block's centre consists of the shingles found in a majority of a small sample of its sets. An
    approximate centre is sufficient because each set is compared with it exactly.
    """

    def compute_metrics(cell: pa.Table) -> pa.Table:
        docs = cell.filter(pc.invert(cell["is_sample"]))
        samples = similarity.shingle_sets(
            cell["text"].filter(cell["is_sample"]).combine_chunks()
        )
        shingles, doc_freq = np.unique(samples.shingles, return_counts=True)
        centre = shingles[2 * doc_freq > len(samples.sizes)]

        sets = similarity.shingle_sets(docs["text"].combine_chunks())
        doc_index = parent_indices(sets.sizes)
        is_extra = np.isin(sets.shingles, centre, invert=True)
        n_extra = np.bincount(doc_index[is_extra], minlength=docs.num_rows)
        n_missing = len(centre) - (sets.sizes - n_extra)
        is_close = similarity.is_reached(
            len(centre) - 2 * n_missing, len(centre) + 2 * n_extra
        )
        extras = sets.shingles[is_extra & ~is_close[doc_index]].view(np.int64)
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "centre": np.full(docs.num_rows, centre.view(np.int64).sum()),
                "is_close": is_close,
                "extras": to_list_array(extras, sizes_to_offsets(n_extra * ~is_close)),
            }
        )

    is_sample = pmod(xxhash64("block", "doc_id"), "sets") < _SAMPLES_PER_BLOCK
    salts = array_prepend(
        when(is_sample, _all_salts()).otherwise(array()), _assign_salt()
    )
    return (
        bloom_filter(texts, members, ["doc_id"])
        .join(members, "doc_id")
        .select("block", "doc_id", "text", posexplode(salts).alias("visit", "piece"))
        .withColumn("is_sample", col("visit") > 0)
        .groupBy("block", "piece")
        .applyInArrow(compute_metrics, _CENTRE_METRICS_SCHEMA)
    )


def _split_cliques_and_outliers(
    assignments: DataFrame, metrics: DataFrame, similarity: Similarity
) -> DataFrame:
    """Reassign each centre's clique and outliers to separate blocks."""
    unique_counts = (
        metrics.select("centre", "doc_id", explode("extras").alias("shingle"))
        .groupBy("centre", "shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("unshared"))
    )
    size = col("n_shingles")
    n_unique = col("unshared")
    is_outlier = ~similarity.is_reached(size - n_unique, size + n_unique)
    kind = when(col("is_close"), "clique").when(is_outlier, "loners")
    block = when(kind.isNotNull(), xxhash64("centre", kind))
    return (
        assignments.join(metrics, "doc_id", "left")
        .join(unique_counts, "doc_id", "left")
        .withColumns(
            {"block": coalesce(block, "block"), "kind": coalesce(kind, "kind")}
        )
        .select(assignments.columns)
    )


def _find_candidate_blocks(buckets: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per set and ``partner`` block it must be compared with."""
    shared_signatures = (
        buckets.join(assignments, "doc_id")
        .groupBy("signature")
        .agg(collect_set("block").alias("met"))
        .filter(F.size("met") > 1)
    )
    partner_blocks = (
        buckets.join(materialize(shared_signatures), "signature")
        .groupBy("doc_id")
        .agg(array_distinct(flatten(collect_set("met"))).alias("met"))
    )
    return (
        assignments.join(partner_blocks, "doc_id", "left")
        .select(
            *assignments.columns,
            explode(coalesce("met", array("block"))).alias("partner"),
        )
        .filter("partner != block OR kind = 'mixed'")
    )


def _build_tiles(texts: DataFrame, candidates: DataFrame, capacity: int) -> DataFrame:
    pair_key = ["block", "partner"]
    cell_counts = materialize(
        candidates.groupBy(pair_key).agg(_pieces(capacity)).filter("pieces > 1")
    )
    with_cell_counts = (
        candidates.join(cell_counts, pair_key, "left")
        .join(cell_counts.toDF("partner", "block", "facing_pieces"), pair_key, "left")
        .fillna(1, ["pieces", "facing_pieces"])
    )
    cell = xxhash64(*pair_key, _assign_salt())
    partner_cell = xxhash64("partner", "block", "facing_piece")
    return (
        bloom_filter(texts, candidates, ["doc_id"])
        .join(with_cell_counts, "doc_id")
        .withColumn("facing_piece", explode(_all_salts("facing_pieces")))
        .select(
            least(cell, partner_cell),
            greatest(cell, partner_cell),
            cell,
            "doc_id",
            "copies",
            "text",
        )
        .toDF("low", "high", "cell", "doc_id", "copies", "text")
        .repartition(get_parallelism(texts.sparkSession), "low", "high")
        .sortWithinPartitions("low", "high", "cell")
    )


def _summarize_cliques(assignments: DataFrame) -> DataFrame:
    members = assignments.filter("kind = 'clique'")
    totals = members.groupBy("block").agg(
        F.min("doc_id").alias("smallest"), F.sum("copies").alias("documents")
    )
    linked = members.join(materialize(totals), "block").filter("documents > copies")
    return linked.selectExpr("doc_id", "smallest", "documents - copies AS linked")


def build_tile_layout(
    texts: DataFrame,
    buckets: DataFrame,
    members: DataFrame,
    similarity: Similarity,
    shingles_per_cell: int,
    tile_cliques: bool = False,
) -> TileLayout:
    """Tile the sets in ``buckets`` (``doc_id``, ``signature`` and the minimum id, ``leader``).

    Set ``tile_cliques`` to put every similar pair in a tile when individual pairs are needed.
    """
    assignments = materialize(_assign_blocks(buckets, members))
    blocks = assignments.groupBy("block").agg(
        _pieces(shingles_per_cell), count("*").alias("sets")
    )
    if not (oversized := materialize(blocks.filter("pieces > 1"))).isEmpty():
        metrics = materialize(
            _compare_to_centres(texts, assignments.join(oversized, "block"), similarity)
        )
        metrics = metrics.filter("NOT is_close") if tile_cliques else metrics
        assignments = materialize(
            _split_cliques_and_outliers(assignments, metrics, similarity)
        )
    candidates = materialize(_find_candidate_blocks(buckets, assignments))
    return TileLayout(
        _build_tiles(texts, candidates, shingles_per_cell),
        _summarize_cliques(assignments),
    )
