"""Approximate nearest neighbour search by inner product, using one random-projection forest per shard.

Vectors are hash-partitioned by id into shards of bounded size, so heavily duplicated vectors do not
cause skew. Every query block is searched against every shard, and the top results are merged.

Inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. A row is dropped if its
id is null or its vector is null, empty, all zeros or has a null or non-finite component. Vectors of
different dimensions are never compared. Rows with the same id and dimension are deduplicated,
keeping the lexicographically greatest vector.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from commitsift.llm.arrays import run_start_mask
from commitsift.llm.projection_forest import Forest
from commitsift.operators.skew import skew_join
from commitsift.session import get_parallelism
from commitsift.storage import materialize, materialize_with_cleanup

VECTORS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 8_192


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding")
    is_finite = forall(
        embedding, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists(embedding, lambda value: value != 0)
    ).select(
        col("vec_id").cast("bigint"), embedding, size(embedding).alias("dimensions")
    )


def _group_counts(vectors: DataFrame, group_size: int, count_col: str) -> DataFrame:
    """Compute how many groups of up to about ``group_size`` rows each vector dimension needs."""
    num_groups = ceil(count("*") / group_size).alias(count_col)
    return materialize(vectors.groupBy("dimensions").agg(num_groups))


def _assign_group(count_col: str) -> Column:
    return pmod(xxhash64("vec_id"), count_col)


def _explode_groups(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _ids_and_matrix(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = group["vec_id"].to_numpy()
    vectors = (
        group["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    )
    vectors = vectors.reshape(len(ids), -1)
    tie_breakers = -vectors.T[::-1] if len(np.unique(ids)) < len(ids) else ()
    order = np.lexsort((*tie_breakers, ids))
    order = order[run_start_mask(ids[order])]
    return ids[order], vectors[order]


def build_index(
    vectors: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    num_trees: int = 32,
    leaf_size: int = 64,
    vectors_per_shard: int = VECTORS_PER_SHARD,
    seed: int = 0,
) -> DataFrame:
    """Build an index of all valid vectors. The result has one row per shard and can be persisted.

    The number of leaves to search depends on the data, so it is tuned per shard: 64 of the shard's
    vectors are used as queries until they reach ``recall`` against the brute-force top ``k``.
    """

    def build_shard_index(shard: pa.Table) -> pa.Table:
        forest = Forest.grow(*_ids_and_matrix(shard), num_trees, leaf_size, seed).tuned(
            k, recall, seed
        )
        shard_key = shard.select(["dimensions", "shard"]).slice(0, 1)
        return shard_key.append_column("forest", pa.array([forest.to_bytes()]))

    def build() -> DataFrame:
        valid_vectors = _filter_valid_vectors(vectors)
        return (
            skew_join(
                valid_vectors,
                _group_counts(valid_vectors, vectors_per_shard, "shards"),
                ["dimensions"],
            )
            .withColumn("shard", _assign_group("shards"))
            .repartition(get_parallelism(vectors.sparkSession), "dimensions", "shard")
            .groupBy("dimensions", "shard")
            .applyInArrow(
                build_shard_index, "dimensions int, shard bigint, forest binary"
            )
        )

    return materialize_with_cleanup(vectors.sparkSession, build)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours (all if fewer), excluding its own id.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact
    inner product in double precision. Ties are broken by ascending id. The result is empty if the
    index or the queries are empty.
    """

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if block.num_rows and shard.num_rows:
            forest = Forest.from_bytes(shard["forest"][0].as_py())
            for query_id, query in zip(*_ids_and_matrix(block)):
                ids, scores = forest.search(query_id, query, k)
                results.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score"]
        )

    queries = _filter_valid_vectors(queries)
    group_keys = ["dimensions", "shard", "block"]
    block_counts = _group_counts(queries, queries_per_block, "blocks")
    shard_counts = index.groupBy("dimensions").agg((F.max("shard") + 1).alias("shards"))
    query_blocks = skew_join(
        queries,
        materialize(block_counts.join(shard_counts, "dimensions")),
        ["dimensions"],
    ).select(
        *queries.columns,
        _assign_group("blocks").alias("block"),
        _explode_groups("shards").alias("shard"),
    )
    forests = index.join(block_counts, "dimensions").withColumn(
        "block", _explode_groups("blocks")
    )
    num_partitions = get_parallelism(index.sparkSession)
    query_blocks, forests = (
        df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in (query_blocks, forests)
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        query_blocks.cogroup(forests)
        .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )
