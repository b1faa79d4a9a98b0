import numpy as np
import pytest

from commitsift.llm.nearest_neighbours import build_index, search_index
from commitsift.llm.projection_forest import Forest
from commitsift.llm.queries import embedding_neighbours
from tests.llm.support import frame, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def validate_and_compute_recall(
    result_df, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Validate query IDs, ranks and scores, then return recall@k against brute-force search."""
    neighbours_by_query = {}
    for row in sorted(result_df.collect()):
        neighbours_by_query.setdefault(row.query_id, []).append(row)
    assert list(neighbours_by_query) == list(query_ids)
    hits = 0
    for query_id, rows in neighbours_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows]
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(neighbours_by_query))


def test_recall_across_shards_with_varying_norms_and_duplicate_vectors(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(9_000, 24)) * rng.lognormal(0, 0.4, (9_000, 1))
    vectors[::3] = 3 * vectors[0]
    vectors_df = with_conflicting_columns(
        frame(spark, list(enumerate(vectors)), VECTORS_SCHEMA)
    )
    index = build_index(vectors_df, k=10, vectors_per_shard=4_000)
    assert index.count() == 3
    result_df = search_index(
        index, vectors_df.filter("vec_id % 50 = 0"), k=10, queries_per_block=100
    )
    assert (
        validate_and_compute_recall(result_df, vectors, range(0, 9_000, 50), 10) >= 0.9
    )


def test_clustered_data_needs_few_leaves():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 32)).repeat(40, axis=0) + rng.normal(
        0, 0.1, (12_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest.grow(np.arange(12_000), vectors, 8, 64, seed=0).tuned(
        10, 0.96, seed=0
    )
    assert forest.effort * forest.members.shape[1] < 0.05 * len(vectors)
    assert all(
        set(tree.ravel()) == set(range(12_000)) for tree in np.split(forest.members, 8)
    )
    assert set(forest.search(0, vectors[0], 10)[0]) < set(range(1, 40))


def test_handles_invalid_duplicate_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (3, [2.0, 0.0]),
        (3, [1.0, 9.0]),
        (1, [1.0, 0.0]),
    ]
    edge_case_rows = [(None, [9.0, 9.0]), (4, [1.0, 1.0, 1.0]), (5, [-1e-200, 0.0])]
    vectors_df = frame(
        spark,
        [*enumerate(invalid_vectors, 10), *valid_rows, *edge_case_rows],
        VECTORS_SCHEMA,
    )
    result_df = search_index(
        build_index(vectors_df), vectors_df.filter("nvl(vec_id, 0) NOT IN (2, 3, 5)")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 2, 2),
        (1, 2, 3, 2),
        (1, 3, 5, -1e-200),
    ]


def test_empty_tables(spark):
    empty_df = frame(spark, [], VECTORS_SCHEMA)
    single_row_df = frame(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert search_index(build_index(empty_df), single_row_df).collect() == []
    assert search_index(build_index(single_row_df), empty_df).collect() == []


def test_query_recall(spark, sample_dir, sample):
    rows = sorted(sample("embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    result_df = embedding_neighbours(spark, sample_dir)
    assert (
        validate_and_compute_recall(result_df, vectors, range(0, len(rows), 20), 20)
        >= 0.9
    )
