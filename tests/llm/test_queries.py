"""Smoke tests that run every query on empty tables and synthetic edge-case tables."""

import pytest

import corpus_pipeline
from commitsift.llm import queries
from tests.llm.support import EDGE_CASE_TEXTS, frame

_TEXTS = [*EDGE_CASE_TEXTS, "Some plain words, and more.", "word " * 300_000]
EDGE_CASE_TABLES = {
    "documents": (
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        [
            (doc_id, text, ["aa", "bb", None][doc_id % 3])
            for doc_id, text in enumerate(_TEXTS)
        ],
    ),
    "labels": (
        "doc_id bigint, quality int, toxic int",
        [(0, 0, 1), (3, 1), (9, 1, 0), (10, 0)],
    ),
    "benchmark": ("item_id bigint, text string", list(enumerate(EDGE_CASE_TEXTS))),
    "pages": (
        "page_id bigint, url string, html string",
        [
            (page_id, text and f"x://{text}/", text)
            for page_id, text in enumerate(_TEXTS)
        ],
    ),
    "embeddings": (
        "vec_id bigint, embedding array<float>",
        [(0, [1.0, 0.0]), (-20, [1.0, 0.0]), (20, None), (1, [None, 1.0])],
    ),
}
EXTRA_COLUMN_NAMES = """bits block count dimensions filter found group held_out host ids is_bad lang path
    probed quality rank rule score shard statistics term text trip word wording""".split()

# Expected row count of each query on the edge-case tables, where every input row appears twice.
PER_ID = len(_TEXTS)
PER_ROW = 2 * (len(_TEXTS) + 1)
EXPECTED_CARDINALITY = {
    queries.duplicate_groups: PER_ID,
    queries.url_verdicts: PER_ROW,
    queries.quality_scores: PER_ROW,
    queries.language_model_scores: PER_ID,
    queries.token_digests: PER_ROW,
    queries.language_predictions: PER_ROW,
    queries.page_texts: PER_ROW,
    queries.embedding_neighbours: 2,
    queries.benchmark_overlap: PER_ID,
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpora")
    for name, (schema, rows) in EDGE_CASE_TABLES.items():
        df = frame(spark, [*rows, ()] * 2, schema).coalesce(2)
        extra_columns = (
            f"'extra' AS `{column}`"
            for column in EXTRA_COLUMN_NAMES
            if column not in df.columns
        )
        df.selectExpr("*", *extra_columns).write.parquet(f"{root}/odd/{name}.parquet")
        df.limit(0).write.parquet(f"{root}/empty/{name}.parquet")
    return f"{root}/odd", f"{root}/empty"


@pytest.mark.parametrize("query", EXPECTED_CARDINALITY)
def test_query_handles_edge_case_and_empty_tables(spark, folders, query):
    assert [query(spark, data_dir).toArrow().num_rows for data_dir in folders] == [
        EXPECTED_CARDINALITY[query],
        0,
    ]


def test_pipeline_handles_edge_case_and_empty_tables(spark, folders):
    edge_case_result, empty_result = (
        corpus_pipeline.run(spark, data_dir).collect() for data_dir in folders
    )
    assert [row.doc_id for row in edge_case_result].count(9) == 1
    assert empty_result == []
