import pytest

import corpus_pipeline
from commitsift.llm.queries import standard_tokenizer
from tests.llm import test_decontamination, test_jaccard_join
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    frame,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_pipeline_drops_contaminated_duplicate_and_low_quality_documents(
    spark, sample_dir, sample
):
    result_df = corpus_pipeline.run(spark, sample_dir)
    retained_docs = collect_by_id(
        result_df.withColumn("text", standard_tokenizer().decode("token_ids"))
    )
    texts = {row["doc_id"]: row["text"] for row in sample("documents")}
    assert all(row["text"] == texts[doc_id] for doc_id, row in retained_docs.items())
    assert all(
        row["n_tokens"] == len(row["token_ids"]) for row in retained_docs.values()
    )

    items = [tuple(row.values()) for row in sample("benchmark")]
    overlap = test_decontamination.brute_force_contamination(texts, items, 10, 0)
    contaminated_ids = {doc_id for doc_id, row in overlap.items() if row["n_hit"]}
    groups, edges = test_jaccard_join.brute_force_jaccard_join(texts, 5, 80)
    quality = {row["doc_id"]: row["quality"] for row in sample("labels")}
    assert not contaminated_ids & retained_docs.keys()
    assert not any(
        left in retained_docs and right in retained_docs for left, right in edges
    )
    assert sum(quality.get(doc_id) == 0 for doc_id in retained_docs) <= 1

    representative_ids = {row["component_id"] for row in groups.values()}
    clean_ids = {
        doc_id
        for doc_id in representative_ids - contaminated_ids
        if quality.get(doc_id) == 1
    }
    assert len(clean_ids - retained_docs.keys()) <= 0.01 * len(clean_ids)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, data_root, sample, name, stage
):
    clean_text = max(
        (row["text"] for row in sample("documents")[:9]),
        key=lambda text: text.count(", "),
    )
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        *enumerate(EDGE_CASE_TEXTS, 2),
    ]
    docs_df = with_conflicting_columns(frame(spark, rows, DOCUMENTS_SCHEMA))
    data_dir = str(data_root / "sf0.001")
    result_df = stage(spark, docs_df, data_dir)
    ids = [row.doc_id for row in result_df.collect()]
    deduplicates_by_id = name in ("near_duplicates", "decontamination")
    assert (ids.count(1), ids.count(None)) == ((1, 0) if deduplicates_by_id else (2, 1))
    assert (2 in ids) == (3 in ids) == (name != "language")
    assert name == "tokenization" or result_df.columns == docs_df.columns
    assert stage(spark, docs_df.limit(0), data_dir).collect() == []
