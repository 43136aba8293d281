"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from tests.llm.samples import documents, make_edge_case_rows, read_table_rows
from tests.tables import values

*FILTERS, LAST = (stage for _, stage in corpus_pipeline.STAGES)


@pytest.mark.parametrize("stage", FILTERS)
def test_filter_stage_returns_unmodified_subset_of_edge_case_rows(
    spark, small_dir, stage
):
    docs_df = documents(spark, make_edge_case_rows())
    filtered_df = stage(spark, docs_df, small_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter() < Counter(values(filtered_df)) <= Counter(values(docs_df))


def test_final_stage_encodes_all_edge_case_rows(spark, small_dir):
    rows = make_edge_case_rows()
    actual = values(
        LAST(spark, documents(spark, rows), small_dir), "doc_id", "decoded_sha256"
    )
    assert Counter(actual) == Counter(
        (doc_id, sha256((text or "").encode()).hexdigest()) for doc_id, text in rows
    )


@pytest.mark.parametrize("stage", [*FILTERS, LAST])
def test_empty_input_returns_no_rows(spark, small_dir, stage):
    assert stage(spark, documents(spark, []), small_dir).collect() == []


def test_pipeline_applies_all_stages(spark, medium_dir, encoding):
    token_ids_by_doc = dict(
        values(corpus_pipeline.run(spark, medium_dir), "doc_id", "token_ids")
    )
    texts = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    assert all(
        ids == encoding.encode_ordinary(texts[doc_id])
        for doc_id, ids in token_ids_by_doc.items()
    )
    assert len({texts[doc_id] for doc_id in token_ids_by_doc}) == len(token_ids_by_doc)
    benchmark_items = [
        text for (text,) in read_table_rows(medium_dir, "benchmark", "text")
    ]
    assert not any(
        item in texts[doc_id] for doc_id in token_ids_by_doc for item in benchmark_items
    )

    def get_retention_rate(*label: int) -> float:
        label_rows = read_table_rows(medium_dir, "labels", "doc_id", "quality", "toxic")
        is_retained = [
            row[0] in token_ids_by_doc for row in label_rows if row[1:] == label
        ]
        return sum(is_retained) / len(is_retained)

    assert get_retention_rate(0, 0) < 0.05
    assert get_retention_rate(1, 1) < 0.15
    assert get_retention_rate(1, 0) > 0.85
