"""Tests for each corpus pipeline stage, using the sample documents and synthetic edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from foliograph.llm.tables import read_corpus_table
from foliograph.sources.store import Store
from tests.llm.support import documents, with_conflicting_columns
from tests.llm.test_near_dedup import brute_force_near_dedup
from tests.support import assert_rows_equal, make_df, stored, to_sorted_tuples


@pytest.fixture(scope="module")
def outputs(spark, medium_dir, tmp_path_factory) -> Store:
    store = Store(spark, tmp_path_factory.mktemp("corpus"))
    corpus_pipeline.run(spark, medium_dir, store.root)
    return store


def read_stage_texts(outputs: Store, stage: str) -> list[tuple]:
    return to_sorted_tuples(outputs.read(stage).select("doc_id", "text"))


def test_stages_before_packing_do_not_modify_documents(spark, medium_dir, outputs):
    docs = read_corpus_table(spark, medium_dir, "documents")
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs.read(name).dtypes == docs.dtypes
        assert set(to_sorted_tuples(outputs.read(name))) < set(to_sorted_tuples(docs))
        docs = outputs.read(name)


def test_quality_filter_agrees_with_labels(medium_dir, outputs):
    retained_docs = dict(read_stage_texts(outputs, "quality"))
    outcomes = Counter(
        (label["quality"], label["doc_id"] in retained_docs)
        for label in stored(medium_dir, "labels")
    )
    assert (
        outcomes[1, False] <= 0.01 * outcomes[1, True]
        and outcomes[0, True] <= 0.05 * outcomes[0, False]
    )


def test_keeps_one_document_per_duplicate_group(outputs):
    max_id_by_text = {
        text: doc_id for doc_id, text in sorted(read_stage_texts(outputs, "quality"))
    }
    distinct = read_stage_texts(outputs, "exact_dedup")
    assert_rows_equal(
        distinct, [(doc_id, text) for text, doc_id in max_id_by_text.items()]
    )
    expected = [
        (doc_id,)
        for doc_id, _, _, is_retained in brute_force_near_dedup(distinct, 5)
        if is_retained
    ]
    assert_rows_equal(outputs.read("near_dedup").select("doc_id"), expected)


def test_packing_includes_every_row_from_mixing(outputs):
    first_chunks = outputs.read("packing").filter("token_start = 0")
    assert_rows_equal(
        first_chunks.select("doc_id"), outputs.read("mixing").select("doc_id")
    )


def test_rerun_reuses_completed_stages(spark, medium_dir, outputs):
    original_location = outputs.location("packing")
    assert_rows_equal(
        corpus_pipeline.run(spark, medium_dir, outputs.root), outputs.read("packing")
    )
    assert outputs.location("packing") == original_location


@pytest.mark.parametrize("n_ordinary", [60, None])
def test_every_stage_handles_edge_cases_and_empty_input(spark, store, n_ordinary):
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "word " * 100_000),
        (4, "Twice"),
        (4, "Twice"),
        (5, "twice"),
    ]
    rows = (
        edge_cases
        + [(10 + i, f"text number {i}", None, "web") for i in range(n_ordinary)]
        if n_ordinary
        else []
    )
    store.write(
        "labels", make_df(spark, "doc_id bigint, quality int", [(None, 1), (1, None)])
    )
    docs = with_conflicting_columns(documents(spark, rows))
    row_counts = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == with_conflicting_columns(documents(spark, [])).columns
        docs = spark.read.parquet(
            store.write_folder(name, stage(spark, docs, store.root).write.parquet)
        )
        row_counts.append(docs.count())
    # The small source is upsampled to just under two epochs; the long text alone exceeds the other source's quota.
    assert row_counts == ([67, 64, 63, 119, 119] if n_ordinary else [0] * 5)
