"""Tests for exact deduplication within and across batches, using synthetic texts."""

from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from foliograph.llm import queries, sql
from foliograph.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    exact_duplicates,
)
from tests.llm.support import (
    run_document_sql,
    documents,
    physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, fail_first_task_attempts


@pytest.fixture
def index(spark, tmp_path) -> DigestIndex:
    return DigestIndex(spark, str(tmp_path), n_buckets=4)


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.exact_duplicate_groups(spark, medium_dir)
    expected = run_document_sql(medium_dir, sql.EXACT_DUPLICATE_GROUPS)
    assert result.columns == expected.column_names
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("n_steps", [1, 3])
def test_handles_edge_case_rows(spark, index, n_steps):
    long_text = "word " * 500_000
    rows = [
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (4, "é "),
        (5, long_text),
        (6, long_text + "!"),
        (-7, long_text),
        (None, "é"),
    ]
    groups = [
        (1, 2, 2, ""),
        (2, 2, 2, ""),
        (3, 3, 1, "é"),
        (4, 4, 1, "é "),
        (5, 5, 2, long_text),
        (-7, 5, 2, long_text),
    ]
    groups.append((6, 6, 1, long_text + "!"))
    expected = [
        (doc_id, keep_id, n, doc_id == keep_id, sha256(text.encode()).hexdigest())
        for doc_id, keep_id, n, text in groups
    ]
    assert_rows_equal(
        exact_duplicates(
            with_conflicting_columns(documents(spark, rows)), index, n_steps=n_steps
        ),
        expected,
    )


def test_index_persists_and_batch_replay_is_idempotent(spark, index, tmp_path):
    exact_duplicates(documents(spark, [(1, "a"), (2, "b")]), index)
    assert spark.catalog.listTables(pattern="foliograph*") == []
    reopened = DigestIndex(spark, str(tmp_path), n_buckets=99)
    assert reopened.n_buckets == 4
    for _ in range(2):
        result = exact_duplicates(
            documents(spark, [(3, "a"), (4, "c"), (5, "c")]), reopened
        )
        assert_rows_equal(result.select("doc_id", "keep_id"), [(3, 1), (4, 5), (5, 5)])
        assert_rows_equal(reopened.entries().select("keep_id"), [(1,), (2,), (5,)])


def test_index_is_bucketed_sorted_and_joined_without_shuffle(spark, index, tmp_path):
    exact_duplicates(documents(spark, [(i, f"text {i}") for i in range(200)]), index)
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )

    plan = physical_plan(
        index.unseen(make_df(spark, "doc_id bigint, digest binary", [(1, b"x")]))
    ).splitlines()
    assert "SortMergeJoin" in plan[1] and "LeftAnti" in plan[1]
    index_side = "\n".join(
        line for line in plan[2:] if not line.lstrip().startswith(":")
    )
    assert "Bucketed: true" in index_side and "Exchange" not in index_side


def test_compaction_writes_one_sorted_file_per_bucket_and_preserves_entries(
    spark, index, tmp_path_factory
):
    exact_duplicates(
        documents(spark, [(i, f"text {i}") for i in range(200)]), index, n_steps=3
    )
    output_dir = tmp_path_factory.mktemp("compacted")
    for _ in range(2):
        compacted = index.compacted(str(output_dir), n_buckets=6)
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in output_dir.rglob("*.parquet")
    ]
    assert sum(map(bool, digests_per_file)) == 6 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    assert_rows_equal(compacted.entries(), index.entries())
    result = exact_duplicates(
        documents(spark, [(500, "text 7"), (501, "new")]), compacted
    )
    assert_rows_equal(result.select("doc_id", "keep_id"), [(500, 7), (501, 501)])


def test_drop_duplicates_preserves_columns_and_supports_normalization(spark, index):
    docs = with_conflicting_columns(
        documents(spark, [(1, "Same"), (2, "same"), (3, "other")])
    )
    assert_rows_equal(
        drop_exact_duplicates(docs, index, F.lower("text")), docs.filter("doc_id > 1")
    )


def test_task_retries_do_not_drop_or_duplicate_entries(spark, index):
    docs = fail_first_task_attempts(
        documents(spark, [(i, f"text {i % 50}") for i in range(100)])
    )
    assert_rows_equal(
        exact_duplicates(docs, index).filter("kept").select("doc_id"),
        spark.range(50, 100),
    )
    assert_rows_equal(index.entries().select("keep_id"), spark.range(50, 100))


def test_empty_input_returns_no_rows(spark, index):
    assert exact_duplicates(documents(spark, []), index, n_steps=2).collect() == []
