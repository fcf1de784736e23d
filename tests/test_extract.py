"""Tests for extracting authors, keywords, IDs and identities from parsed articles."""

import pytest
from pyspark.sql import functions as F

from foliograph.extract import keywords, queries, sql
from foliograph.extract.ids import assign_stable_ids
from foliograph.schema import ARTICLE_FIELDS, AUTHOR_NAME
from foliograph.sources.tables import read_table
from tests import plain
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    make_sql_query_params,
    stored,
    to_sorted_tuples,
)


@pytest.mark.parametrize(("query", "statement"), make_sql_query_params(queries, sql))
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def test_keyword_edges_are_unchanged_when_stop_words_exceed_inline_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(keywords, "MAX_INLINE_STOP_WORDS", 1)
    assert_matches_sql(
        queries.keyword_edge_extract(spark, odd_dir), odd_dir, sql.KEYWORD_EDGE_EXTRACT
    )


def test_counts_keywords_in_long_abstract_without_truncation(spark):
    articles_df = make_df(
        spark,
        "record_id bigint, abstract string",
        [(1, "the cell " * 100_000 + "Last")],
    )
    counts_df = keywords.make_shape_keyword_counter(
        make_df(spark, "stop_words", [("the",)])
    )(articles_df, "record_id")
    assert_rows_equal(counts_df, [(1, "cell", "NN", 100_000), (1, "Last", "NNP", 1)])


def test_stable_ids_map_one_to_one_to_natural_keys(spark, data_dir):
    expected = {
        (*[record[name] or "" for name in ARTICLE_FIELDS], *entry[:2], priority)
        for record in stored(data_dir, "parsed_articles")
        for priority, entry in enumerate(plain.author_entries(record) or [("", "")], 1)
    }
    rows = to_sorted_tuples(queries.stable_graph_ids(spark, data_dir))
    assert_rows_equal([row[:8] for row in rows], list(expected))
    for key_slice, id_index, prefix in [
        (slice(0, 5), 8, "art-"),
        (slice(5, 7), 9, "author-"),
        (slice(0, 8), 10, ""),
    ]:
        key_id_pairs = {(row[key_slice], row[id_index]) for row in rows}
        assert (
            len(key_id_pairs)
            == len(dict(key_id_pairs))
            == len({row[id_index] for row in rows})
        )
        assert all(row[id_index].startswith(prefix) for row in rows)


def test_stable_ids_are_independent_of_row_order_and_other_records(
    spark, odd_dir, store
):
    articles_df = read_table(spark, odd_dir, "parsed_articles")
    subset_df = (
        articles_df.filter("record_id > 70")
        .withColumn("record_id", -F.col("record_id"))
        .repartition(5)
    )
    assert set(to_sorted_tuples(assign_stable_ids(subset_df, store))) < set(
        to_sorted_tuples(assign_stable_ids(articles_df, store))
    )
    authors_df = (
        store.read("wrote_edge_ids").select(*AUTHOR_NAME, "author_vertex_id").distinct()
    )
    assert_rows_equal(store.read("author_ids"), authors_df)
