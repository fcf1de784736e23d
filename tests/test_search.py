"""Tests for lookups, the full-text index, search and suggestions."""

import re

import pytest

from foliograph.search import fulltext, queries, sql
from foliograph.search.fulltext import filter_entries_by_terms, search_titles
from foliograph.search.index import SearchIndex, build_index_entries
from foliograph.sources.tables import Graph, read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    make_graph,
    make_sql_query_params,
)


@pytest.mark.parametrize(("query", "statement"), make_sql_query_params(queries, sql))
def test_query_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def test_search_on_persisted_index_matches_sql(spark, odd_dir, store):
    graph = Graph.read(spark, odd_dir)
    hits = search_titles(
        graph,
        SearchIndex(store).build(graph),
        read_table(spark, odd_dir, "lookup_requests"),
    )
    assert_matches_sql(hits, odd_dir, sql.TITLE_SEARCH)


def test_search_above_broadcast_threshold_matches_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(fulltext, "MAX_BROADCAST_QUERY_BYTES", 1)
    monkeypatch.setattr(fulltext, "MAX_FILTER_TERMS", 1)
    assert_matches_sql(
        queries.author_search(spark, odd_dir), odd_dir, sql.AUTHOR_SEARCH
    )


def test_rebuild_replaces_previous_index(spark, store):
    SearchIndex(store).build(make_graph(spark, keyword_vertices=[(1, "old")]))
    SearchIndex(store).refresh(
        make_graph(spark, author_vertices=[(1, "Li")], keyword_vertices=[(1, "old")])
    )
    entries = SearchIndex(store).build(
        make_graph(spark, keyword_vertices=[(2, "New-new")])
    )
    assert_rows_equal(
        entries["label", "field", "term", "vertex_id", "n_occurrences"],
        [("keyword", "keyword", "new", 2, 2)],
    )


def test_term_filter_uses_partition_pruning_and_predicate_pushdown(
    spark, store, capsys
):
    entries = SearchIndex(store).build(
        make_graph(spark, keyword_vertices=[(i, f"wörd{i}") for i in range(40)])
    )
    matched_entries = filter_entries_by_terms(
        entries, make_df(spark, "term string", [("wörd7",)])
    )
    matched_entries.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        re.search(r"PartitionFilters: .*\(bucket#\d+ = \d\)", plan)
        and "EqualTo(term,wörd7)" in plan
    )
    assert_rows_equal(matched_entries.select("vertex_id"), [(7,)])


def test_incremental_refresh_matches_full_build_and_is_idempotent(spark, store):
    def make_title_graph(titles: dict[int, str]) -> Graph:
        return make_graph(
            spark,
            article_vertices=[
                {"article_id": i, "full_title": title} for i, title in titles.items()
            ],
        )

    index = SearchIndex(store)
    index.build(make_title_graph({1: "red cell", 2: "red wall", 3: "gene"}))
    changes = index.refresh(
        make_title_graph({1: "red red gene", 2: "red wall", 3: "gene", 4: "new"})
    )
    assert_rows_equal(
        changes.drop("label", "field"),
        [("cell", 0, 1, 0), ("gene", 1, 0, 2), ("new", 1, 0, 1)],
    )
    final_graph = make_title_graph({1: "red cell", 3: "gene", 4: "new"})
    index.refresh(final_graph)
    assert index.refresh(final_graph).isEmpty()
    assert_rows_equal(
        index.entries().select(build_index_entries(final_graph).columns),
        build_index_entries(final_graph),
    )
