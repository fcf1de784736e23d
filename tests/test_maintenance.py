"""Tests for the jobs that audit and update the stored graph."""

from pathlib import Path

import pytest

from foliograph.extract.keywords import make_shape_keyword_counter
from foliograph.maintenance import queries, sql
from foliograph.maintenance.audit import find_dangling_edges_and_orphans, shared_keys
from foliograph.maintenance.delivery import merge_delivery
from foliograph.maintenance.deposit import import_wrote_edges
from foliograph.maintenance.merge import merge_duplicates
from foliograph.maintenance.refresh import refresh_keyword_edges, refresh_wrote_edges
from foliograph.maintenance.upsert import upsert_articles, upsert_authors
from foliograph.maintenance.withdrawal import withdraw_articles
from foliograph.schema import ARTICLE, EDGE_KINDS, KEYWORD, VERTEX_KINDS
from foliograph.search.fulltext import search_authors
from foliograph.search.index import build_index_entries
from foliograph.search.lookup import look_up_authors
from foliograph.sources.tables import Graph, read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    make_graph,
    make_sql_query_params,
    to_sorted_tuples,
    write_files,
)


def distinct_values(df, column: str) -> set:
    return {row[column] for row in df.collect()}


@pytest.fixture
def graph(spark, odd_dir) -> Graph:
    return Graph.read(spark, odd_dir)


@pytest.fixture
def records(spark, odd_dir):
    return read_table(spark, odd_dir, "parsed_articles")


@pytest.mark.parametrize(("query", "statement"), make_sql_query_params(queries, sql))
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def test_upsert_articles_is_idempotent(graph, records, store):
    assert distinct_values(upsert_articles(graph, records, store), "action") == {
        "inserted",
        "updated",
        "unchanged",
    }
    merged_df = store.read("article_vertices")
    assert_rows_equal(
        store.read("unidentified_records"),
        records.filter("concat_ws('', pmid, pmc, doi) = ''"),
    )
    assert distinct_values(
        upsert_articles(graph.updated_by(store), records, store), "action"
    ) == {"unchanged"}
    assert_rows_equal(store.read("article_vertices"), merged_df)


def test_upsert_authors_is_idempotent(graph, records, store):
    assert distinct_values(upsert_authors(graph, records, store), "action") == {
        "inserted",
        "matched",
    }
    merged_df = store.read("author_vertices")
    assert set(to_sorted_tuples(graph.authors)) < set(to_sorted_tuples(merged_df))
    assert distinct_values(
        upsert_authors(graph.updated_by(store), records, store), "action"
    ) == {"matched"}
    assert_rows_equal(store.read("author_vertices"), merged_df)


def test_import_into_same_store_appends_only_new_edges(spark, odd_dir, graph, store):
    before_df = store.write("wrote_edges", graph.wrote)
    files_df = read_table(spark, odd_dir, "edge_files")
    n_inserted = (
        import_wrote_edges(graph.updated_by(store), files_df, store)
        .filter("outcome = 'inserted'")
        .count()
    )
    assert "inserted" not in distinct_values(
        import_wrote_edges(graph.updated_by(store), files_df, store), "outcome"
    )
    after_df = read_table(spark, store.root, "wrote_edges")
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())
    added_df = after_df.join(before_df, "edge_id", "left_anti").dropna()
    assert after_df.count() - before_df.count() == added_df.count() == n_inserted > 0


def test_import_wrote_edges_is_idempotent(spark, odd_dir, graph, store):
    files_df = read_table(spark, odd_dir, "edge_files")
    inserted_df = import_wrote_edges(graph, files_df, store).filter(
        "outcome = 'inserted'"
    )
    merged_df = store.read("wrote_edges")
    added_df = merged_df.join(graph.wrote, "edge_id", "left_anti").dropDuplicates(
        ["edge_id"]
    )
    assert not added_df.isEmpty()
    assert_rows_equal(
        *[
            df.select("author_id", "article_id", "priority")
            for df in (added_df, inserted_df)
        ]
    )
    assert distinct_values(store.read("rejected_wrote_edges"), "outcome") == {
        "no_article",
        "no_author",
        "bad_priority",
    }
    assert not store.read("unreadable_edge_files").isEmpty()

    assert "inserted" not in distinct_values(
        import_wrote_edges(graph.updated_by(store), files_df, store), "outcome"
    )
    assert_rows_equal(store.read("wrote_edges"), merged_df)


def test_refresh_keyword_edges_is_idempotent(spark, odd_dir, graph, records, store):
    count_keywords = make_shape_keyword_counter(
        read_table(spark, odd_dir, "stop_words")
    )
    refresh_keyword_edges(graph, records, count_keywords, store)
    keywords_df = store.read("keyword_vertices")
    edges_df = store.read("present_in_edges")
    rerun_df = refresh_keyword_edges(
        graph.updated_by(store), records, count_keywords, store
    )
    assert distinct_values(rerun_df, "action") == {"unchanged"}
    assert_rows_equal(store.read("keyword_vertices"), keywords_df)
    assert_rows_equal(store.read("present_in_edges"), edges_df)


def test_refresh_replaces_edges_of_revised_articles_only(spark, store):
    graph = make_graph(
        spark,
        article_vertices=[(1, "revised"), (2, "untouched")],
        keyword_vertices=[(1, "cell", "NN"), (2, "gene", "NN")],
        present_in_edges=[
            (1, 1, 1, 5),
            (2, 2, 1, 1),
            (3, 9, 1, 1),
            (4, 2, 2, 7),
            (5, 3, 2, 8),
        ],
    )
    records_df = make_df(
        spark,
        "parsed_articles",
        [{"record_id": 1, "pmid": "revised", "abstract": "cell wall cell"}],
    )
    refresh_keyword_edges(
        graph,
        records_df,
        make_shape_keyword_counter(make_df(spark, "stop_words", [])),
        store,
    )
    edges_df = store.read("present_in_edges").join(
        store.read("keyword_vertices"), "keyword_id", "left"
    )
    expected = [(1, "cell", 2), (1, "wall", 1), (2, "gene", 7), (2, None, 8)]
    assert_rows_equal(edges_df.select("article_id", "keyword", "term_count"), expected)


def test_merge_delivery_is_idempotent(spark, odd_dir, graph, records, store):
    count_keywords = make_shape_keyword_counter(
        read_table(spark, odd_dir, "stop_words")
    )
    merge_delivery(graph, records, count_keywords, store)
    merged_tables = {
        kind.table: store.read(kind.table) for kind in [*VERTEX_KINDS, *EDGE_KINDS]
    }
    rerun_df = merge_delivery(graph.updated_by(store), records, count_keywords, store)
    assert distinct_values(rerun_df, "action") == {"unchanged"}
    for name, df in merged_tables.items():
        assert_rows_equal(store.read(name), df)


def test_merge_delivery_adds_edges_without_reusing_dangling_vertex_ids(spark, store):
    graph = make_graph(
        spark,
        article_vertices=[(1, "old")],
        author_vertices=[(1, "Li")],
        wrote_edges=[(1, 2, 2, 1)],
    )
    record = {
        "record_id": 1,
        "pmid": "new",
        "abstract": "cell",
        "author_list": [["Wu", None], ["Li", None]],
    }
    count_keywords = make_shape_keyword_counter(make_df(spark, "stop_words", []))
    merge_delivery(
        graph, make_df(spark, "parsed_articles", [record]), count_keywords, store
    )

    merged = graph.updated_by(store)
    authorships_df = merged.wrote.join(merged.authors, "author_id", "left").join(
        merged.articles, "article_id", "left"
    )
    assert_rows_equal(
        authorships_df.select("pmid", "sur_name", "priority"),
        [("new", "Wu", 1), ("new", "Li", 2), (None, None, 1)],
    )
    keyword_edges_df = merged.present_in.join(merged.keywords, "keyword_id").join(
        merged.articles, "article_id"
    )
    assert_rows_equal(
        keyword_edges_df.select("pmid", "keyword", "term_count"), [("new", "cell", 1)]
    )


@pytest.mark.parametrize("blocked_table", ["wrote_edges", "article_vertices"])
def test_merge_duplicates_can_be_retried_after_partial_failure(
    spark, store, blocked_table
):
    articles = [(1, "same"), (2, "same")]
    graph = make_graph(
        spark,
        article_vertices=articles,
        author_vertices=[(7, "Li")],
        wrote_edges=[(1, 7, 2, 1)],
    )
    # Create a file at the table's directory path so that writing that table fails.
    blocking_file = (
        Path(write_files(Path(store.root), {blocked_table: b""})) / blocked_table
    )
    with pytest.raises(Exception, match=blocked_table):
        merge_duplicates(graph, store)
    blocking_file.unlink()

    merge_duplicates(graph.updated_by(store), store)
    merged = graph.updated_by(store)
    assert_rows_equal(merged.articles.select("article_id"), [(1,)])
    assert (
        find_dangling_edges_and_orphans(merged)
        .filter("problem = 'missing_vertex'")
        .isEmpty()
    )


def test_merge_deduplicates_all_keys_except_blank_article_keys(graph, store):
    merge_duplicates(graph, store)
    merged = graph.updated_by(store)
    duplicate_keys_df = shared_keys(merged, [ARTICLE, KEYWORD]).select(
        "label", "key_1", "key_2", "key_3"
    )
    assert_rows_equal(duplicate_keys_df, [("article", "", "", "")])
    for kind in (ARTICLE, KEYWORD):
        removed_ids_df = store.read(f"merged_{kind.label}_ids")
        assert (
            removed_ids_df.count()
            == graph.table(kind).count() - merged.table(kind).count()
            > 0
        )
        assert merged.present_in.join(removed_ids_df, kind.id).isEmpty()


def test_withdrawal_cascades_only_to_newly_orphaned_vertices_and_is_idempotent(
    spark, store
):
    graph = make_graph(
        spark,
        article_vertices=[(1, "p1"), (2, "p2"), (3,)],
        author_vertices=[(1, "Only here"), (2, "Also elsewhere"), (3, "Never wrote")],
        keyword_vertices=[(1, "dangles")],
        wrote_edges=[(1, 1, 1), (1, 1, 1), (2, 2, 1), (3, 2, 2), (4, 9, 1)],
        present_in_edges=[(1, 1, 1), (2, 1, 8)],
    )
    request_rows = [
        {"request_id": i, "kind": "article", "pmid": pmid}
        for i, pmid in enumerate(["p1", "p1", "", "p9"])
    ]
    requests_df = make_df(spark, "lookup_requests", request_rows)
    expected = [
        ("article", 1, 4, 0, True),
        ("author", 1, 1, 0, True),
        ("author", 2, 1, 1, False),
    ]
    for expected_report in ([*expected, ("keyword", 1, 1, 1, False)], []):
        assert_rows_equal(withdraw_articles(graph, requests_df, store), expected_report)
        graph = graph.updated_by(store)
        remaining_ids = [
            sorted(row[0] for row in graph.table(kind).collect())
            for kind in [*VERTEX_KINDS, *EDGE_KINDS]
        ]
        assert remaining_ids == [[2, 3], [2, 3], [1], [3], [2]]


def test_author_keyed_by_name_gains_affiliations_and_is_searchable_by_each(
    spark, store
):
    graph = make_graph(
        spark,
        article_vertices=[(1, "p1")],
        author_vertices=[(1, "Li", "Na", "Oslo"), (2, "Li", "Na", "Bern")],
        further_affiliations=[(2, "Li", "Na", "Rome")],
    )
    authors = [["Li", "Na", "a"], ["Li", "Na", "b"]]
    affiliations = [["a", "Rome"], ["b", "Kyiv"]]
    record = {
        "record_id": 1,
        "pmid": "p1",
        "author_list": authors,
        "affiliation_list": affiliations,
    }
    refresh_wrote_edges(graph, make_df(spark, "parsed_articles", [record]), store)
    graph = graph.updated_by(store)
    assert_rows_equal(graph.wrote.select("author_id", "priority"), [(2, 1), (1, 2)])
    assert_rows_equal(
        graph.author_keys()["author_id", "affiliation"],
        [(1, "Oslo"), (1, "Kyiv"), (2, "Bern"), (2, "Rome")],
    )

    key_request = {
        "request_id": 1,
        "kind": "author",
        "sur_name": "Li",
        "first_name": "Na",
        "affiliation": "Kyiv",
    }
    text_request = {"request_id": 2, "kind": "author_text", "search_text": "li rome"}
    requests_df = make_df(spark, "lookup_requests", [key_request, text_request])
    assert_rows_equal(look_up_authors(graph, requests_df), [(1, [1], [1])])
    assert_rows_equal(
        search_authors(build_index_entries(graph), requests_df), [(2, 1, 2, 1, 1)]
    )
