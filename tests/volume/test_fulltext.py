"""Tests for full-text searches with a large number of hits."""

from itertools import combinations

from foliograph.search import fulltext
from foliograph.search.index import build_index_entries
from tests.support import assert_rows_equal, make_df, make_graph


def test_search_above_broadcast_threshold_does_not_shuffle_hits(
    spark, shuffled_bytes, monkeypatch
):
    monkeypatch.setattr(fulltext, "MAX_BROADCAST_QUERY_BYTES", 1)
    words = list("abcdefghijkl")
    search_texts = [" ".join(terms) for terms in combinations(words, 4)]
    graph = make_graph(
        spark,
        article_vertices=[
            {"article_id": i, "full_title": " ".join(words)} for i in range(1000)
        ],
    )
    request_rows = [
        {"request_id": i, "kind": "title_text", "search_text": text}
        for i, text in enumerate(search_texts)
    ]
    index = build_index_entries(graph)
    requests = make_df(spark, "lookup_requests", request_rows)
    expected = [
        (request_id, i + 1, i, 0, 1000)
        for request_id in range(len(search_texts))
        for i in range(2)
    ]
    n_bytes = shuffled_bytes(
        lambda: assert_rows_equal(
            fulltext.search_articles(index, requests, k=2), expected
        )
    )
    assert n_bytes < 2 * 1000 * len(search_texts)


def test_search_merges_partial_results_for_high_frequency_terms(spark, monkeypatch):
    monkeypatch.setattr(fulltext, "ROWS_PER_TILE", 3)
    articles = [
        {"article_id": i, "full_title": "red cell" + " wall" * (i % 2)}
        for i in range(40)
    ]
    graph = make_graph(
        spark,
        article_vertices=[
            *articles,
            {"article_id": 99, "doi": "red", "full_title": "a b cell"},
        ],
    )
    search_texts = ["red cell", "wall red", "wall b", "red unknown"]
    request_rows = [
        {"request_id": i, "kind": "title_text", "search_text": text}
        for i, text in enumerate(search_texts)
    ]
    hits = fulltext.search_articles(
        build_index_entries(graph), make_df(spark, "lookup_requests", request_rows), k=2
    )
    assert_rows_equal(
        hits, [(0, 1, 99, 1, 41), (0, 2, 0, 0, 41), (1, 1, 1, 0, 20), (1, 2, 3, 0, 20)]
    )
