"""Tests for merging a small incremental batch into a large graph."""

from foliograph.extract.keywords import make_shape_keyword_counter
from foliograph.maintenance.refresh import refresh_keyword_edges
from tests.support import assert_rows_equal, make_df, make_graph


def test_refresh_does_not_shuffle_edges_of_articles_outside_batch(
    spark, store, shuffled_bytes
):
    edges = [(i, i % 50, i // 50, 1) for i in range(30_000)]
    graph = make_graph(
        spark,
        article_vertices=[(i, str(i)) for i in range(600)],
        keyword_vertices=[(i, f"w{i}", "NN") for i in range(50)],
        present_in_edges=edges,
    )
    records = make_df(
        spark, "parsed_articles", [{"record_id": 1, "pmid": "0", "abstract": "w7"}]
    )
    count_keywords = make_shape_keyword_counter(
        make_df(spark, "stop_words", [("the",)])
    )
    assert shuffled_bytes(
        lambda: refresh_keyword_edges(graph, records, count_keywords, store)
    ) < 2 * len(edges)
    stored_edges = store.read("present_in_edges")[
        "edge_id", "keyword_id", "article_id", "term_count"
    ]
    assert_rows_equal(stored_edges, [edges[7], *edges[50:]])
