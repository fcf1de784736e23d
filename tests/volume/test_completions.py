"""Tests for autocompleting a prefix shared by many keywords."""

import re

from foliograph.operators import parallel
from foliograph.search.suggest import autocomplete_keywords
from tests.support import assert_rows_equal, make_df, make_graph


def test_partition_count_scales_with_hits_and_edges(spark, monkeypatch, capsys):
    monkeypatch.setattr(parallel, "ROWS_PER_TASK", 10)
    edges = [(i, 399 - i % 2, i % 3) for i in range(5)]
    graph = make_graph(
        spark,
        keyword_vertices=[(i, f"Cell{i}") for i in range(400)],
        present_in_edges=edges * 2,
    )
    requests = make_df(
        spark,
        "lookup_requests",
        [{"request_id": 1, "kind": "keyword_text", "search_text": " c"}],
    )
    completions = autocomplete_keywords(graph, requests, k=3)
    completions.explain()
    assert (
        int(
            re.search(r"rangepartitioning\(typed.*, (\d+)\)", capsys.readouterr().out)[
                1
            ]
        )
        >= 40
    )
    expected = [(1, 399, 3, 400), (2, 398, 2, 400), (3, 0, 0, 400)]
    assert_rows_equal(
        completions["rank", "keyword_id", "n_articles", "n_hits"], expected
    )
