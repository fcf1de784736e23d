"""Tests for analytics on the stored graph and the error bounds of approximate queries."""

from collections import Counter, defaultdict

import pytest
import regex

from foliograph.analytics import queries, sql
from foliograph.analytics.adjacency import chunked_out_edges
from foliograph.analytics.sizing import estimate_build_size
from foliograph.operators import ranking
from foliograph.schema import EDGE_ENDPOINTS, EDGE_KINDS, PRESENT_IN
from tests import plain
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    make_graph,
    make_sql_query_params,
    stored,
)


@pytest.mark.parametrize(("query", "statement"), make_sql_query_params(queries, sql))
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def test_hub_edge_chunks_are_consecutive_after_distributed_sort(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 50)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    graph = make_graph(
        spark,
        article_vertices=[(article_id,) for article_id in range(250)],
        keyword_vertices=[(1,), (2,)],
        present_in_edges=[
            (-article_id, 1, article_id, 3) for article_id in reversed(range(250))
        ]
        + [(1, 2, 0, None)],
    )
    hub_edges = [(article_id, 3) for article_id in range(250)]
    expected = [
        (1, 0, 250, hub_edges[:100]),
        (1, 1, 250, hub_edges[100:200]),
        (1, 2, 250, hub_edges[200:]),
        (2, 0, 1, [(0, None)]),
    ]
    assert_rows_equal(
        chunked_out_edges(graph, PRESENT_IN, ["article_id"], chunk_size=100), expected
    )


def test_approx_degree_quantiles_are_within_rank_error(spark, medium_dir):
    rows = queries.approx_degree_quantiles(spark, medium_dir).collect()
    for edge, vertex in EDGE_ENDPOINTS:
        endpoint_by_edge = {
            row["edge_id"]: row[vertex.id] for row in stored(medium_dir, edge.table)
        }
        degrees = sorted(Counter(endpoint_by_edge.values()).values())
        quantile_rows = [
            row
            for row in rows
            if (row.edge_label, row.vertex_label) == (edge.label, vertex.label)
        ]
        assert sorted(row.per_mille for row in quantile_rows) == [500, 900, 990, 999]
        for row in quantile_rows:
            assert (row.n_vertices, row.max_degree) == (len(degrees), degrees[-1])
            n_below = degrees.index(row.degree)
            assert n_below / len(degrees) <= row.per_mille / 1000 + 0.0005
            assert (n_below + degrees.count(row.degree)) / len(
                degrees
            ) >= row.per_mille / 1000 - 0.0005


def test_approx_hubs_are_detected_and_counted_within_error_bounds(spark, medium_dir):
    rows = queries.approx_hub_vertices(spark, medium_dir).collect()
    for kind in EDGE_KINDS:
        counts = Counter(row[kind.source.id] for row in stored(medium_dir, kind.table))
        hubs_by_id = {
            row.vertex_id: row for row in rows if row.label == kind.source.label
        }
        assert (
            hubs_by_id.keys()
            >= {
                vertex_id
                for vertex_id, n in counts.items()
                if n >= 0.005 * counts.total()
            }
            != set()
        )
        for vertex_id, row in hubs_by_id.items():
            assert row.total_rows == counts.total()
            assert counts[vertex_id] >= 0.003 * counts.total()
            assert abs(row.n_rows - counts[vertex_id]) <= 0.001 * counts.total()


def test_approx_graph_size_is_within_five_percent(spark, data_dir):
    record_counts = Counter()
    authors = defaultdict(set)
    keywords = defaultdict(set)
    stop_words = plain.stop_words(data_dir)
    for record in stored(data_dir, "parsed_articles"):
        year = record["publication_year"] or ""
        for period in ("all", year if regex.fullmatch("[0-9]{4}", year) else "unknown"):
            record_counts[period] += 1
            authors[period] |= {entry[:2] for entry in plain.author_entries(record)} - {
                ("", "")
            }
            keywords[period] |= set(plain.keywords(record["abstract"], stop_words))

    rows = queries.approx_graph_size(spark, data_dir).collect()
    assert sorted((row.period, row.n_records) for row in rows) == sorted(
        record_counts.items()
    )
    for row in rows:
        assert row.n_authors == pytest.approx(len(authors[row.period]), rel=0.05)
        assert row.n_keywords == pytest.approx(len(keywords[row.period]), rel=0.05)


def test_build_size_estimate_is_zero_for_empty_input(spark):
    estimate_df = estimate_build_size(
        make_df(spark, "parsed_articles", []), make_df(spark, "stop_words", [])
    )
    assert_rows_equal(estimate_df, [("all", 0, 0, 0)])
