"""Tests that compare query results on a small synthetic dataset with hand-computed values."""

import json
from math import hypot, log

import pytest

from foliograph.catalog import all_queries
from tests.support import assert_rows_equal, write_table


def request(request_id: int, kind: str, **fields: str) -> dict:
    return {"request_id": request_id, "kind": kind, **fields}


def values(*entries: tuple) -> list[dict]:
    return [{"id": property_id, "value": value} for property_id, value in entries]


GRAPHSON_DUMP = [
    {
        "id": "art-1",
        "label": "article",
        "inE": {
            "wrote": [{"outV": "author-1", "properties": {"priority": "1"}}],
            "present_in": [{"outV": "kw-1"}],
        },
        "properties": {
            "pmid": values((0, "p1")),
            "full_title": values((1, "Another title")),
        },
    },
    {
        "id": "art-2",
        "label": "article",
        "properties": {
            "pmid": values((0, "p2")),
            "full_title": values((1, "Cell")),
            "publication_year": values((2, "2020")),
        },
    },
    {
        "id": "art-3",
        "label": "article",
        "properties": {"pmid": values((0, "p7"), (0, "p8"))},
    },
    {
        "id": "author-1",
        "label": "author",
        "outE": {"wrote": [{"inV": "art-1", "properties": {"priority": "2"}}]},
    },
    {
        "id": "x-1",
        "label": "journal",
        "outE": {"wrote": [{"inV": "art-2"}], "cites": [{"inV": "art-2"}] * 2},
    },
]

TABLES = {
    "article_vertices": [
        (1, "p1", "", None, "Cell wall", "2019"),
        (2, "p2", None, None, "Cell", "2020"),
        (3, "p3", None, None, "Gene", "2020"),
        (4, "p3", "", "", "Gene again", "2020"),
        (5, None, None, None, "Lonely", "n.d."),
    ],
    "author_vertices": [
        (1, "Li", "Na", "Oslo"),
        (2, "Wu", "Bo", "Li Lab"),
        (3, "Li", "Na", "Oslo"),
        (4, "", "", ""),
    ],
    "keyword_vertices": [
        (1, "cell", "NN"),
        (2, "Cell", "NNP"),
        (3, "gene", "NN"),
        (4, "", ""),
        (5, "cell wall", "NN"),
    ],
    # Edge 1 is duplicated, and article 9 is missing from article_vertices.
    "wrote_edges": [
        (1, 1, 1, 1),
        (1, 1, 1, 1),
        (2, 2, 1, 2),
        (3, 2, 2, 1),
        (4, 3, 2, 3),
        (5, 4, 3, 1),
        (6, 1, 9),
    ],
    "present_in_edges": [
        *[(article, 1, article, article) for article in (1, 2, 3, 4)],
        *[(10 + article, 3, article, 1) for article in (1, 2, 3)],
        (20, 2, 9, 2),
        (21, 4, 5, 0),
    ],
    "lookup_requests": [
        request(1, "article", pmid="p3", doi=""),
        request(2, "article"),
        request(3, "author", sur_name="Li", first_name="Na", affiliation="Oslo"),
        request(4, "author", sur_name="Li", first_name="Na"),
        request(5, "keyword", keyword="cell", tag="NN"),
        request(6, "keyword", keyword="GENE", tag="nn"),
        request(7, "author_text", search_text="li, LI"),
        request(8, "keyword_text", search_text=" CE "),
        request(9, "title_text", search_text="cell"),
    ],
    "parsed_articles": [
        (1, "p1", "", "", "A", "2020", None, [["Li"], ["Wu"]]),
        (2, "p1", "", "", "B", "2020"),
        (3, "p2", "", "", "C", None),
        (4, "p3", "", "", "D", "2020"),
    ],
    "graphson_lines": [
        (line_id, "dump", json.dumps(vertex))
        for line_id, vertex in enumerate(GRAPHSON_DUMP, 1)
    ],
}

# IDF weights for 'cell' (in four of five articles) and 'gene' (in three of five).
CELL, GENE = 1 + log(5 / 4), 1 + log(5 / 3)

EXPECTED = {
    "article_lookup": [(1, 2, 3, "Gene", "2020"), (2, 0, None, None, None)],
    "author_lookup": [(3, [1, 3], [1, 2]), (4, [], [])],
    "keyword_lookup": [(5, 1, 1, 4, 1), (6, 0, None, 0, None)],
    "author_search": [(7, 1, 1, 1, 3), (7, 2, 3, 1, 3), (7, 3, 2, 0, 3)],
    "keyword_search": [
        (5, 1, 1, "cell", "NN", 2),
        (5, 2, 5, "cell wall", "NN", 2),
        (6, 1, 3, "gene", "NN", 1),
    ],
    "article_index_search": [
        (1, 1, 3, 1, 2),
        (1, 2, 4, 1, 2),
        (9, 1, 2, 0, 2),
        (9, 2, 1, 0, 2),
    ],
    "keyword_prefix_search": [
        (8, 1, 1, "cell", "NN", 4, 3),
        (8, 2, 2, "Cell", "NNP", 1, 3),
        (8, 3, 5, "cell wall", "NN", 0, 3),
    ],
    "expert_search": [
        (5, 1, 1, 2),
        (5, 2, 2, 2),
        (5, 3, 3, 1),
        (6, 1, 2, 2),
        (6, 2, 1, 1),
        (6, 3, 3, 1),
    ],
    "author_productivity": [
        (1, 1, 1, 0, 0.5, 2019, 2019),
        (2, 2, 1, 1, 1.0, 2019, 2020),
        (3, 1, 0, 1, 0.5, 2020, 2020),
    ],
    "affiliation_collaboration": [("Li Lab", "Oslo", 2, 2019, 2020)],
    "top_articles_per_keyword": [
        *[(1, 1, 4, "Gene again", 4, 4), (1, 2, 3, "Gene", 3, 4)],
        *[(1, 3, 2, "Cell", 2, 4), (1, 4, 1, "Cell wall", 1, 4)],
        *[
            (3, 1, 1, "Cell wall", 1, 3),
            (3, 2, 2, "Cell", 1, 3),
            (3, 3, 3, "Gene", 1, 3),
        ],
    ],
    "keyword_trends": [
        ("cell", 2019, 1, 1.0),
        ("cell", 2020, 3, 1.0),
        ("gene", 2019, 1, 1.0),
        ("gene", 2020, 2, 2 / 3),
    ],
    "emerging_keywords": [(2020, 1, "cell", 3, 1, 2.0)],
    "keyword_tfidf": [
        *[(n, 1, n, 4, n * CELL, n * CELL / hypot(n * CELL, GENE)) for n in (1, 2, 3)],
        *[(n, 3, 1, 3, GENE, GENE / hypot(n * CELL, GENE)) for n in (1, 2, 3)],
        (4, 1, 4, 4, 4 * CELL, 1.0),
        (9, 2, 2, 1, 2 * (1 + log(5)), 1.0),
    ],
    "keyword_cooccurrence": [(1, 3, 3, 1.25)],
    "degree_distribution": [
        ("wrote", "author", 1, 3),
        ("wrote", "author", 2, 1),
        *[("wrote", "article", degree, n) for degree, n in [(0, 2), (1, 1), (2, 2)]],
        *[
            ("present_in", "keyword", degree, n)
            for degree, n in [(0, 2), (1, 1), (3, 1), (4, 1)]
        ],
        *[("present_in", "article", degree, n) for degree, n in [(1, 2), (2, 3)]],
    ],
    "author_order_audit": [(2, 2, 0, 0, 1, 0), (9, 1, 1, 0, 0, 0)],
    "article_key_fanout": [(1, 1, 2, 2, 2, 4), (2, 1, 2, 1, 1, 2), (3, 0, 1, 1, 0, 1)],
    "label_conformance": [
        (5, "x-1", "vertex_label", 1),
        (5, "x-1", "edge_label", 2),
        (5, "x-1", "endpoint_label", 1),
    ],
    "graphson_edge_symmetry": [
        ("author-1", "wrote", "art-1", "weight_differs"),
        ("kw-1", "present_in", "art-1", "in_only"),
        ("x-1", "wrote", "art-2", "out_only"),
        ("x-1", "cites", "art-2", "out_only"),
    ],
    "graphson_property_list": [
        (1, "art-1", "article", "pmid", 1, 0, "p1", False),
        (1, "art-1", "article", "full_title", 1, 1, "Another title", False),
        (2, "art-2", "article", "pmid", 1, 0, "p2", False),
        (2, "art-2", "article", "full_title", 1, 1, "Cell", False),
        (2, "art-2", "article", "publication_year", 1, 2, "2020", False),
        (3, "art-3", "article", "pmid", 1, 0, "p7", True),
        (3, "art-3", "article", "pmid", 2, 0, "p8", True),
    ],
    "dump_store_reconcile": [
        ("p1", "", "", 1, 1, "differs"),
        ("p2", "", "", 1, 1, "same"),
        ("p3", "", "", 0, 2, "store_only"),
        ("p7", "", "", 1, 0, "dump_only"),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("tiny")
    for table_name, rows in TABLES.items():
        write_table(directory / f"{table_name}.parquet", table_name, rows)
    return str(directory)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, tiny_dir, name):
    assert_rows_equal(all_queries()[name](spark, tiny_dir), EXPECTED[name])
