"""Tests for reading, auditing, repairing, loading and writing GraphSON. The malformed dump is synthetic."""

import json

import pytest

from foliograph.graphson import prune, queries, sql, writer
from foliograph.graphson.audit import audit_edges
from foliograph.graphson.conformance import quarantine_bad_properties
from foliograph.graphson.load import load_dump, vertex_summary
from foliograph.graphson.prune import prune_keywords, repair_dump
from foliograph.graphson.reader import parse_lines, read_dump, vertex_lines
from foliograph.graphson.totals import read_vertex_sizes
from foliograph.schema import EDGE_KINDS, VERTEX_KINDS
from foliograph.sources.tables import Graph, read_table
from tests import plain
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    make_graph,
    make_sql_query_params,
    read_text_lines,
    write_files,
)


def line(
    vertex_id: str, label: str, targets: dict | None = None, **properties: str
) -> str:
    """Build a GraphSON vertex line with out-edges given as {target: weight}."""
    edge_label, weight_name = (
        ("wrote", "priority") if label == "author" else ("present_in", "count")
    )
    edges = [
        {"inV": target, "properties": {weight_name: weight}}
        for target, weight in (targets or {}).items()
    ]
    vertex_properties = {
        name: [{"id": i, "value": value}]
        for i, (name, value) in enumerate(properties.items())
    }
    return json.dumps(
        {
            "id": vertex_id,
            "label": label,
            "outE": {edge_label: edges},
            "properties": vertex_properties,
        }
    )


VALID_LINES = [
    line("art-2", "article", pmid="1", full_title="Two"),
    line("art-1", "article", pmid="1", full_title="One"),
    line("art-0", "article", pmid="0"),
    line("author-0", "author", {"art-9": "1", "art-0": 2}, sur_name="Li"),
    line("keyword-0", "keyword", {"art-0": "3", "art-1": "many"}, keyword="cell"),
]
DANGLING_KEYWORD_LINES = [
    line("keyword-1", "keyword", {"art-1": 1}, keyword="gene"),
    line("keyword-1", "keyword", {"art-8": 1}, keyword="ignored"),
]
REJECTED_LINES = [line("journal-0", "journal"), "WARN retry", "", VALID_LINES[0][:-1]]


@pytest.fixture
def dump(spark, tmp_path):
    files = {
        "a.json": "\n".join(VALID_LINES).encode(),
        "more/b.json": "\n".join(DANGLING_KEYWORD_LINES + REJECTED_LINES).encode(),
    }
    return read_dump(spark, write_files(tmp_path / "dump", files))


@pytest.mark.parametrize(("query", "statement"), make_sql_query_params(queries, sql))
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def test_read_dump_preserves_line_order_across_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 500})
    lines = [str(number) for number in range(1_000)]
    files = {"a": "\n".join(lines[:300]).encode(), "b": "\n".join(lines[300:]).encode()}
    ordered_df = read_dump(spark, write_files(tmp_path, files)).orderBy("line_id")
    assert [row.line for row in ordered_df.collect()] == lines


def test_audit_counts_orphan_articles_and_missing_targets(dump, store):
    assert_rows_equal(
        audit_edges(vertex_lines(dump), store), [(2, 1, 1, 1, 1, 3, "art-2", "art-9")]
    )
    assert_rows_equal(store.read("missing_keyword_targets"), [("art-8",)])


def test_audit_of_empty_dump_returns_zero_counts(spark, store):
    audit_df = audit_edges(vertex_lines(make_df(spark, "graphson_lines", [])), store)
    assert_rows_equal(audit_df, [(0, 0, 0, 0, 0, 0, None, None)])


def test_prune_drops_all_dangling_keyword_lines_and_is_idempotent(spark, dump, store):
    pruned_path = prune_keywords(dump, store)
    assert sorted(read_text_lines(pruned_path)) == sorted(VALID_LINES)
    assert sorted(row.line for row in store.read("rejected_lines").collect()) == sorted(
        REJECTED_LINES
    )
    assert sorted(
        read_text_lines(prune_keywords(read_dump(spark, pruned_path), store))
    ) == sorted(VALID_LINES)


def test_repair_dump_is_idempotent(spark, odd_dir, store):
    repair_dump(read_table(spark, odd_dir, "graphson_lines"), store)
    repaired_path = store.location("graphson_repaired")
    plain.assert_edges_listed_at_both_endpoints(read_text_lines(repaired_path))
    assert (
        repair_dump(read_dump(spark, repaired_path), store)
        .filter("n_dropped > 0")
        .isEmpty()
    )
    assert sorted(read_text_lines(store.location("graphson_repaired"))) == sorted(
        read_text_lines(repaired_path)
    )


def test_load_dump_casts_columns_and_records_rejection_reasons(dump, store):
    graph = load_dump(dump, store)
    assert_rows_equal(
        vertex_summary(graph),
        [
            ("art-0", "article", None, 2, 0, 5),
            ("art-1", "article", "One", 1, 0, 1),
            ("art-2", "article", "Two", 0, 0, 0),
            ("author-0", "author", "Li", 0, 1, 2),
            ("keyword-0", "keyword", "cell", 0, 1, 3),
            ("keyword-1", "keyword", "gene", 0, 1, 1),
        ],
    )
    assert (
        dict(graph.wrote.dtypes)["priority"]
        == dict(graph.present_in.dtypes)["term_count"]
        == "int"
    )
    assert_rows_equal(
        store.read("rejected_edges").select("target_id", "reason"),
        [
            ("art-9", "missing_target"),
            ("art-8", "missing_target"),
            ("art-1", "bad_weight"),
        ],
    )
    assert_rows_equal(
        store.read("rejected_lines").select("reason"),
        [("other_label",), *[("unreadable",)] * 3],
    )
    assert_rows_equal(
        store.read("shared_keys"), [("article", "", "1", "", 2, "art-1", "art-2", True)]
    )

    reloaded_graph = load_dump(dump, store)
    for kind in [*VERTEX_KINDS, *EDGE_KINDS]:
        assert_rows_equal(reloaded_graph.table(kind), graph.table(kind))


def test_lines_with_bad_properties_are_quarantined_unchanged(dump, store):
    quarantine_bad_properties(parse_lines(dump), store)
    assert_rows_equal(
        store.read("nonconforming_lines").select("line"), [(VALID_LINES[4],)]
    )


def test_exported_lines_match_graphson_format(spark, store):
    graph = make_graph(
        spark,
        article_vertices=[(1, "7", "", None, 'A "b"\n')],
        author_vertices=[(2, "Li", None, "Lab")],
        keyword_vertices=[(3,)],
        wrote_edges=[(5, 2, 1, 4), (5, 2, 1, 4), (6, 2, 9, 1)],
        present_in_edges=[(5, 3, 1, None)],
    )
    lines = read_text_lines(writer.export_graph(graph, store))
    article, author, keyword = sorted(
        map(json.loads, lines), key=lambda vertex: vertex["id"]
    )
    assert author == {
        "id": "author-2",
        "label": "author",
        "inE": {},
        "outE": {
            "wrote": [{"id": "wrote-5", "inV": "art-1", "properties": {"priority": 4}}]
        },
        "properties": {
            "sur_name": [{"id": 0, "value": "Li"}],
            "affiliations": [{"id": 2, "value": "Lab"}],
        },
    }
    assert keyword["outE"] == {
        "present_in": [{"id": "present_in-5", "inV": "art-1", "properties": {}}]
    }
    assert keyword["properties"] == {}
    assert article["properties"] == {
        "pmid": [{"id": 0, "value": "7"}],
        "pmc": [{"id": 1, "value": ""}],
        "full_title": [{"id": 3, "value": 'A "b"\n'}],
    }
    plain.assert_edges_listed_at_both_endpoints(lines)
    assert list(
        map(
            json.loads,
            read_text_lines(f"{store.location('graphson_by_label')}/label=author"),
        )
    ) == [author]


def test_export_splits_hubs_across_lines_without_losing_edges(spark, odd_dir, store):
    export_path = writer.export_graph(
        Graph.read(spark, odd_dir), store, items_per_line=10
    )
    assert_matches_sql(
        read_vertex_sizes(spark, export_path), odd_dir, sql.GRAPHSON_EXPORT
    )

    lines = read_text_lines(export_path)
    plain.assert_edges_listed_at_both_endpoints(lines)
    assert max(line.count('"inV"') + line.count('"outV"') for line in lines) < 30
    repartitioned_graph = Graph(
        lambda name: read_table(spark, odd_dir, name).repartition(5)
    )
    assert sorted(
        read_text_lines(
            writer.export_graph(repartitioned_graph, store, items_per_line=10)
        )
    ) == sorted(lines)


def test_read_vertex_sizes_raises_on_malformed_line(spark, tmp_path):
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        read_vertex_sizes(
            spark, write_files(tmp_path, {"part-0.txt": VALID_LINES[0][:-1].encode()})
        ).collect()


def test_long_affiliation_list_is_split_across_lines_with_unique_ids(spark):
    affiliations = [f"Lab {number}" for number in range(45)]
    affiliations_df = make_df(
        spark,
        "author_vertices",
        [(1, "Li", "Na", affiliation) for affiliation in affiliations],
    )
    lines = writer.graph_lines(
        make_graph(spark), affiliations_df, items_per_line=10
    ).collect()
    entries = [
        entry
        for row in lines
        for entry in json.loads(row.line)["properties"].get("affiliations", [])
    ]
    assert len(lines) == 5
    assert sorted(entry["value"] for entry in entries) == sorted(affiliations)
    assert len({entry["id"] for entry in entries} - {0, 1}) == len(affiliations)


def test_repair_is_not_published_when_validation_fails(spark, store, monkeypatch):
    lines_df = make_df(
        spark,
        "graphson_lines",
        [(i, "dump", text) for i, text in enumerate(VALID_LINES)],
    )
    monkeypatch.setattr(prune, "to_lines", lambda vertices, edges: lines_df)
    with pytest.raises(RuntimeError, match="dangling or one-sided"):
        repair_dump(lines_df, store)
    assert not store.has("graphson_repaired")
