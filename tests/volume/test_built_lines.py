"""Tests for writing and loading a build's GraphSON. The articles and dump lines are synthetic."""

import json

import pyarrow.parquet as pq

from foliograph.extract.keywords import make_shape_keyword_counter
from foliograph.graphson.load import resolve_dump
from foliograph.graphson.reader import parse_lines
from foliograph.graphson.writer import graph_lines
from foliograph.plans.archive_build import assemble_graph
from foliograph.sources.scratch import materialize
from tests.support import assert_rows_equal, make_df, to_sorted_tuples


def test_built_flag_reduces_shuffle_without_changing_output(
    spark, store, shuffled_bytes
):
    abstracts = [
        " ".join(f"w{(i * 7 + word_index) % 300}" for word_index in range(40))
        for i in range(300)
    ]
    rows = [
        {
            "record_id": i,
            "pmid": str(i),
            "abstract": text,
            "author_list": [["Li", "Na", "a"]],
        }
        for i, text in enumerate(abstracts)
    ]
    count_keywords = make_shape_keyword_counter(
        make_df(spark, "stop_words", [("the",)])
    )
    assembled = assemble_graph(
        make_df(spark, "parsed_articles", rows), spark.range(0), count_keywords, store
    )
    outputs = []
    baseline_bytes, optimized_bytes = (
        shuffled_bytes(
            lambda built=built: outputs.append(
                to_sorted_tuples(graph_lines(*assembled, 25, built=built))
            )
        )
        for built in (False, True)
    )
    assert outputs[0] == outputs[1]
    assert optimized_bytes < 0.7 * baseline_bytes


def test_edge_source_label_comes_from_resolved_vertex_not_dump_line(spark):
    vertices = [
        {"id": "art-1", "label": "article"},
        {"id": "x", "label": "keyword"},
        {
            "id": "x",
            "label": "author",
            "outE": {"wrote": [{"inV": "art-1"}], "present_in": [{"inV": "art-1"}]},
        },
        {"id": "x", "label": "keyword", "outE": {"present_in": [{"inV": "art-1"}]}},
    ]
    lines = make_df(
        spark,
        "graphson_lines",
        [(i, "dump", json.dumps(vertex)) for i, vertex in enumerate(vertices)],
    )
    edges = resolve_dump(parse_lines(lines))[1]
    assert_rows_equal(
        edges.select("edge_label", "fault"),
        [("wrote", "wrong_source"), ("present_in", None)],
    )


def test_saved_tables_use_zstd_to_compress_hex_ids(spark, store):
    ids = spark.range(100, numPartitions=1).selectExpr("md5(string(id)) AS id")
    for saved_df in (materialize(ids), store.write("ids", ids)):
        assert (
            pq.read_metadata(saved_df.inputFiles()[0])
            .row_group(0)
            .column(0)
            .compression
            == "ZSTD"
        )
