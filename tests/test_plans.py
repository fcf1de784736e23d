"""End-to-end tests for the build pipelines. The articles and malformed files written here are synthetic."""

import hashlib
import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from foliograph.extract.keywords import KeywordCounter, make_shape_keyword_counter
from foliograph.functions.keys import KEY_SEPARATOR
from foliograph.functions.text import SUFFIX_TAGS
from foliograph.graphson.reader import read_dump
from foliograph.plans import queries, sql
from foliograph.plans.archive_build import build_from_archive, build_sample
from foliograph.plans.folder_ingest import ingest_folder
from foliograph.plans.staged_build import build_graph, edges_by_natural_key
from foliograph.schema import ID_TRIPLE
from foliograph.sources.archive import write_archive
from foliograph.sources.store import Store
from foliograph.sources.tables import Graph, read_table
from tests import plain
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    read_text_lines,
    to_sorted_tuples,
    write_files,
)


def shape_keywords(spark, data_dir: str) -> KeywordCounter:
    return make_shape_keyword_counter(read_table(spark, data_dir, "stop_words"))


def test_published_graph_matches_reference_implementation(
    spark, data_dir, store, tmp_path
):
    write_archive(
        read_table(spark, data_dir, "article_files"),
        str(tmp_path / "archive"),
        stamped=True,
    )
    result_df = build_from_archive(
        spark, str(tmp_path / "archive"), store.root, shape_keywords(spark, data_dir)
    )
    assert_rows_equal(
        result_df.drop("vertex_id"), plain.expected_build_vertices(data_dir)
    )

    published_lines = sorted(read_text_lines(store.location("graph")))
    assert published_lines == sorted(
        row.line
        for row in read_dump(spark, store.location("graphson_by_label")).collect()
    )
    plain.assert_edges_listed_at_both_endpoints(published_lines)
    unreadable = [
        (file["file_id"], file["reason"])
        for file in plain.parse_delivered_files(data_dir)
        if file["reason"]
    ]
    assert_rows_equal(
        store.read("unreadable_files").select("file_id", "reason"), unreadable
    )

    expected = defaultdict(set)
    for file in plain.get_latest_revisions(plain.get_readable_files(data_dir)).values():
        for sur_name, first_name, _, affiliation in file["authors"] or [
            ("", "", "", "")
        ]:
            expected[sur_name, first_name].add(affiliation)
    authors = [
        vertex["properties"]
        for vertex in map(json.loads, published_lines)
        if vertex["label"] == "author"
    ]
    assert expected == {
        (author["sur_name"][0]["value"], author["first_name"][0]["value"]): {
            entry["value"] for entry in author["affiliations"]
        }
        for author in authors
    }


@pytest.mark.parametrize(("fraction", "seed"), [(0.0, 81), (0.01, 81), (0.3, 7)])
def test_sampled_build_counts_match_reference_implementation(
    spark, medium_dir, store, fraction, seed
):
    files = plain.parse_delivered_files(medium_dir)
    sampled = [
        file
        for file in files
        if int(hashlib.md5(f"{seed}:{file['file_path']}".encode()).hexdigest()[:8], 16)
        < fraction * 2**32
    ]
    readable = [file for file in sampled if not file["reason"]]
    edges = plain.expected_build_edges(readable, plain.stop_words(medium_dir))
    vertices = {edge[1:3] for edge in edges} | {("article", edge[3]) for edge in edges}
    label_counts = Counter(label for label, *_ in [*vertices, *edges])
    expected = {
        "files": len(files),
        "sampled": len(sampled),
        "unreadable": len(sampled) - len(readable),
    }
    expected |= {
        label: label_counts[label]
        for label in ["article", "author", "keyword", "wrote", "present_in"]
    }

    inputs = read_table(spark, medium_dir, "article_files"), shape_keywords(
        spark, medium_dir
    )
    assert_rows_equal(
        build_sample(*inputs, store, fraction, seed), list(expected.items())
    )
    if seed == 81 and fraction:
        assert_rows_equal(
            queries.graph_build_sampled(spark, medium_dir), list(expected.items())
        )
    assert_rows_equal(
        store.read("sampled_files").select("file_id"),
        [(file["file_id"],) for file in sampled],
    )
    assert len(read_text_lines(store.location("sampled_graph"))) == len(vertices)


def test_build_load_update_export_round_trip_is_lossless(spark, data_dir):
    latest_by_key = {
        tuple(file[name] for name in ID_TRIPLE): file
        for file in plain.get_readable_files(data_dir)
    }
    files = [file for article_key, file in latest_by_key.items() if any(article_key)]
    weights = defaultdict(list)
    affiliations = defaultdict(set)
    for _, label, source, article, weight in plain.expected_build_edges(
        files, plain.stop_words(data_dir)
    ):
        weights[label, source].append(weight)
        weights["article", article].append(weight)
    for file in files:
        for sur_name, first_name, _, affiliation in file["authors"] or [
            ("", "", "", "")
        ]:
            affiliations["author", (sur_name, first_name)].add(affiliation)
    expected = [
        (
            label,
            KEY_SEPARATOR.join(key),
            sorted(affiliations[label, key]),
            len(edge_weights),
            sum(edge_weights),
        )
        for (label, key), edge_weights in weights.items()
    ]
    assert_rows_equal(queries.graph_store_roundtrip(spark, data_dir), expected)


def test_resumed_build_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.graph_build_resume(spark, small_dir), small_dir, sql.GRAPH_BUILD_RESUME
    )


def test_build_with_learned_tags_differs_only_in_tags(spark, data_dir):
    def sum_weights_ignoring_tags(edges: list[tuple]) -> dict[tuple, int]:
        weights = defaultdict(int)
        for label, source, article, weight in edges:
            weights[
                label,
                source if label == "wrote" else source.split(KEY_SEPARATOR)[0],
                article,
            ] += weight
        return weights

    edges_df = queries.graph_build_learned_tags(spark, data_dir)
    assert sum_weights_ignoring_tags(
        to_sorted_tuples(edges_df)
    ) == sum_weights_ignoring_tags(
        to_sorted_tuples(run_sql(data_dir, sql.GRAPH_BUILD_RESUME))
    )
    tags_df = edges_df.filter("label = 'present_in' AND weight > 0").select(
        F.substring_index("source_key", KEY_SEPARATOR, -1)
    )
    train_tags_df = (
        read_table(spark, data_dir, "tagged_sentences")
        .filter("NOT held_out")
        .select(F.explode("tokens.tag"))
    )
    assert tags_df.subtract(train_tags_df).isEmpty()
    assert set(to_sorted_tuples(tags_df)) - {
        (tag,) for tag in ["CD", "NNP", "NN", *SUFFIX_TAGS.values()]
    }


def test_restart_skips_completed_stages_and_ignores_partial_writes(
    spark, odd_dir, store
):
    inputs = read_table(spark, odd_dir, "parsed_articles"), shape_keywords(
        spark, odd_dir
    )
    assert build_graph(*inputs, store, stop_after="vertices") == [
        "documents",
        "mentions",
        "vertices",
    ]
    authors_path = store.location("author_vertices")
    write_files(Path(store.next_location("wrote_edges")), {"part-0.parquet": b"torn"})

    restarted_store = Store(spark, store.root)
    assert build_graph(*inputs, restarted_store) == ["edges"]
    assert restarted_store.location("author_vertices") == authors_path
    assert_matches_sql(
        edges_by_natural_key(Graph(restarted_store.read)),
        odd_dir,
        sql.GRAPH_BUILD_RESUME,
    )

    files = sorted(Path(store.root).rglob("*"))
    assert build_graph(*inputs, restarted_store) == []
    assert sorted(Path(store.root).rglob("*")) == files


def test_ingest_folder_distinguishes_authors_by_affiliation(
    spark, data_dir, store, tmp_path
):
    files = plain.parse_delivered_files(data_dir)
    contents = {
        f"week/{file['file_id'] % 3}/{file['file_id']}.nxml": file["content"] or b""
        for file in files
    }
    rows = to_sorted_tuples(
        ingest_folder(
            spark,
            write_files(tmp_path / "in", contents | {"notes.txt": b"x"}),
            store.root,
        )
    )

    readable = [file for file in files if not file["reason"]]
    assert_rows_equal([row[:7] for row in rows], plain.expected_ingest_edges(readable))
    for key_slice, id_index in [(slice(3, 6), 7), (slice(0, 3), 8)]:
        key_id_pairs = {(row[key_slice], row[id_index]) for row in rows}
        assert (
            len(key_id_pairs)
            == len(dict(key_id_pairs))
            == len({row[id_index] for row in rows})
        )
    articles = {("article", *[file[name] for name in ID_TRIPLE]) for file in readable}
    assert_rows_equal(store.read("article_vertices").drop("article_id"), list(articles))
    assert_rows_equal(
        store.read("author_vertices").select("label").distinct(), [("author",)]
    )
    assert store.read("unreadable_files").count() == len(files) - len(readable)
