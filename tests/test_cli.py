"""End-to-end CLI tests covering the graph lifecycle. All articles are synthetic."""

import json

import pytest

from foliograph.cli import main
from foliograph.sources.store import Store
from foliograph.sources.tables import Graph
from tests.support import (
    make_article_xml,
    assert_rows_equal,
    at,
    read_text_lines,
    write_files,
    write_table,
)


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_graph_lifecycle_from_xml_ingestion_to_graphson_export(spark, tmp_path):
    build_store, data_store, results_store = (
        Store(spark, tmp_path / name) for name in ("built", "data", "results")
    )
    li, wu = ("Li", "Na", "Lab"), ("Wu", "Bo", "Unit")
    initial_files = {
        "a/1.nxml": make_article_xml(
            "1", "Cells", "the cell and the cell wall", [li, wu]
        ),
        "b/2.nxml": make_article_xml("2", "Genes", "a gene", [wu]),
        "b/3.nxml": b"<article>",
    }
    run(
        "pack",
        write_files(tmp_path / "first", initial_files),
        tmp_path / "first.archive",
    )
    run("build", tmp_path / "first.archive", build_store.root)
    run("audit", build_store.location("graph"), results_store.root)
    assert results_store.read("audit_report").first()[:6] == (0, 0, 0, 0, 0, 3)
    run("load", build_store.location("graph"), data_store.root)
    run("index", data_store.root)

    update_files = {
        "2.nxml": make_article_xml("2", "Genomes", "a genome", [wu]),
        "4.nxml": make_article_xml("4", "New", "cell", [li]),
    }
    run(
        "pack",
        write_files(tmp_path / "second", update_files),
        tmp_path / "second.archive",
    )
    run("parse", tmp_path / "second.archive", tmp_path / "delivery")
    run("update", tmp_path / "delivery", data_store.root)
    edge = {
        "sur_name": "Wu",
        "first_name": "Bo",
        "affiliation": "Unit",
        "pmid": "4",
        "priority": 2,
    }
    run(
        "deposit-edges",
        write_files(tmp_path / "edges", {"new.json": json.dumps([edge]).encode()}),
        data_store.root,
    )

    articles_df = data_store.read("article_vertices")
    run("query", "article_bylines", data_store.root, results_store.root)
    bylines_df = (
        results_store.read("article_bylines")
        .join(articles_df, "article_id")
        .select("full_title", "byline")
    )
    assert_rows_equal(
        bylines_df,
        [("Cells", "Li, Na; Wu, Bo"), ("Genomes", "Wu, Bo"), ("New", "Li, Na; Wu, Bo")],
    )
    run("query", "top_keywords_per_article", data_store.root, results_store.root)
    keywords_df = (
        results_store.read("top_keywords_per_article")
        .join(articles_df, "article_id")
        .select("pmid", "keyword")
    )
    assert_rows_equal(
        keywords_df, [("1", "cell"), ("1", "wall"), ("2", "genome"), ("4", "cell")]
    )

    request = {"request_id": 1, "kind": "title_text", "search_text": "genomes"}
    write_table(
        tmp_path / "requests" / "lookup_requests.parquet", "lookup_requests", [request]
    )
    run("search", tmp_path / "requests", data_store.root, results_store.root)
    assert_rows_equal(
        results_store.read("title_hits").select("request_id", "full_title"),
        [(1, "Genomes")],
    )

    run("export", data_store.root, results_store.root)
    assert len(read_text_lines(results_store.location("graphson_merged"))) == 3 + 2 + 4

    withdrawal = {"request_id": 1, "kind": "article", "pmid": "2"}
    write_table(
        tmp_path / "withdrawals" / "lookup_requests.parquet",
        "lookup_requests",
        [withdrawal],
    )
    run("withdraw", tmp_path / "withdrawals", data_store.root)
    run("search", tmp_path / "requests", data_store.root, results_store.root)
    assert results_store.read("article_hits").isEmpty()


@pytest.mark.parametrize("route", ["load", "build-tables", "watch", "update"])
def test_all_ingestion_routes_produce_same_graph(spark, tmp_path, route):
    files = {
        "1.nxml": make_article_xml(
            "1",
            "Cells",
            "the cell and the cell wall",
            [("Li", "Na", "Rome"), ("Wu", "Bo", "")],
        ),
        "2.nxml": make_article_xml("2", "Walls", "wall", [("Li", "Na", "")]),
        "3.nxml": make_article_xml("3", "Genes", "", [("Li", "Na", "Oslo")]),
    }
    archive_path, delivery_dir, build_dir, graph_dir = (
        tmp_path / name for name in ("archive", "delivery", "built", "data")
    )
    file_rows = [(i, *file, at(0)) for i, file in enumerate(files.items())]
    write_table(tmp_path / "feed" / "1.parquet", "article_files", file_rows)
    run("pack", write_files(tmp_path / "in", files), archive_path)
    run("parse", archive_path, delivery_dir)
    stream_dir = tmp_path / "watched"
    commands_by_route = {
        "load": [
            ("build", archive_path, build_dir, "--items-per-line", "1"),
            ("load", build_dir / "graph" / "v00001", graph_dir),
        ],
        "build-tables": [
            ("build-tables", delivery_dir, build_dir),
            ("load-tables", build_dir, graph_dir),
        ],
        "watch": [
            ("watch", tmp_path / "feed", stream_dir),
            ("snapshot", stream_dir, build_dir),
            ("load-tables", build_dir, graph_dir),
        ],
        "update": [("init", graph_dir), ("update", delivery_dir, graph_dir)],
    }
    for command in commands_by_route[route]:
        run(*command)

    graph = Graph.read(spark, str(graph_dir))
    authorship_df = graph.wrote.join(graph.authors, "author_id").join(
        graph.articles, "article_id"
    )
    expected = [
        ("1", "Li", "Oslo", 1),
        ("1", "Wu", "", 2),
        ("2", "Li", "Oslo", 1),
        ("3", "Li", "Oslo", 1),
    ]
    assert_rows_equal(
        authorship_df.select("pmid", "sur_name", "affiliation", "priority"), expected
    )
    further_affiliations_df = graph.further_affiliations.join(
        graph.authors, ["author_id", "sur_name"], "left_semi"
    )
    assert_rows_equal(
        further_affiliations_df.select("sur_name", "affiliation"),
        [("Li", ""), ("Li", "Rome")],
    )
    article_keywords_df = graph.present_in.join(graph.keywords, "keyword_id").join(
        graph.articles, "article_id"
    )
    expected = [("1", "cell", 2), ("1", "wall", 1), ("2", "wall", 1), ("3", "", 0)]
    assert_rows_equal(
        article_keywords_df.select("pmid", "keyword", "term_count"), expected
    )

    if route == "load":
        run("update", delivery_dir, graph_dir)
        updated_graph = Graph.read(spark, str(graph_dir))
        for table in (
            "articles",
            "authors",
            "further_affiliations",
            "keywords",
            "wrote",
            "present_in",
        ):
            assert_rows_equal(getattr(updated_graph, table), getattr(graph, table))


def test_init_refuses_to_overwrite_existing_graph(spark, tmp_path):
    write_table(tmp_path / "author_vertices.parquet", "author_vertices", [(1, "Li")])
    with pytest.raises(SystemExit, match="already is a graph"):
        run("init", tmp_path)


def test_invalid_arguments_exit_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="Path does not exist"):
        run("audit", tmp_path / "absent", tmp_path)
    run("init", tmp_path)
    with pytest.raises(SystemExit, match="at least 1"):
        run("export", tmp_path, tmp_path, "--items-per-line", "0")


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    assert "Search article titles" in capsys.readouterr().out


def test_trained_tagger_creates_separate_keyword_per_pos_tag(spark, tmp_path, store):
    sentences = [[("the", "DT"), ("test", "NN")], [("we", "PRP"), ("test", "VB")]] * 5
    rows = [
        (sentence_id, sentence_id < 2, tokens)
        for sentence_id, tokens in enumerate(sentences)
    ]
    write_table(tmp_path / "tagged_sentences.parquet", "tagged_sentences", rows)
    record = {"record_id": 1, "abstract": "We test. The test."}
    write_table(tmp_path / "parsed_articles.parquet", "parsed_articles", [record])

    run("train-tagger", tmp_path, tmp_path / "model")
    run("build-tables", tmp_path, store.root, "--tagger", tmp_path / "model")
    assert_rows_equal(
        store.read("keyword_vertices").select("keyword", "tag"),
        [("test", "NN"), ("test", "VB")],
    )


def test_options_are_converted_to_declared_types(spark, tmp_path, store):
    run(
        "pack",
        write_files(tmp_path / "in", {"1.xml": make_article_xml("1")}),
        tmp_path / "archive",
        "--name-pattern",
        "*",
    )
    run("sample", tmp_path / "archive", store.root, "--fraction", "1", "--seed", "3")
    assert dict(store.read("sample_report").collect())["article"] == 1


def test_unknown_query_error_lists_available_queries(spark, tmp_path):
    with pytest.raises(SystemExit, match="title_search"):
        run("query", "nothing", tmp_path, tmp_path)
