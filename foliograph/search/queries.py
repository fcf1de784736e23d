"""Entry points that run the lookup and search requests in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foliograph.extract.keywords import make_shape_keyword_counter
from foliograph.maintenance.delivery import merge_delivery
from foliograph.operators.parallel import run_concurrently
from foliograph.search.fulltext import (
    search_articles,
    search_authors,
    search_keywords,
    search_titles,
)
from foliograph.search.index import (
    SearchIndex,
    build_index_entries,
    compute_term_statistics,
)
from foliograph.search.lookup import look_up_articles, look_up_authors, look_up_keywords
from foliograph.search.suggest import autocomplete_keywords, find_experts
from foliograph.sources.store import Store
from foliograph.sources.tables import Graph, read_table


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests")


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the index entries stored in `data_dir`, or build them from its vertices if no index exists."""
    index = SearchIndex(Store(spark, data_dir))
    return (
        index.entries()
        if index.exists()
        else build_index_entries(Graph.read(spark, data_dir))
    )


def search_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the full-text index of articles, authors and keywords, and return its term statistics."""
    return compute_term_statistics(
        SearchIndex(Store.scratch(spark, "index")).build(Graph.read(spark, data_dir))
    )


def search_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the stored graph, merge in the parsed articles, refresh the index and return the changed terms."""
    graph = Graph.read(spark, data_dir)
    store = Store.scratch(spark, "index")
    records = read_table(spark, data_dir, "parsed_articles")
    count_keywords = make_shape_keyword_counter(
        read_table(spark, data_dir, "stop_words")
    )
    index = SearchIndex(store)
    run_concurrently(
        spark,
        [
            partial(index.build, graph),
            partial(merge_delivery, graph, records, count_keywords, store),
        ],
    )
    return index.refresh(graph.updated_by(store))


def article_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the index and search it by article id and title, returning each request's hit count and top ten hits."""
    entries = SearchIndex(Store.scratch(spark, "index")).build(
        Graph.read(spark, data_dir)
    )
    return search_articles(entries, _read_requests(spark, data_dir))


def article_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up stored articles by (pmid, pmc, doi)."""
    return look_up_articles(
        Graph.read(spark, data_dir), _read_requests(spark, data_dir)
    )


def author_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up author vertices and their articles by name and affiliation."""
    return look_up_authors(Graph.read(spark, data_dir), _read_requests(spark, data_dir))


def keyword_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up keyword vertices and their article counts by keyword and tag."""
    return look_up_keywords(
        Graph.read(spark, data_dir), _read_requests(spark, data_dir)
    )


def title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search article titles: each request's number of hits and the ten closest."""
    return search_titles(
        Graph.read(spark, data_dir),
        _entries(spark, data_dir),
        _read_requests(spark, data_dir),
    )


def author_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search author names and affiliations, returning each request's hit count and top ten hits."""
    return search_authors(_entries(spark, data_dir), _read_requests(spark, data_dir))


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search keywords and tags, ignoring case and spacing, and return each request's hit count and top ten hits."""
    return search_keywords(
        Graph.read(spark, data_dir),
        _entries(spark, data_dir),
        _read_requests(spark, data_dir),
    )


def keyword_prefix_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most used keywords that start with each requested prefix."""
    return autocomplete_keywords(
        Graph.read(spark, data_dir), _read_requests(spark, data_dir)
    )


def expert_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five authors with the most articles on each requested keyword."""
    return find_experts(Graph.read(spark, data_dir), _read_requests(spark, data_dir))
