"""Queries that audit the graph in a data directory or merge the directory's deliveries into a copy of the graph."""

from pyspark.sql import DataFrame, SparkSession

from foliograph.extract.keywords import make_shape_keyword_counter
from foliograph.maintenance.audit import (
    find_author_order_violations,
    find_dangling_edges_and_orphans,
    shared_keys,
)
from foliograph.maintenance.delivery import merge_delivery
from foliograph.maintenance.deposit import import_wrote_edges
from foliograph.maintenance.merge import merge_duplicates
from foliograph.maintenance.refresh import refresh_keyword_edges, refresh_wrote_edges
from foliograph.maintenance.upsert import upsert_articles, upsert_authors
from foliograph.maintenance.withdrawal import withdraw_articles
from foliograph.schema import VERTEX_KINDS
from foliograph.sources.store import Store
from foliograph.sources.tables import Graph, read_table_parallel, read_table


def key_uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate natural keys. These are violations for articles and keywords, and informational for authors."""
    return shared_keys(Graph.read(spark, data_dir), VERTEX_KINDS)


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dangling edge endpoints and orphan vertices."""
    return find_dangling_edges_and_orphans(Graph.read(spark, data_dir))


def author_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report articles whose stored author positions are missing, duplicated or have gaps."""
    return find_author_order_violations(read_table(spark, data_dir, "wrote_edges"))


def article_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the parsed articles into the article vertices and return the action taken for each vertex."""
    records = read_table(spark, data_dir, "parsed_articles")
    return upsert_articles(
        Graph.read(spark, data_dir), records, Store.scratch(spark, "articles")
    )


def author_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new authors from the parsed articles and map every incoming author to an id."""
    records = read_table(spark, data_dir, "parsed_articles")
    return upsert_authors(
        Graph.read(spark, data_dir), records, Store.scratch(spark, "authors")
    )


def wrote_edge_deposit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import exported `wrote` edges missing from the graph and return the outcome for each exported edge."""
    files = read_table_parallel(spark, data_dir, "edge_files")
    return import_wrote_edges(
        Graph.read(spark, data_dir), files, Store.scratch(spark, "deposit")
    )


def keyword_edge_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the keyword edges of redelivered articles and return the diff."""
    records = read_table(spark, data_dir, "parsed_articles")
    count_keywords = make_shape_keyword_counter(
        read_table(spark, data_dir, "stop_words")
    )
    return refresh_keyword_edges(
        Graph.read(spark, data_dir),
        records,
        count_keywords,
        Store.scratch(spark, "refresh"),
    )


def wrote_edge_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the `wrote` edges of redelivered articles and return the diff."""
    records = read_table(spark, data_dir, "parsed_articles")
    return refresh_wrote_edges(
        Graph.read(spark, data_dir), records, Store.scratch(spark, "refresh")
    )


def graph_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the parsed articles with their authors and keywords into the graph, and count the changes."""
    records = read_table(spark, data_dir, "parsed_articles")
    count_keywords = make_shape_keyword_counter(
        read_table(spark, data_dir, "stop_words")
    )
    return merge_delivery(
        Graph.read(spark, data_dir),
        records,
        count_keywords,
        Store.scratch(spark, "delivery"),
    )


def duplicate_vertex_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate articles and keywords and return the remaining edges."""
    return merge_duplicates(Graph.read(spark, data_dir), Store.scratch(spark, "merge"))


def article_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw the requested articles and return the vertices that are deleted or lose edges."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return withdraw_articles(
        Graph.read(spark, data_dir), requests, Store.scratch(spark, "withdrawal")
    )
