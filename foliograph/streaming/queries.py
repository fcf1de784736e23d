"""Streaming queries that process all available data in a data directory and then stop."""

from pyspark.sql import DataFrame, SparkSession

from foliograph.sources.store import Store
from foliograph.sources.tables import Graph, read_table
from foliograph.streaming.articles import AuthorTotals, DailyKeywords
from foliograph.streaming.edges import DanglingEdgeMonitor, EdgeArticleMatcher
from foliograph.streaming.runtime import read_table_stream


def stream_author_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals and the current affiliation for each author in the parsed articles."""
    job = AuthorTotals(Store.scratch(spark, "author-totals"))
    job.start(read_table_stream(spark, data_dir, "parsed_articles")).awaitTermination()
    return job.result()


def stream_daily_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten keywords by document frequency; late abstracts count towards their event date."""
    job = DailyKeywords(Store.scratch(spark, "daily-keywords"))
    stop_words = read_table(spark, data_dir, "stop_words")
    job.start(
        read_table_stream(spark, data_dir, "parsed_articles"), stop_words
    ).awaitTermination()
    return job.result()


def stream_edge_article_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `wrote` edges loaded within an hour of their article, with the lag between the two."""
    job = EdgeArticleMatcher(Store.scratch(spark, "edge-match"))
    edges, articles = (
        read_table_stream(spark, data_dir, table)
        for table in ("wrote_edges", "article_vertices")
    )
    job.start(edges, articles).awaitTermination()
    return job.result()


def stream_dangling_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly data quality counts for keyword edges, covering duplicates and missing vertices."""
    job = DanglingEdgeMonitor(Store.scratch(spark, "edge-health"))
    job.start(
        read_table_stream(spark, data_dir, "present_in_edges"),
        Graph.read(spark, data_dir),
    ).awaitTermination()
    return job.result()
