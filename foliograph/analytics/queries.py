"""Analytics queries over the graph stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliograph.analytics import adjacency, authors, keywords, related, sizing
from foliograph.schema import PRESENT_IN, WROTE
from foliograph.sources.store import Store
from foliograph.sources.tables import Graph, read_table_parallel, read_table


def author_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each author's articles by author position, chunked to bound row size for hub vertices."""
    order = [F.asc_nulls_last("priority"), "article_id"]
    return adjacency.chunked_out_edges(Graph.read(spark, data_dir), WROTE, order)


def keyword_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each keyword's articles with term counts, chunked to bound row size for hub vertices."""
    order = ["article_id", F.asc_nulls_last("term_count")]
    return adjacency.chunked_out_edges(Graph.read(spark, data_dir), PRESENT_IN, order)


def article_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each article's incoming author and keyword edges in the compact 'id-value' encoding."""
    return adjacency.compact_in_edges(Graph.read(spark, data_dir))


def article_adjacency_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the compact article adjacency lists and decode them back into typed edges."""
    encoded = Store.scratch(spark, "adjacency").write(
        "article_adjacency", article_adjacency(spark, data_dir)
    )
    return adjacency.expand_in_edges(encoded)


def article_bylines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each article's byline from its `wrote` edges."""
    return authors.build_bylines(Graph.read(spark, data_dir))


def author_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's article count, first/last authorships, fractional credit and active years."""
    return authors.compute_author_productivity(Graph.read(spark, data_dir))


def author_keyword_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's top five keywords by article count."""
    return authors.keyword_profiles(Graph.read(spark, data_dir))


def affiliation_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and year range of co-authored articles for each affiliation pair."""
    return authors.affiliation_pairs(Graph.read(spark, data_dir))


def top_keywords_per_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's three most frequent keywords."""
    return keywords.top_keywords(Graph.read(spark, data_dir))


def top_articles_per_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's top ten articles by term count."""
    return keywords.top_articles(Graph.read(spark, data_dir))


def keyword_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of articles containing each keyword, per publication year."""
    return keywords.trends(Graph.read(spark, data_dir))


def emerging_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top twenty keywords by year-over-year growth."""
    return keywords.fastest_growing_terms(Graph.read(spark, data_dir))


def keyword_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each keyword edge."""
    return keywords.tfidf_weights(Graph.read(spark, data_dir))


def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyword pairs that co-occur in at least three articles, with their lift."""
    return keywords.cooccurrence(Graph.read(spark, data_dir))


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article pairs whose keyword sets have high Jaccard similarity."""
    return related.related_pairs(Graph.read(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices by degree for each edge label and vertex label."""
    return sizing.degree_histogram(Graph.read(spark, data_dir))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate degree quantiles for sizing exports and partitions."""
    return sizing.degree_quantiles(Graph.read(spark, data_dir))


def approx_hub_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hub authors and keywords estimated to account for a large share of edge rows."""
    return sizing.hub_vertices(Graph.read(spark, data_dir))


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the author and keyword vertex counts of a graph built from the parsed articles."""
    records = read_table_parallel(spark, data_dir, "parsed_articles")
    return sizing.estimate_build_size(
        records, read_table(spark, data_dir, "stop_words")
    )
