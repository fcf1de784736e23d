"""Batched exact lookups by natural key.

Null is treated as '' on both sides of the join, not as a wildcard. Keys are deduplicated, so each is
looked up once however many requests contain it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.functions.values import any_non_empty, coalesce_empty_array
from foliograph.operators.joins import join_aggregate
from foliograph.schema import (
    ARTICLE,
    AUTHOR,
    AUTHOR_NAME,
    ID_TRIPLE,
    KEYWORD,
    PRESENT_IN,
    WROTE,
    EdgeKind,
    VertexKind,
)
from foliograph.sources.scratch import materialize
from foliograph.sources.tables import Graph


def look_up_articles(graph: Graph, requests: DataFrame) -> DataFrame:
    """Match each 'article' request on its id triple, returning the match count and the vertex with the lowest id."""
    request_keys, matches = _match(graph, requests, ARTICLE, ID_TRIPLE)
    key_results = matches.groupBy(ARTICLE.key).agg(
        F.count("*").alias("n_vertices"),
        F.min(F.struct("article_id", "full_title", "publication_year")).alias("lowest"),
    )
    results = join_aggregate(request_keys, key_results, ARTICLE.key, "left").fillna(
        0, ["n_vertices"]
    )
    return results.select("request_id", "n_vertices", "lowest.*")


def look_up_authors(graph: Graph, requests: DataFrame) -> DataFrame:
    """Return the ids of the matching authors and of their stored articles for each 'author' request."""
    request_keys, matches = _match(graph, requests, AUTHOR, AUTHOR_NAME)
    edges = _edges_to_stored_articles(graph, WROTE, matches)

    def collect_ids(df: DataFrame, id_column: str) -> DataFrame:
        ids = df.select(*AUTHOR.key, id_column).distinct()
        return ids.groupBy(AUTHOR.key).agg(
            F.sort_array(F.collect_list(id_column)).alias(f"{id_column}s")
        )

    key_results = collect_ids(matches, "author_id").join(
        collect_ids(edges, "article_id"), AUTHOR.key, "left"
    )
    return join_aggregate(request_keys, key_results, AUTHOR.key, "left").select(
        "request_id",
        *[
            coalesce_empty_array(name).alias(name)
            for name in ("author_ids", "article_ids")
        ],
    )


def look_up_keywords(graph: Graph, requests: DataFrame) -> DataFrame:
    """Count the matching vertices and the stored articles they appear in for each 'keyword' request."""
    request_keys, matches = _match(graph, requests, KEYWORD, ["keyword"])
    vertex_stats = matches.groupBy(KEYWORD.key).agg(
        F.count("*").alias("n_vertices"), F.min("keyword_id").alias("keyword_id")
    )
    edges = _edges_to_stored_articles(graph, PRESENT_IN, matches)
    article_stats = edges.groupBy(KEYWORD.key).agg(
        F.count_distinct("article_id").alias("n_articles"),
        F.min("article_id").alias("first_article_id"),
    )
    results = join_aggregate(
        request_keys,
        vertex_stats.join(article_stats, KEYWORD.key, "left"),
        KEYWORD.key,
        "left",
    )
    return results.drop(*KEYWORD.key).fillna(0, ["n_vertices", "n_articles"])


def _match(
    graph: Graph, requests: DataFrame, kind: VertexKind, identifying_columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the requests of the given kind and the vertices that match them.

    A key whose `identifying_columns` are all empty matches nothing.
    """
    request_keys = (
        requests.filter(F.col("kind") == kind.label)
        .select("request_id", *kind.key)
        .fillna("")
    )
    keys = (
        request_keys.select(kind.key)
        .filter(any_non_empty(identifying_columns))
        .distinct()
    )
    vertices = graph.author_keys() if kind is AUTHOR else graph.table(kind)
    # Materialize the matches so that Spark knows their size and can join them without shuffling the edge table.
    return request_keys, materialize(
        join_aggregate(vertices.fillna("", kind.key), keys, kind.key, "left_semi")
    )


def _edges_to_stored_articles(
    graph: Graph, kind: EdgeKind, sources: DataFrame
) -> DataFrame:
    # Use an inner join: Spark would push a semi-join with the articles down and run it against all edges.
    return (
        graph.table(kind)
        .join(sources, kind.source.id)
        .join(graph.articles.select(ARTICLE.id), ARTICLE.id)
    )
