"""Delete withdrawn articles from the stored graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.functions.values import any_non_empty
from foliograph.operators.joins import join_aggregate
from foliograph.operators.unions import union_all
from foliograph.schema import (
    ARTICLE,
    AUTHOR,
    EDGE_KINDS,
    FURTHER_AFFILIATIONS,
    ID_TRIPLE,
    EdgeKind,
    VertexKind,
)
from foliograph.sources.scratch import materialize, materialize_all
from foliograph.sources.store import Store
from foliograph.sources.tables import Graph


def withdraw_articles(graph: Graph, requests: DataFrame, store: Store) -> DataFrame:
    """Delete the articles matching 'article' requests, their edges, and any authors and keywords orphaned as a result.

    Writes the graph's tables, `withdrawal_report`, and `unmatched_requests`, which includes blank triples.
    Returns (label, vertex_id, n_lost, n_left, removed) for each stored vertex that is deleted or loses an edge.
    """
    article_requests = (
        requests.filter(F.col("kind") == ARTICLE.label)
        .select("request_id", *ID_TRIPLE)
        .fillna("")
    )
    requested_keys = (
        article_requests.filter(any_non_empty(ID_TRIPLE)).select(ID_TRIPLE).distinct()
    )
    stored_articles = graph.articles.select(ARTICLE.id, *ID_TRIPLE).fillna("")
    withdrawn = materialize(
        join_aggregate(stored_articles, requested_keys, ID_TRIPLE, "left_semi")
    )
    removed_edges_by_kind = materialize_all(
        *[
            _edges(graph, kind).join(withdrawn, ARTICLE.id, "left_semi")
            for kind in EDGE_KINDS
        ]
    )

    removal_counts = (
        union_all(removed_edges_by_kind)
        .groupBy(ARTICLE.id)
        .agg(F.count("*").alias("n_lost"))
    )
    article_report = withdrawn.join(removal_counts, ARTICLE.id, "left")
    article_report = article_report.selectExpr(
        "'article' AS label", "article_id AS vertex_id", "n_lost"
    )
    source_reports = [
        _count_source_edge_removals(graph, kind, edges, withdrawn)
        for kind, edges in zip(EDGE_KINDS, removed_edges_by_kind, strict=True)
    ]
    reports = {
        "withdrawal_report": union_all([article_report, *source_reports])
        .fillna(0)
        .withColumn("removed", F.col("n_left") == 0),
        "unmatched_requests": article_requests.join(withdrawn, ID_TRIPLE, "left_anti"),
    }
    report = store.write_all(reports)["withdrawal_report"]

    def exclude_removed(df: DataFrame, kind: VertexKind) -> DataFrame:
        removed_vertices = report.filter(
            F.col("removed") & (F.col("label") == kind.label)
        )
        return df.join(
            removed_vertices, df[kind.id] == removed_vertices["vertex_id"], "left_anti"
        )

    # This write order lets an interrupted run be completed by rerunning it on `graph.updated_by(store)`.
    if graph.further_affiliations is not None:
        store.write(
            FURTHER_AFFILIATIONS, exclude_removed(graph.further_affiliations, AUTHOR)
        )
    store.write_all(
        {
            kind.source.table: exclude_removed(graph.table(kind.source), kind.source)
            for kind in EDGE_KINDS
        }
    )
    store.write_all(
        {kind.table: exclude_removed(graph.table(kind), ARTICLE) for kind in EDGE_KINDS}
    )
    store.write(ARTICLE.table, exclude_removed(graph.articles, ARTICLE))
    return report


def _edges(graph: Graph, kind: EdgeKind) -> DataFrame:
    return graph.table(kind).select("edge_id", kind.source.id, ARTICLE.id).distinct()


def _count_source_edge_removals(
    graph: Graph, kind: EdgeKind, removed_edges: DataFrame, withdrawn: DataFrame
) -> DataFrame:
    source = kind.source
    affected_ids = materialize(
        graph.table(source)
        .select(source.id)
        .join(removed_edges, source.id, "left_semi")
    )
    edges = _edges(graph, kind).join(affected_ids, source.id, "left_semi")
    flagged_edges = edges.join(
        withdrawn.selectExpr(ARTICLE.id, "true AS goes"), ARTICLE.id, "left"
    )
    return flagged_edges.groupBy(
        F.lit(source.label).alias("label"), F.col(source.id).alias("vertex_id")
    ).agg(F.count("goes").alias("n_lost"), F.count_if(F.isnull("goes")).alias("n_left"))
