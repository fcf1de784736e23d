"""Integrity checks for constraints that the stored graph declares but does not enforce."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.functions.values import coalesce_blank, coalesce_zero
from foliograph.operators.unions import union_all
from foliograph.schema import ARTICLE, EDGE_ENDPOINTS, EdgeKind, VertexKind
from foliograph.sources.tables import Graph


def shared_keys(graph: Graph, kinds: list[VertexKind]) -> DataFrame:
    """Find duplicate natural keys among vertices and flag those that violate a uniqueness constraint."""

    def build_report(kind: VertexKind) -> DataFrame:
        key_cols = [coalesce_blank(name) for name in kind.key] + [F.lit("")] * (
            3 - len(kind.key)
        )
        groups = graph.table(kind).groupBy(
            F.lit(kind.label).alias("label"),
            *[col.alias(f"key_{i}") for i, col in enumerate(key_cols, 1)],
        )
        key_counts = groups.agg(
            F.count("*").alias("n_vertices"),
            F.min(kind.id).alias("first_vertex_id"),
            F.max(kind.id).alias("last_vertex_id"),
        )
        return key_counts.filter("n_vertices > 1").withColumn(
            "must_be_unique", F.lit(kind.key_is_unique)
        )

    return union_all(map(build_report, kinds))


def edge_counts(graph: Graph, edge: EdgeKind, vertex: VertexKind) -> DataFrame:
    """Return (vertex_id, n_edges) for one endpoint of an edge table, counting duplicate rows once."""
    # Keep both endpoints through deduplication, so that the counts for each can reuse the same shuffle.
    edges = graph.table(edge).select("edge_id", edge.source.id, ARTICLE.id).distinct()
    return edges.groupBy(F.col(vertex.id).alias("vertex_id")).agg(
        F.count("*").alias("n_edges")
    )


def find_dangling_edges_and_orphans(graph: Graph) -> DataFrame:
    """Find dangling edge endpoints ('missing_vertex') and orphan vertices ('no_edges') for each edge label."""

    def build_report(edge: EdgeKind, vertex: VertexKind) -> DataFrame:
        stored_vertices = graph.table(vertex).select(
            F.col(vertex.id).alias("vertex_id"), F.lit(True).alias("stored")
        )
        joined = stored_vertices.join(
            edge_counts(graph, edge, vertex), "vertex_id", "full"
        )
        return joined.filter("stored IS NULL OR n_edges IS NULL").select(
            F.lit(edge.label).alias("edge_label"),
            F.lit(vertex.label).alias("vertex_label"),
            "vertex_id",
            F.when(F.col("stored"), "no_edges")
            .otherwise("missing_vertex")
            .alias("problem"),
            coalesce_zero("n_edges").alias("n_edges"),
        )

    return union_all(build_report(edge, vertex) for edge, vertex in EDGE_ENDPOINTS)


def find_author_order_violations(wrote_edges: DataFrame) -> DataFrame:
    """Find articles with missing or duplicate author positions, gaps in the positions, or repeated authors."""
    entries = wrote_edges.select("article_id", "author_id", "priority").distinct()
    is_ranked = F.col("priority") >= 1
    row_count = F.col("count")
    position_stats = (
        entries.groupBy("article_id", "priority")
        .count()
        .groupBy("article_id")
        .agg(
            F.sum(row_count).alias("n_entries"),
            F.sum(F.when(is_ranked, 0).otherwise(row_count)).alias("n_unranked"),
            F.count_if(is_ranked & (row_count > 1)).alias("n_shared"),
            (
                coalesce_zero(F.max(F.when(is_ranked, F.col("priority"))))
                - F.count_if(is_ranked)
            ).alias("n_gaps"),
        )
    )
    duplicate_authors = (
        entries.groupBy("article_id", "author_id").count().filter(row_count > 1)
    )
    author_stats = duplicate_authors.groupBy("article_id").agg(
        F.count("*").alias("n_repeated_authors")
    )
    return (
        position_stats.join(author_stats, "article_id", "left")
        .fillna(0, ["n_repeated_authors"])
        .filter("n_unranked + n_shared + n_gaps + n_repeated_authors > 0")
    )
