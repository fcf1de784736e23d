"""Deduplicate stored articles and keywords to enforce their unique keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.functions.values import any_non_empty
from foliograph.operators.ranking import link_to_min_node
from foliograph.operators.unions import union_all
from foliograph.schema import (
    ARTICLE,
    EDGE_KINDS,
    ID_TRIPLE,
    KEYWORD,
    PRESENT_IN,
    WROTE,
    EdgeKind,
    VertexKind,
)
from foliograph.sources.store import Store
from foliograph.sources.tables import Graph

# When merging parallel edges, keep the minimum author position and the maximum count.
_WEIGHT_AGGREGATORS = {WROTE: F.min, PRESENT_IN: F.max}


def merge_duplicates(graph: Graph, store: Store) -> DataFrame:
    """Merge vertices that share a unique key into the one with the lowest id, and remap their edges to it.

    Articles with a blank id triple cannot be identified as duplicates and are not merged. Publishes the mappings
    `merged_article_ids` and `merged_keyword_ids`, both vertex tables and both edge tables. Returns the
    remaining edges with the number of edges merged into each, and whether any of those were remapped.
    """
    candidates = {
        ARTICLE: graph.articles.filter(any_non_empty(ID_TRIPLE)),
        KEYWORD: graph.keywords,
    }
    mapping_tables = store.write_all(
        {
            f"merged_{kind.label}_ids": _build_survivor_mapping(df, kind)
            for kind, df in candidates.items()
        }
    )
    survivor_mappings = dict(zip(candidates, mapping_tables.values(), strict=True))
    merged_edges = union_all(
        _remap_edges(graph.table(kind), kind, survivor_mappings) for kind in EDGE_KINDS
    )
    merged_edges = store.write("merged_edges", merged_edges)

    # Write edges first: a run that fails between the writes can be retried while the duplicate vertices still exist.
    store.write_all(
        {kind.table: _select_edge_table(merged_edges, kind) for kind in EDGE_KINDS}
    )
    store.write_all(
        {
            kind.table: graph.table(kind).join(ids, kind.id, "left_anti")
            for kind, ids in survivor_mappings.items()
        }
    )
    return merged_edges.drop("edge_id", "loaded_at")


def _build_survivor_mapping(vertices: DataFrame, kind: VertexKind) -> DataFrame:
    """Map each duplicate vertex id to the `survivor_id` that replaces it."""
    return link_to_min_node(vertices.fillna("", kind.key), kind.key, kind.id).toDF(
        kind.id, "survivor_id"
    )


def _select_edge_table(merged_edges: DataFrame, kind: EdgeKind) -> DataFrame:
    return merged_edges.filter(F.col("edge_label") == kind.label).selectExpr(
        "edge_id",
        f"source_id AS {kind.source.id}",
        ARTICLE.id,
        f"weight AS {kind.weight_column}",
        "loaded_at",
    )


def _remap_edges(
    edges: DataFrame, kind: EdgeKind, survivor_mappings: dict[VertexKind, DataFrame]
) -> DataFrame:
    edges = edges.withColumn("moved", F.lit(False))
    for endpoint in (kind.source, ARTICLE):
        if endpoint in survivor_mappings:
            updates = {
                endpoint.id: F.coalesce("survivor_id", endpoint.id),
                "moved": F.col("moved") | F.isnotnull("survivor_id"),
            }
            edges = (
                edges.join(survivor_mappings[endpoint], endpoint.id, "left")
                .withColumns(updates)
                .drop("survivor_id")
            )
    grouped = edges.groupBy(
        F.lit(kind.label).alias("edge_label"),
        F.col(kind.source.id).alias("source_id"),
        ARTICLE.id,
    )
    return grouped.agg(
        _WEIGHT_AGGREGATORS[kind](kind.weight_column).alias("weight"),
        F.count_distinct("edge_id").alias("n_edges"),
        F.bool_or("moved").alias("moved"),
        F.min("edge_id").alias("edge_id"),
        F.min("loaded_at").alias("loaded_at"),
    )
