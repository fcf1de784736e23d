"""Adjacency lists of the stored graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.functions.values import coalesce_empty_array
from foliograph.operators.ranking import Order, add_group_row_numbers
from foliograph.schema import EDGE_KINDS, EDGE_LABELS, EdgeKind
from foliograph.sources.tables import Graph

CHUNK_SIZE = 1_000

# Compact edge encoding: "<source_id>-<weight>", or just "<source_id>" when the weight is null.
_COMPACT_EDGE = r"\A(-?\d+)(?:-(-?\d+))?\z"


def chunked_out_edges(
    graph: Graph, kind: EdgeKind, order: Order, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return each source vertex's distinct edges to stored articles, sorted and split into consecutive chunks.

    The sort for a high-degree vertex is distributed across tasks, and each output row holds a single chunk.
    """
    source_col = kind.source.id
    edges = graph.with_stored_ends(_distinct_edges(graph, kind), kind)
    chunk_index = F.expr(f"position DIV {chunk_size}").cast("int").alias("chunk")
    indexed_edge = F.struct(
        "position", F.struct("article_id", kind.weight_column).alias("edge")
    )
    return (
        add_group_row_numbers(edges, [source_col], order, superset=graph.table(kind))
        .groupBy(source_col, chunk_index, F.col("group_size").alias("degree"))
        .agg(F.sort_array(F.collect_list(indexed_edge))["edge"].alias("edges"))
    )


def compact_in_edges(graph: Graph) -> DataFrame:
    """Encode each article's distinct in-edges from stored vertices as sorted strings like '4098-2', per label."""
    articles = graph.articles.select("article_id")
    for kind in EDGE_KINDS:
        source = kind.source.id
        weight = kind.weight_column
        edges = _distinct_edges(graph, kind).join(
            graph.table(kind.source), source, "left_semi"
        )
        entry = F.struct(
            source,
            F.isnull(weight),
            weight,
            F.concat_ws("-", source, weight).alias("text"),
        )
        lists = edges.groupBy("article_id").agg(
            F.sort_array(F.collect_list(entry))["text"].alias(kind.label)
        )
        articles = articles.join(lists, "article_id", "left").withColumn(
            kind.label, coalesce_empty_array(kind.label)
        )
    return articles


def expand_in_edges(adjacency: DataFrame) -> DataFrame:
    """Decode `compact_in_edges` output into (edge_label, source_id, article_id, weight). Numbers may be negative."""
    entries = adjacency.unpivot(
        "article_id", EDGE_LABELS, "edge_label", "edges"
    ).withColumn("edge", F.explode("edges"))
    return entries.select(
        "edge_label",
        F.regexp_extract("edge", _COMPACT_EDGE, 1).cast("bigint").alias("source_id"),
        "article_id",
        F.regexp_extract("edge", _COMPACT_EDGE, 2).try_cast("int").alias("weight"),
    )


def _distinct_edges(graph: Graph, kind: EdgeKind) -> DataFrame:
    return (
        graph.table(kind)
        .select(kind.source.id, "article_id", kind.weight_column)
        .distinct()
    )
