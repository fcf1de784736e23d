"""Queries that audit and repair the GraphSON dump in a data directory, and export the stored graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliograph.graphson.audit import (
    asymmetric_edges,
    dangling_edges,
    reconcile_articles,
)
from foliograph.graphson.conformance import label_violations, quarantine_bad_properties
from foliograph.graphson.load import load_dump
from foliograph.graphson.prune import repair_dump
from foliograph.graphson.reader import (
    explode_edges,
    project_edge_targets,
    parse_lines,
    explode_properties,
    vertex_lines,
)
from foliograph.graphson.totals import read_vertex_sizes
from foliograph.graphson.writer import DUMP_CODEC, export_graph, split_by_label
from foliograph.maintenance.numbering import store_graph, read_vertex_id_map
from foliograph.operators.unions import union_all
from foliograph.schema import ARTICLE, EDGE_KINDS
from foliograph.sources.scratch import materialize
from foliograph.sources.store import Store
from foliograph.sources.tables import Graph, read_table_parallel, read_table


def _read_graphson_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_parallel(spark, data_dir, "graphson_lines")


def graphson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored graph as compressed GraphSON, then read back the merged dump and summarize each vertex."""
    merged_location = export_graph(
        Graph.read(spark, data_dir), Store.scratch(spark, "export"), codec=DUMP_CODEC
    )
    return read_vertex_sizes(spark, merged_location)


def graphson_label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the dump by vertex label, and return line and vertex counts per file and route."""
    return split_by_label(
        _read_graphson_lines(spark, data_dir), Store.scratch(spark, "split")
    )


def graphson_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump as an edge list: the in-edges of articles and the out-edges of all other vertices."""
    direction = F.when(F.col("label") == "article", "in").otherwise("out")
    return explode_edges(
        vertex_lines(_read_graphson_lines(spark, data_dir)), direction
    ).select(
        "line_id",
        "direction",
        "edge_label",
        "position",
        "edge_id",
        "source_id",
        "target_id",
        "weight",
    )


def graphson_property_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vertex property value in the dump, with duplicate property ids flagged."""
    return explode_properties(vertex_lines(_read_graphson_lines(spark, data_dir)))


def graphson_dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and target of each edge in the dump that references a missing article."""
    return dangling_edges(
        materialize(
            project_edge_targets(vertex_lines(_read_graphson_lines(spark, data_dir)))
        )
    )


def graphson_edge_symmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges in the dump whose inE and outE entries do not match."""
    return asymmetric_edges(vertex_lines(_read_graphson_lines(spark, data_dir)))


def graphson_minimal_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the dump by dropping only invalid edges, and return retained and dropped edge counts per vertex."""
    return repair_dump(
        _read_graphson_lines(spark, data_dir), Store.scratch(spark, "repair")
    )


def label_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the dump that violate the declared vertex labels, edge labels or edge directions."""
    return label_violations(
        materialize(
            vertex_lines(_read_graphson_lines(spark, data_dir)).drop("properties")
        )
    )


def property_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines of the dump with undeclared properties or invalid weights, and return the violations."""
    parsed = materialize(parse_lines(_read_graphson_lines(spark, data_dir)))
    return quarantine_bad_properties(parsed, Store.scratch(spark, "conformance"))


def dump_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which articles are only in the dump, only in the stored graph, or differ between the two."""
    stored_articles = read_table(spark, data_dir, "article_vertices")
    return reconcile_articles(
        vertex_lines(_read_graphson_lines(spark, data_dir)), stored_articles
    )


def graphson_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump as a stored graph with numeric ids, and return its edges with new and original vertex ids."""
    staging_store = Store.scratch(spark, "load")
    graph_store = Store.scratch(spark, "stored-graph")
    load_dump(_read_graphson_lines(spark, data_dir), staging_store)
    graph = store_graph(staging_store, graph_store)
    article_id_map = read_vertex_id_map(graph_store, ARTICLE).toDF(
        "dump_article_id", "article_id"
    )
    return union_all(
        graph.table(kind)
        .select(
            F.lit(kind.label),
            "edge_id",
            kind.source.id,
            "article_id",
            kind.weight_column,
        )
        .toDF("edge_label", "edge_id", "source_id", "article_id", "weight")
        .join(
            read_vertex_id_map(graph_store, kind.source).toDF(
                "dump_source_id", "source_id"
            ),
            "source_id",
        )
        .join(article_id_map, "article_id")
        .select(
            "edge_label",
            "edge_id",
            "source_id",
            "article_id",
            "weight",
            "dump_source_id",
            "dump_article_id",
        )
        for kind in EDGE_KINDS
    )
