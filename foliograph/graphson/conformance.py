"""Validate a GraphSON dump against the schema's labels, edge directions and property types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.functions.values import case_when
from foliograph.graphson.reader import (
    UNREADABLE,
    declared_source_label,
    explode_edges,
    has_declared_label,
)
from foliograph.operators.joins import join_aggregate
from foliograph.operators.ranking import first_per
from foliograph.schema import ARTICLE, EDGE_KINDS, EDGE_LABELS, STRING_PROPERTIES
from foliograph.sources.store import Store

_LINE = ["line_id", "vertex_id"]


def label_violations(vertices: DataFrame) -> DataFrame:
    """Count violations of the 'vertex_label', 'edge_label' and 'endpoint_label' rules per vertex line.

    The label of an edge's opposite endpoint comes from that vertex's first line. An edge to an unknown vertex
    is not a label violation; `audit.dangling_edges` reports it.
    """
    first_lines = first_per(
        vertices.select("vertex_id", "label", "line_id"), ["vertex_id"], ["line_id"]
    )
    neighbor_labels = first_lines.drop("line_id").toDF("far_id", "far_label")
    edges = join_aggregate(explode_edges(vertices), neighbor_labels, "far_id", "left")
    source_label = F.expr("if(direction = 'in', far_label, label)")
    target_label = F.expr("if(direction = 'in', label, far_label)")
    has_invalid_endpoint = (source_label != declared_source_label()) | (
        target_label != ARTICLE.label
    )
    rule = F.when(~F.col("edge_label").isin(EDGE_LABELS), "edge_label").when(
        F.isnotnull("far_label") & has_invalid_endpoint, "endpoint_label"
    )
    invalid_edges = edges.select(*_LINE, rule.alias("rule")).filter("rule IS NOT NULL")
    invalid_vertices = vertices.filter(~has_declared_label()).select(
        *_LINE, F.lit("vertex_label").alias("rule")
    )
    return (
        invalid_edges.union(invalid_vertices)
        .groupBy(*_LINE, "rule")
        .agg(F.count("*").alias("n_violations"))
    )


def property_violations(vertices: DataFrame) -> DataFrame:
    """Count 'undeclared', 'missing' and 'not_integer' violations per vertex line and property."""
    undeclared = (
        vertices.select(*_LINE, F.explode("properties").alias("property", "entries"))
        .filter(~F.col("property").isin(STRING_PROPERTIES) & (F.size("entries") > 0))
        .selectExpr(*_LINE, "property", "'undeclared' AS rule", "size(entries) AS n")
    )
    weight_property = case_when(
        F.col("edge_label"), {kind.label: kind.weight_property for kind in EDGE_KINDS}
    )
    invalid_weights = (
        explode_edges(vertices)
        .withColumn("property", weight_property)
        .filter("property IS NOT NULL AND weight IS NULL")
        .selectExpr(
            *_LINE,
            "property",
            "if(weight_text IS NULL, 'missing', 'not_integer') AS rule",
            "1 AS n"
        )
    )
    return (
        undeclared.union(invalid_weights)
        .groupBy(*_LINE, "property", "rule")
        .agg(F.sum("n").alias("n_violations"))
    )


def quarantine_bad_properties(parsed: DataFrame, store: Store) -> DataFrame:
    """Publish `property_violations` and `nonconforming_lines` for the parsed lines, and return the violations."""
    violations = store.write(
        "property_violations",
        property_violations(parsed.filter(F.col("route") != UNREADABLE)),
    )
    lines = parsed.select("line_id", "file_name", "line")
    store.write("nonconforming_lines", lines.join(violations, "line_id", "left_semi"))
    return violations
