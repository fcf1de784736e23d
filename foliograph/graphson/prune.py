"""Two ways to make a dump with dangling edges loadable: drop whole keywords, or drop only the invalid edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.functions.keys import stable_id
from foliograph.graphson.audit import EDGE_KEY, asymmetric_edges, dangling_edges
from foliograph.graphson.load import resolve_dump
from foliograph.graphson.reader import (
    has_declared_label,
    line_degrees,
    project_edge_targets,
    parse_lines,
    read_dump,
    rejected_lines,
    vertex_lines,
    drop_accepted_text,
)
from foliograph.graphson.writer import to_lines
from foliograph.operators.joins import join_aggregate
from foliograph.schema import KEYWORD, PRESENT_IN
from foliograph.sources.scratch import materialize
from foliograph.sources.store import Store


def prune_keywords(
    lines: DataFrame,
    store: Store,
    name: str = "graphson_pruned",
    codec: str | None = None,
) -> str:
    """Publish the dump without the keywords that reference a missing article, and return its location.

    All other accepted lines are kept byte for byte, so articles may still list edges from dropped keywords. Also
    publishes the `dangling_edges` and `rejected_lines` reports.
    """
    edge_targets = materialize(
        drop_accepted_text(project_edge_targets(parse_lines(lines)))
    )
    dangling = dangling_edges(edge_targets.filter(has_declared_label()))
    reports = store.write_all(
        {"dangling_edges": dangling, "rejected_lines": rejected_lines(edge_targets)}
    )
    dangling_keyword_edges = reports["dangling_edges"].filter(
        F.col("edge_label") == PRESENT_IN.label
    )
    if dangling_keyword_edges.isEmpty() and reports["rejected_lines"].isEmpty():
        return store.write_lines(name, lines, codec=codec)

    # Join only the keyword lines, so that all other lines are copied without a shuffle.
    routed = materialize(
        parse_lines(lines)
        .filter(has_declared_label())
        .select("route", "vertex_id", "line")
    )
    is_keyword = F.col("route") == KEYWORD.label
    invalid_ids = dangling_keyword_edges.selectExpr("source_id AS vertex_id").distinct()
    valid_keywords = join_aggregate(
        routed.filter(is_keyword), invalid_ids, "vertex_id", "left_anti"
    )
    return store.write_lines(
        name, routed.filter(~is_keyword).unionByName(valid_keywords), codec=codec
    )


def repair_dump(lines: DataFrame, store: Store) -> DataFrame:
    """Publish `graphson_repaired`: every vertex, with each valid out-edge rewritten at both endpoints.

    The output is read back and validated before it is published. Returns its vertices with n_in, n_out and
    n_dropped.
    """
    vertices, edges = resolve_dump(materialize(vertex_lines(lines).drop("inE")))
    edges = materialize(edges)
    valid_edges = edges.filter("fault IS NULL").withColumn(
        "edge_id", stable_id(*EDGE_KEY, "weight")
    )
    location = store.next_location("graphson_repaired")
    repaired = to_lines(vertices.withColumn("sheet", F.lit(0)), valid_edges).select(
        "line"
    )
    repaired.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).text(location)

    written = materialize(
        vertex_lines(read_dump(store.spark, location)).drop("properties")
    )
    violations = (
        dangling_edges(project_edge_targets(written))
        .select(EDGE_KEY)
        .union(asymmetric_edges(written).select(EDGE_KEY))
    )
    if not violations.isEmpty():
        raise RuntimeError(
            f"The repaired dump in {location} has dangling or one-sided edges."
        )
    store.publish(location)

    degrees = line_degrees(written).groupBy("vertex_id", "label")
    totals = degrees.agg(F.sum("n_in").alias("n_in"), F.sum("n_out").alias("n_out"))
    dropped_counts = (
        edges.filter("fault IS NOT NULL")
        .groupBy("source_id")
        .count()
        .toDF("vertex_id", "n_dropped")
    )
    return totals.join(dropped_counts, "vertex_id", "left").fillna(0)
