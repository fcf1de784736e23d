"""Bulk load of a GraphSON dump into typed vertex and edge tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliograph.extract.ids import with_edge_id
from foliograph.functions.values import coalesce_empty_array
from foliograph.graphson.reader import (
    declared_source_label,
    first_value,
    has_declared_label,
    out_edges,
    parse_lines,
    rejected_lines,
    drop_accepted_text,
)
from foliograph.maintenance.audit import shared_keys
from foliograph.operators.ranking import first_per
from foliograph.operators.unions import union_all
from foliograph.schema import (
    ARTICLE,
    ARTICLE_FIELDS,
    AUTHOR,
    AUTHOR_NAME,
    EDGE_KINDS,
    KEYWORD,
    KEYWORD_KEY,
)
from foliograph.sources.scratch import materialize
from foliograph.sources.store import Store
from foliograph.sources.tables import Graph


def resolve_dump(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated vertices and out-edges of the lines with a declared label.

    A vertex takes its label and properties from its first line, and its edges from all its lines. An edge's
    `fault` is null if its source has the expected label and its target is an article.
    """
    lines = parsed.filter(has_declared_label())
    vertex_rows = lines.select("vertex_id", "label", "properties", "line_id")
    vertices = materialize(
        first_per(vertex_rows, ["vertex_id"], ["line_id"]).drop("line_id")
    )
    labels = vertices.select("vertex_id", "label")
    edge_columns = ["source_id", "edge_label", "target_id", "weight"]
    # A line's label nearly always matches its vertex's. Join only the mismatches to avoid shuffling the edges.
    line_labels = lines.selectExpr("vertex_id", "label AS listed").join(
        labels, "vertex_id"
    )
    label_overrides = materialize(
        line_labels.filter("listed != label").drop("listed").distinct()
    )
    edges = (
        out_edges(lines)
        .join(label_overrides.toDF("source_id", "first_label"), "source_id", "left")
        .select(*edge_columns, F.coalesce("first_label", "label").alias("source_label"))
        .join(labels.toDF("target_id", "target_label"), "target_id", "left")
        .distinct()
    )
    validation_error = (
        F.when(declared_source_label().isNull(), "undeclared_label")
        .when(F.col("source_label") != declared_source_label(), "wrong_source")
        .when(F.isnull("target_label"), "missing_target")
        .when(F.col("target_label") != ARTICLE.label, "wrong_target")
    )
    return vertices, edges.select(*edge_columns, validation_error.alias("fault"))


def load_dump(lines: DataFrame, store: Store) -> Graph:
    """Publish a dump as the five tables of a graph, and return that graph.

    `author_affiliations` holds each author's affiliations from all of their lines, or a single null if there are none.
    Invalid records go to `rejected_lines` and `rejected_edges` with a reason. Vertices that violate a
    unique key are loaded but reported in `shared_keys`. The tables depend only on the dump, so the
    load is idempotent.
    """
    parsed = materialize(
        _drop_edge_ids(drop_accepted_text(parse_lines(lines)).drop("inE"))
    )
    vertices, edges = resolve_dump(parsed)
    reason = F.coalesce("fault", F.when(F.isnull("weight"), "bad_weight"))
    edges = materialize(edges.withColumn("reason", reason).drop("fault"))

    properties = {ARTICLE: ARTICLE_FIELDS, AUTHOR: AUTHOR_NAME, KEYWORD: KEYWORD_KEY}
    columns_by_kind = {
        kind: [first_value(name) for name in names]
        for kind, names in properties.items()
    }
    tables = {
        kind.table: vertices.filter(F.col("label") == kind.label).select(
            F.col("vertex_id").alias(kind.id), *columns
        )
        for kind, columns in columns_by_kind.items()
    }
    for kind in EDGE_KINDS:
        valid_edges = edges.filter(
            F.isnull("reason") & (F.col("edge_label") == kind.label)
        )
        edge_rows = valid_edges.select("source_id", "target_id", "weight")
        tables[kind.table] = with_edge_id(
            edge_rows.toDF(kind.source.id, ARTICLE.id, kind.weight_column), kind
        )
    tables["author_affiliations"] = tables[AUTHOR.table].join(
        _extract_affiliations(parsed), AUTHOR.id, "left"
    )
    reports = {
        "rejected_lines": rejected_lines(parsed),
        "rejected_edges": edges.filter("reason IS NOT NULL"),
        "shared_keys": shared_keys(Graph.of(tables), [ARTICLE, KEYWORD]),
    }
    return Graph.of(store.write_all(tables | reports))


def _drop_edge_ids(parsed: DataFrame) -> DataFrame:
    """Set the out-edge ids to null. The load assigns new ids, so the originals need not be materialized."""

    def nullify_ids(_: Column, entries: Column) -> Column:
        return F.transform(
            entries, lambda entry: entry.withField("id", F.lit(None).cast("string"))
        )

    return parsed.withColumn("outE", F.transform_values("outE", nullify_ids))


def _extract_affiliations(parsed: DataFrame) -> DataFrame:
    values = [
        coalesce_empty_array(F.col("properties")[name]["value"])
        for name in ("affiliations", "affiliation")
    ]
    affiliation = F.explode(F.array_compact(F.array_union(*values)))
    authors = parsed.filter(F.col("route") == AUTHOR.label)
    return (
        authors.select("vertex_id", affiliation)
        .distinct()
        .toDF(AUTHOR.id, "affiliation")
    )


def vertex_summary(graph: Graph) -> DataFrame:
    """Return each vertex of a loaded graph with its name, in-degree, out-degree and total edge weight."""
    name_columns = {ARTICLE: "full_title", AUTHOR: "sur_name", KEYWORD: "keyword"}
    vertices = union_all(
        graph.table(kind)
        .select(kind.id, F.lit(kind.label), name)
        .toDF("vertex_id", "label", "name")
        for kind, name in name_columns.items()
    )
    endpoints = union_all(
        graph.table(kind).selectExpr(
            f"stack(2, article_id, true, {kind.source.id}, false) AS (vertex_id, incoming)",
            f"{kind.weight_column} AS weight",
        )
        for kind in EDGE_KINDS
    )
    totals = endpoints.groupBy("vertex_id").agg(
        F.count_if("incoming").alias("n_in"),
        F.count_if(~F.col("incoming")).alias("n_out"),
        F.sum("weight").alias("weight_sum"),
    )
    return vertices.join(totals, "vertex_id", "left").fillna(0)
