"""Reading GraphSON: one JSON object per line, holding a vertex with its properties and its edges."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliograph.functions.strict_json import parse_json
from foliograph.functions.text import word_counts
from foliograph.functions.values import (
    case_when,
    coalesce_empty_array,
    strict_int,
    with_pushdown_barrier,
)
from foliograph.schema import EDGE_KINDS, VERTEX_LABELS, string_columns_ddl

_WEIGHT_FIELDS = string_columns_ddl([kind.weight_property for kind in EDGE_KINDS])
_EDGE_LISTS_SCHEMA = f"map<string, array<struct<id string, outV string, inV string, properties struct<{_WEIGHT_FIELDS}>>>>"
_PROPERTY_LISTS_SCHEMA = "map<string, array<struct<id bigint, value string>>>"
LINE_SCHEMA = f"struct<id string, label string, inE {_EDGE_LISTS_SCHEMA}, outE {_EDGE_LISTS_SCHEMA}, properties {_PROPERTY_LISTS_SCHEMA}>"
_CONTENT_COLUMNS = ["inE", "outE", "properties"]

# `route` values for lines that contain no vertex with a declared label.
OTHER_LABEL = "other_label"
UNREADABLE = "unreadable"


def read_dump(spark: SparkSession, location: str) -> DataFrame:
    """Read a dump from a file or directory tree as (line_id, file_name, line).

    line_id sorts by file and then by position in the file. It combines the file path, the split offset and a counter,
    so large files stay splittable.
    """
    lines = spark.read.text(location, lineSep="\n", recursiveFileLookup=True)
    line_id = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
    )
    return lines.select(
        line_id.alias("line_id"), "_metadata.file_name", F.col("value").alias("line")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding vertex_id, label, inE, outE, properties and `route`.

    A vertex line is one complete object matching `LINE_SCHEMA` with an id and a label. Its route is its label
    if that is declared, else 'other_label'. All other lines are 'unreadable'.
    """
    parsed = with_pushdown_barrier(
        lines, "vertex", parse_json(F.col("line"), LINE_SCHEMA)
    )
    flattened = parsed.select(*lines.columns, "vertex.*").withColumnRenamed(
        "id", "vertex_id"
    )
    label = F.col("label")
    route = F.when(F.isnull("vertex_id") | label.isNull(), UNREADABLE).when(
        label.isin(VERTEX_LABELS), label
    )
    return flattened.withColumn("route", route.otherwise(OTHER_LABEL))


def vertex_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed vertex lines of any label, without their raw text."""
    return (
        parse_lines(lines)
        .filter(F.col("route") != UNREADABLE)
        .drop("line", "file_name")
    )


def has_declared_label() -> Column:
    """Return a predicate matching parsed lines that contain an article, an author or a keyword."""
    return F.col("route").isin(VERTEX_LABELS)


def drop_accepted_text(parsed: DataFrame) -> DataFrame:
    """Set the raw text to null on all but the `rejected_lines`, to make materialization cheaper."""
    return parsed.withColumn("line", F.when(~has_declared_label(), F.col("line")))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that contain no vertex with a declared label, along with the rejection reason."""
    rejected = parsed.filter(~has_declared_label())
    return rejected.select(
        "line_id", "file_name", "line", F.col("route").alias("reason")
    )


def project_edge_targets(parsed: DataFrame) -> DataFrame:
    """Replace each line's properties and edge lists with `targets`, the ids expected to reference articles.

    These are the targets of an author's wrote edges or of a keyword's present_in edges, in order.
    """
    targets = {
        kind.source.label: F.col("outE")[kind.label]["inV"] for kind in EDGE_KINDS
    }
    return parsed.withColumn(
        "targets", F.array_compact(case_when(F.col("label"), targets))
    ).drop(*_CONTENT_COLUMNS)


def first_value(name: str) -> Column:
    """Return the first value of a vertex property, or null."""
    return F.get(F.col("properties")[name], 0)["value"].alias(name)


def explode_edges(parsed: DataFrame, direction: Column | None = None) -> DataFrame:
    """Return one row per edge listed on a line, in one `direction` ('in' or 'out') or by default in both.

    Columns: the line's line_id, vertex_id and label; direction, edge_label, position (1-based), edge_id;
    far_id (the adjacent vertex), source_id and target_id; the raw weight_text and weight, null unless it is an integer.
    """
    directed_lines = parsed.withColumn(
        "direction", F.explode(F.lit(["in", "out"])) if direction is None else direction
    )
    return _explode_edge_lists(
        directed_lines, F.expr("if(direction = 'in', inE, outE)")
    )


def out_edges(parsed: DataFrame) -> DataFrame:
    """Like `explode_edges`, but for outgoing edges only. Does not require the inE column."""
    return _explode_edge_lists(
        parsed.withColumn("direction", F.lit("out")), F.col("outE")
    )


def declared_source_label() -> Column:
    """Return the source vertex label required for `edge_label`, or null for undeclared edge labels."""
    return case_when(
        F.col("edge_label"), {kind.label: kind.source.label for kind in EDGE_KINDS}
    )


def line_degrees(parsed: DataFrame) -> DataFrame:
    """Return (vertex_id, label, n_in, n_out) per line, counting edges of all labels, including duplicates."""

    def count_edges(edge_column: str, neighbour_field: str) -> Column:
        entries = F.flatten(F.array_compact(F.map_values(edge_column)))
        return F.size(
            F.array_compact(coalesce_empty_array(entries[neighbour_field]))
        ).cast("bigint")

    return parsed.select(
        "vertex_id",
        "label",
        count_edges("inE", "outV").alias("n_in"),
        count_edges("outE", "inV").alias("n_out"),
    )


def explode_properties(parsed: DataFrame) -> DataFrame:
    """Return one row per vertex property value, flagging ids that are duplicated within a line."""
    ids = F.array_compact(F.flatten(F.array_compact(F.map_values("properties")))["id"])
    repeated_ids = F.filter(word_counts(ids), lambda id_count: id_count.n > 1)["word"]
    line_columns = ["line_id", "vertex_id", "label"]
    entries = (
        with_pushdown_barrier(parsed, "repeated_ids", repeated_ids)
        .select(
            *line_columns,
            "repeated_ids",
            F.explode("properties").alias("property", "entries"),
        )
        .select(
            *line_columns,
            "repeated_ids",
            "property",
            F.posexplode("entries").alias("i", "entry"),
        )
    )
    return entries.selectExpr(
        *line_columns,
        "property",
        "i + 1 AS position",
        "entry.id AS property_id",
        "entry.value AS property_value",
        "coalesce(array_contains(repeated_ids, entry.id), false) AS id_collides",
    )


def _explode_edge_lists(directed_lines: DataFrame, edge_lists: Column) -> DataFrame:
    line_columns = ["line_id", "vertex_id", "label", "direction"]
    lists_by_label = directed_lines.select(
        *line_columns, F.explode(edge_lists).alias("edge_label", "entries")
    )
    entries = lists_by_label.select(
        *line_columns, "edge_label", F.posexplode("entries").alias("i", "entry")
    )
    weights = {
        kind.label: F.col(f"entry.properties.{kind.weight_property}")
        for kind in EDGE_KINDS
    }
    edges = entries.withColumn(
        "weight_text", case_when(F.col("edge_label"), weights)
    ).selectExpr(
        *line_columns,
        "edge_label",
        "i + 1 AS position",
        "entry.id AS edge_id",
        "if(direction = 'in', entry.outV, entry.inV) AS far_id",
        "if(direction = 'in', entry.outV, vertex_id) AS source_id",
        "if(direction = 'in', vertex_id, entry.inV) AS target_id",
        "weight_text",
    )
    return edges.filter("far_id IS NOT NULL").withColumn(
        "weight", strict_int(F.col("weight_text"))
    )
