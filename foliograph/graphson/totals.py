"""Per-vertex totals read back from a dump produced by `writer`, to verify the published output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliograph.functions.values import coalesce_empty_array, coalesce_zero
from foliograph.schema import EDGE_KINDS, EdgeKind

# Declare only the fields needed for aggregation, so the parser skips the ids that make up most of a line.
_WEIGHT_FIELDS = ", ".join(
    f"{kind.label} array<struct<properties struct<{kind.weight_property} int>>>"
    for kind in EDGE_KINDS
)
_TOTALS_SCHEMA = (
    f"id string, label string, inE struct<{_WEIGHT_FIELDS}>, outE struct<{_WEIGHT_FIELDS}>, "
    "properties map<string, array<struct<value string>>>"
)


def read_vertex_totals(
    spark: SparkSession, location: str, *extra_aggregates: Column
) -> DataFrame:
    """Aggregate n_wrote, n_present_in, priority_sum and count_sum over all lines of each vertex.

    `extra_aggregates` may reference a line's label and properties. A malformed line fails the job.
    """
    lines = spark.read.json(location, schema=_TOTALS_SCHEMA, mode="FAILFAST")
    totals = [total for kind in EDGE_KINDS for total in _edge_totals(kind)]
    return lines.groupBy(F.col("id").alias("vertex_id"), "label").agg(
        *extra_aggregates, *totals
    )


def read_vertex_sizes(spark: SparkSession, location: str) -> DataFrame:
    """Return each vertex with its property count, edge counts and total edge weight."""
    totals = read_vertex_totals(
        spark, location, F.max(F.size("properties")).alias("n_properties")
    )
    return totals.selectExpr(
        "vertex_id",
        "label",
        "n_properties",
        "n_wrote",
        "n_present_in",
        "priority_sum + count_sum AS weight_sum",
    )


def _edge_totals(kind: EdgeKind) -> list[Column]:
    weight_arrays = [
        coalesce_empty_array(f"{side}.{kind.label}.properties.{kind.weight_property}")
        for side in ("inE", "outE")
    ]
    weights = F.concat(*weight_arrays)
    line_sum = F.aggregate(
        weights,
        F.lit(0).cast("bigint"),
        lambda total, weight: total + coalesce_zero(weight),
    )
    return [
        F.sum(F.size(weights)).alias(f"n_{kind.label}"),
        F.sum(line_sum).alias(f"{kind.weight_property}_sum"),
    ]
