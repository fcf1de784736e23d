"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step finds the minimum neighbour with
a partial aggregation and propagates it with a join that Spark can split, so adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.operators.joins import join_aggregate
from foliograph.sources.scratch import RollingTable


def star_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node of a two-column edge list. A component's root is its minimum node."""
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    ).filter("high > low")
    state = RollingTable()
    edges = state.advance(edges.distinct())
    while not _is_star_forest(edges):
        edges = state.advance(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return join_aggregate(edges, min_neighbours, "low", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_aggregate(edges, min_neighbours, "high")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    root_candidates = edges.union(edges.select("low", "low"))
    return (
        root_candidates.groupBy("high")
        .agg((F.min("low") < F.max("low")).alias("disputed"))
        .filter("disputed")
        .isEmpty()
    )
