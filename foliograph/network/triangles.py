"""Triangle counts and local clustering coefficients for the co-author network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.network.neighbourhoods import COHORT_PAIR, Neighbourhoods
from foliograph.operators.joins import join_aggregate
from foliograph.operators.products import compute_row_dot_products
from foliograph.operators.unions import union_all
from foliograph.sources.scratch import materialize, materialize_all

# Triangle enumeration is cubic in team size, so cohorts pay off at a lower threshold here than elsewhere.
TRIANGLE_LARGE_TEAM_THRESHOLD = 64


def compute_clustering_coefficients(network: Neighbourhoods) -> DataFrame:
    """Return each author's degree, triangle count and local clustering coefficient.

    Triangles of three direct links are enumerated. Those with an edge inside a large team are counted from
    cohort sizes. Each partial result is (node, n_paths), counting closed paths of length 3 from the node.
    """
    partial_counts = [_count_direct_link_paths(network.direct)]
    if network.has_cohorts:
        partial_counts += [
            *_count_paths_with_one_team_edge(network),
            *_count_cohort_paths(network),
        ]
    path_counts = (
        union_all(partial_counts).groupBy("node").agg(F.sum("n_paths").alias("n_paths"))
    )
    return (
        network.sizes()
        .join(path_counts, "node", "left")
        .fillna(0)
        .selectExpr(
            "node AS author_id",
            "size - 1 AS degree",
            "n_paths DIV 2 AS n_triangles",
            "if(size > 2, n_paths / ((size - 1) * (size - 2)), 0D) AS clustering",
        )
    )


def _count_direct_link_paths(links: DataFrame) -> DataFrame:
    """Count closed paths over direct links by enumerating each triangle once, from its lowest-degree vertex.

    Orienting links towards the higher degree bounds each out-degree by the square root of the total link count,
    so the adjacency lists stay short even for hubs.
    """
    degrees = links.groupBy("node").count()
    links_with_degrees = join_aggregate(
        join_aggregate(links, degrees, "node"),
        degrees.toDF("other", "other_count"),
        "other",
    )
    oriented_links = links_with_degrees.filter(
        "count < other_count OR (count = other_count AND node < other)"
    )
    adjacency = materialize(
        oriented_links.groupBy("node").agg(F.collect_list("other").alias("above"))
    )
    adjacency_pairs = adjacency.withColumn("other", F.explode("above")).join(
        adjacency.toDF("other", "above_other"), "other"
    )
    triangles = adjacency_pairs.selectExpr(
        "node", "other", "explode(array_intersect(above, above_other)) AS third"
    )
    return triangles.selectExpr(
        "explode(array(node, other, third)) AS node", "2L AS n_paths"
    )


def _count_paths_with_one_team_edge(network: Neighbourhoods) -> list[DataFrame]:
    """Count paths where an author links directly to two members of a large team: for the author, then the members."""
    ties = network.ties.toDF("node", "cohort", "n_ties")
    tie_counts = materialize(ties.join(network.ties_around(ties), ["node", "cohort"]))
    links_with_counts = network.direct.join(
        network.cohorts.toDF("other", "cohort"), "other"
    ).join(tie_counts, ["node", "cohort"])
    return [
        tie_counts.selectExpr("node", "n_ties * (n_around - 1) AS n_paths"),
        links_with_counts.selectExpr("other AS node", "2 * (n_around - 1) AS n_paths"),
    ]


def _count_cohort_paths(network: Neighbourhoods) -> list[DataFrame]:
    """Count paths via two of an author's large-team co-authors: for the author, then the pair if directly linked."""
    member_ties = network.ties.join(network.cohorts, "node")
    cohort_sizes = network.other_cohorts.groupBy("other_cohort").agg(
        F.count("*").alias("other_size")
    )
    overlaps_with_sizes, direct_link_counts = materialize_all(
        join_aggregate(network.overlaps, cohort_sizes, "other_cohort").select(
            *COHORT_PAIR, "other_size"
        ),
        member_ties.groupBy(COHORT_PAIR).agg(F.sum("n_ties").alias("n_links")),
    )
    # Overlapping cohorts are fully connected; other cohort pairs are connected only by their direct links.
    overlap_link_counts = join_aggregate(
        overlaps_with_sizes, cohort_sizes.toDF("cohort", "size"), "cohort"
    ).selectExpr(*COHORT_PAIR, "size * other_size")
    link_counts = materialize(direct_link_counts.union(overlap_link_counts))
    overlap_matrix = network.overlaps.withColumn("one", F.lit(1))

    internal_link_counts = (
        compute_row_dot_products(network.overlaps, overlap_matrix, link_counts)
        .groupBy("cohort")
        .agg(F.sum("product").alias("n_links"))
    )
    common_neighbour_counts = compute_row_dot_products(
        direct_link_counts.select(COHORT_PAIR), overlap_matrix, overlaps_with_sizes
    ).withColumnRenamed("product", "n_middles")
    # For a cohort neighbourhood of n authors, exclude n self-loops and the 2 * (n - 1) links involving the counted author.
    cohort_stats = internal_link_counts.join(
        network.count_around(network.cohorts), "cohort"
    )
    return [
        join_aggregate(network.cohorts, cohort_stats, "cohort").selectExpr(
            "node", "n_links - 3 * count + 2 AS n_paths"
        ),
        join_aggregate(member_ties, common_neighbour_counts, COHORT_PAIR).selectExpr(
            "node", "2 * n_ties * n_middles AS n_paths"
        ),
    ]
