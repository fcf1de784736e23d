"""Iterative graph algorithms over `Neighbourhoods`: shortest distances, k-core and community detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.network.neighbourhoods import Neighbourhoods
from foliograph.operators.cohorts import top_items
from foliograph.operators.joins import join_aggregate
from foliograph.operators.pairs import with_group_size
from foliograph.operators.ranking import first_per
from foliograph.operators.unions import union_all
from foliograph.sources.scratch import RollingTable, materialize

STEPS_PER_CHECKPOINT = 4
LEVELS_PER_TABLE = 16


def compute_distances_from_top_author(network: Neighbourhoods) -> DataFrame:
    """Return each author's hop distance from the author with the most co-authors, or null if unreachable.

    Runs a breadth-first search that expands only the current frontier and stops when no new author is reached.
    """
    authors = network.sizes()
    source = materialize(
        authors.orderBy(F.desc("size"), "node")
        .limit(1)
        .selectExpr("node", "0 AS distance")
    )
    levels, distance = [source], 0
    while not levels[-1].isEmpty():
        distance += 1
        # Any already visited neighbour of the frontier must be in one of the last two levels.
        next_frontier = network.sizes(among=levels[-1]).join(
            union_all(levels[-2:]), "node", "left_anti"
        )
        levels.append(
            materialize(next_frontier.select("node", F.lit(distance).alias("distance")))
        )
        if len(levels) > LEVELS_PER_TABLE:
            levels[:-2] = [materialize(union_all(levels[:-2]))]
    return authors.join(union_all(levels), "node", "left").select(
        F.col("node").alias("author_id"),
        source.select("node").scalar().alias("source_id"),
        "distance",
    )


def find_k_core(network: Neighbourhoods, min_degree: int = 8) -> DataFrame:
    """Return the k-core: the largest set of authors who each have at least `min_degree` co-authors in the set.

    Iteratively removes authors below the threshold. Each step computes only the degree decrements caused
    by the removed authors, so steps get cheaper as fewer are removed.
    """
    state = RollingTable()
    members = state.advance(
        network.sizes().selectExpr(
            "node", "size - 1 AS degree", "size - 1 AS core_degree"
        )
    )
    remaining_degree = F.expr("core_degree - coalesce(size, 0)")
    while not (pruned := members.filter(F.col("core_degree") < min_degree)).isEmpty():
        for _ in range(_steps_per_checkpoint(network) - 1):
            pruned = members.join(network.sizes(among=pruned), "node").filter(
                remaining_degree < min_degree
            )
        retained = members.join(pruned, "node", "left_anti").join(
            network.sizes(among=pruned), "node", "left"
        )
        members = state.advance(
            retained.select("node", "degree", remaining_degree.alias("core_degree"))
        )
    return members.withColumnRenamed("node", "author_id")


def detect_communities(network: Neighbourhoods, n_iterations: int = 10) -> DataFrame:
    """Run synchronous label propagation: authors adopt their neighbourhood's most frequent label, the lowest on ties."""
    labels = network.sizes().selectExpr("node", "node AS label")
    state = RollingTable()
    for iteration in range(1, n_iterations + 1):
        neighbour_labels = join_aggregate(
            network.links, labels.toDF("other", "label"), "other"
        )
        label_counts = neighbour_labels.groupBy("node", "label").agg(
            F.count("*").alias("n")
        )
        if network.has_cohorts:
            cohort_label_counts = network.count_around(
                network.cohorts.join(labels, "node"), "label"
            ).toDF("cohort", "label", "n")
            top_labels = top_items(
                label_counts, cohort_label_counts, network.cohorts, "node", "label", 1
            )
        else:
            top_labels = first_per(label_counts, ["node"], [F.desc("n"), "label"])
        labels = top_labels.select("node", "label")
        if iteration == n_iterations or iteration % _steps_per_checkpoint(network) == 0:
            labels = state.advance(labels)
    return with_group_size(labels, "label").selectExpr(
        "node AS author_id", "label AS community_id", "group_size AS community_size"
    )


def _steps_per_checkpoint(network: Neighbourhoods) -> int:
    """Return the checkpoint interval. With cohorts each step rereads its input, so chaining would blow up the plan."""
    return 1 if network.has_cohorts else STEPS_PER_CHECKPOINT
