"""Find two-hop neighbours (co-authors of co-authors) as candidates for collaborator recommendations.

All neighbours of a hub or a large team are within two hops of each other, which yields too many pairs to enumerate.
Authors with identical relations to all hubs and large teams are therefore grouped into an equivalence class (`circle`),
and those common neighbours are counted once per pair of circles. All counts and rankings match those on the full graph.
See `neighbourhoods` for the definitions of direct links, cohorts and cohort overlaps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliograph.functions.values import coalesce_zero
from foliograph.network.neighbourhoods import PAIR, Neighbourhoods, both_ways
from foliograph.operators.cohorts import cohort_memberships, find_cohorts
from foliograph.operators.joins import join_aggregate
from foliograph.operators.pairs import tiled_pairs, with_group_size
from foliograph.operators.parallel import ensure_parallelism
from foliograph.operators.ranking import add_group_row_numbers, top_k
from foliograph.operators.unions import union_all
from foliograph.sources.scratch import materialize, materialize_all

HUB_DEGREE = 1_024

_CIRCLE_COLUMNS = ["circle", "other_circle"]
# Number of common co-authors of two circles within one pool, given their `stake` structs `a` and `b`.
_COMMON_IN_POOL = "if(a.whole OR b.whole, least(a.n, b.n), 0)"


class TwoHopCandidates:
    """Candidate (node, other) pairs of authors who are not co-authors but have a co-author in common.

    A broker is an author with at most `hub_degree` direct links; a hub has more. The threshold affects execution only,
    not results. A `pool` is a hub or a cohort, and a circle's `stake` holds its number of co-authors in that pool.
    """

    def __init__(
        self,
        network: Neighbourhoods,
        authorships: DataFrame,
        hub_degree: int = HUB_DEGREE,
    ):
        self.network = network
        self._authorships = authorships
        links_with_degree = materialize(
            with_group_size(network.direct.toDF("via", "node"), "via")
        )
        self._broker_contacts = links_with_degree.filter(
            F.col("group_size") <= hub_degree
        )
        self._n_links = network.links.groupBy("node").agg(F.count("*").alias("n_links"))

        relations = [
            links_with_degree.filter(F.col("group_size") > hub_degree).selectExpr(
                "node", "'hub' AS kind", "via", "1L AS n"
            ),
            network.ties.selectExpr(
                "node", "'tie' AS kind", "other_cohort AS via", "n_ties AS n"
            ),
            network.cohorts.selectExpr(
                "node", "'member' AS kind", "cohort AS via", "0L AS n"
            ),
        ]
        relations = union_all(relations).selectExpr(
            "node", "struct(kind, via, n) AS relation"
        )
        circles = materialize(
            find_cohorts(relations, "node", "relation").select("node", "cohort")
        )
        self._circles = circles.toDF("node", "circle")
        circle_relations = cohort_memberships(relations, circles, "node").selectExpr(
            "cohort AS circle", "relation.*"
        )
        self._stakes = materialize(self._stakes_of(circle_relations))

    def with_common_coauthors(self, pairs: DataFrame) -> DataFrame:
        """Add the exact `n_common` to distinct (node, other) pairs of authors who are not co-authors."""
        pairs_with_degrees = pairs.join(self._n_links, "node", "left").join(
            self._n_links.toDF("other", "n_other"), "other", "left"
        )
        oriented_pairs = pairs_with_degrees.selectExpr(
            *PAIR,
            "if(n_links < n_other, node, other) AS lesser",
            "if(n_links < n_other, other, node) AS greater",
        )
        broker_links = self._broker_contacts.select("via", "node")
        paths = oriented_pairs.join(broker_links.toDF("via", "lesser"), "lesser")
        paths = paths.join(broker_links.toDF("via", "greater"), ["via", "greater"])
        broker_counts = paths.groupBy(PAIR).agg(F.count("*").alias("n_brokers"))

        circle_pairs = self._with_circles(pairs).select(_CIRCLE_COLUMNS).distinct()
        shared_pools = circle_pairs.join(
            self._stakes.toDF("circle", "pool", "a"), "circle"
        )
        shared_pools = shared_pools.join(
            self._stakes.toDF("other_circle", "pool", "b"), ["other_circle", "pool"]
        )
        pooled_counts = shared_pools.groupBy(_CIRCLE_COLUMNS).agg(
            F.expr(f"sum({_COMMON_IN_POOL}) AS n_pooled")
        )
        return self._add_up(pairs.join(broker_counts, PAIR, "left"), pooled_counts)

    def best(self, author_weights: DataFrame, score: Column, k: int) -> DataFrame:
        """Return each author's top k candidates by `score` as (node, other, n_common, appeal, rank).

        `author_weights` holds (other, appeal) for every author. `score` must be non-decreasing in both n_common and
        appeal. Ties are broken by higher appeal, then by lower id.
        """
        order = [score.desc(), F.desc("appeal"), "other"]
        pooled_counts = materialize(self._pooled_counts())
        broker_counts = self.network.strangers(
            self._paths_through_brokers()
            .groupBy(PAIR)
            .agg(F.count("*").alias("n_brokers"))
        )
        top_via_brokers = top_k(
            both_ways(self._add_up(broker_counts, pooled_counts)).join(
                author_weights, "other"
            ),
            ["node"],
            order,
            k,
        )
        candidates = top_via_brokers.drop("rank").unionByName(
            self._best_by_pools(pooled_counts, author_weights, order, k)
        )
        return top_k(
            candidates.groupBy(*PAIR, "appeal").agg(
                F.max("n_common").alias("n_common")
            ),
            ["node"],
            order,
            k,
        )

    def _paths_through_brokers(self) -> DataFrame:
        """Return one (node, other) row per broker connecting the pair, with the lower id first.

        Authors with the same largest article are already co-authors, so only neighbours whose largest articles differ
        are paired. Otherwise the cost would be cubic in team size.
        """
        by_author = with_group_size(self._authorships, "article_id").groupBy(
            F.col("author_id").alias("node")
        )
        largest_articles = by_author.agg(
            F.max(F.struct("group_size", "article_id"))["article_id"].alias("home")
        )
        by_broker_and_article = (
            self._broker_contacts.join(largest_articles, "node")
            .repartition("via")
            .groupBy("via", "home")
        )
        by_broker = by_broker_and_article.agg(
            F.collect_list("node").alias("party")
        ).groupBy("via")
        neighbour_groups = ensure_parallelism(
            materialize(by_broker.agg(F.collect_list("party").alias("parties")))
        )
        exploded = neighbour_groups.selectExpr(
            "parties", "posexplode(parties) AS (i, party)"
        )
        exploded = exploded.selectExpr(
            "party", "explode(flatten(slice(parties, 1, i))) AS a"
        )
        return exploded.selectExpr("a", "explode(party) AS b").selectExpr(
            "least(a, b) AS node", "greatest(a, b) AS other"
        )

    def _stakes_of(self, relations: DataFrame) -> DataFrame:
        """Return (circle, pool, stake); `whole` is true for a circle's hubs and for cohorts that overlap its own."""
        cohort_sizes = self.network.other_cohorts.groupBy("other_cohort").agg(
            F.count("*").alias("n")
        )
        memberships = relations.filter("kind = 'member'").selectExpr(
            "circle", "kind", "via AS cohort"
        )
        overlapping_cohorts = join_aggregate(
            memberships.join(self.network.overlaps, "cohort"),
            cohort_sizes,
            "other_cohort",
        )
        pool_relations = union_all(
            [
                relations.filter("kind != 'member'"),
                overlapping_cohorts.withColumnRenamed("other_cohort", "via"),
            ]
        )
        return pool_relations.selectExpr(
            "circle",
            "struct(kind = 'hub' AS is_hub, via) AS pool",
            "struct(circle, kind != 'tie' AS whole, n) AS stake",
        )

    def _pooled_counts(self) -> DataFrame:
        """Return (circle, other_circle, n_pooled) for circles with common co-authors but no shared large team."""
        cross_circle_pairs = tiled_pairs(
            with_group_size(self._stakes.drop("circle"), "pool"), "pool", "stake"
        ).select("a", "b")
        all_pairs = cross_circle_pairs.selectExpr(
            "stack(2, a, b, b, a) AS (a, b)"
        ).union(self._stakes.select("stake", "stake"))
        counts = all_pairs.groupBy(
            F.col("a.circle").alias("node"), F.col("b.circle").alias("other")
        )
        counts = counts.agg(F.expr(f"sum({_COMMON_IN_POOL}) AS n_pooled")).filter(
            "n_pooled > 0"
        )
        # A circle's id is that of a representative author, who has the same large teams as every other member.
        return self.network.outside_large_teams(counts).toDF(
            *_CIRCLE_COLUMNS, "n_pooled"
        )

    def _best_by_pools(
        self, pooled_counts: DataFrame, author_weights: DataFrame, order: list, k: int
    ) -> DataFrame:
        """Return a superset of each author's top k candidates when brokers are excluded from the count.

        Candidates are ranked once per circle. The ranking may include an author's direct co-authors and the author
        themselves, so k + n_links + 1 rows are fetched per author before filtering.
        """
        author_limits = self._circles.join(self._n_links, "node", "left")
        author_limits = author_limits.select(
            "node", "circle", (coalesce_zero("n_links") + k + 1).alias("n_wanted")
        )
        members = self._circles.toDF("other", "other_circle").join(
            author_weights, "other"
        )
        author_limits, members = materialize_all(
            author_limits, add_group_row_numbers(members, ["other_circle"], order[1:])
        )
        circle_limits = pooled_counts.join(
            author_limits.groupBy("circle").agg(F.max("n_wanted").alias("n_wanted")),
            "circle",
        )
        candidates = _join_first_n(circle_limits, members, "other_circle")
        candidates = candidates.selectExpr(
            "circle", "other", "appeal", "n_pooled AS n_common"
        )
        rankings = materialize(
            add_group_row_numbers(materialize(candidates), ["circle"], order)
        )
        return self.network.strangers(
            _join_first_n(author_limits, rankings, "circle").select(
                *PAIR, "n_common", "appeal"
            )
        )

    def _with_circles(self, pairs: DataFrame) -> DataFrame:
        other_circles = self._circles.toDF("other", "other_circle")
        return pairs.join(self._circles, "node", "left").join(
            other_circles, "other", "left"
        )

    def _add_up(self, broker_counts: DataFrame, pooled_counts: DataFrame) -> DataFrame:
        joined_counts = join_aggregate(
            self._with_circles(broker_counts), pooled_counts, _CIRCLE_COLUMNS, "left"
        )
        return joined_counts.select(
            *PAIR,
            (coalesce_zero("n_brokers") + coalesce_zero("n_pooled")).alias("n_common"),
        )


def _join_first_n(limits: DataFrame, ranked: DataFrame, group_column: str) -> DataFrame:
    """Join each row of `limits` to the first `n_wanted` rows of its group, by position to avoid joining the rest."""
    limits_with_sizes = limits.join(
        ranked.filter("position = 0").select(group_column, "group_size"), group_column
    )
    positions = limits_with_sizes.withColumn(
        "position", F.expr("explode(sequence(0, least(n_wanted, group_size) - 1))")
    )
    return positions.drop("group_size").join(ranked, [group_column, "position"])
