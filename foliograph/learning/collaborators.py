"""Collaborator recommendations using link prediction trained on past co-authorships."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.learning.logistic import INTERCEPT, fit_weights
from foliograph.network.introductions import HUB_DEGREE, TwoHopCandidates
from foliograph.network.neighbourhoods import LARGE_TEAM, PAIR, Neighbourhoods
from foliograph.operators.pairs import ring_pairs
from foliograph.operators.parallel import run_concurrently
from foliograph.operators.ranking import hash_sample
from foliograph.sources.scratch import materialize
from foliograph.sources.tables import Graph

# Features computed for each author in a pair.
AUTHOR_FEATURES = ["log_output", "log_coauthors", "idle_years"]
# Fallback weights for when there is too little history to train on.
PRIOR = {INTERCEPT: -3.0, "log_common": 1.0} | dict.fromkeys(AUTHOR_FEATURES, 0.0)


def suggest_collaborators(
    graph: Graph,
    last_year: int = 2020,
    k: int = 5,
    training_years: int = 3,
    max_examples: int = 200_000,
    large_team: int = LARGE_TEAM,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Return each author's top k two-hop candidates (co-authors of co-authors), using only articles up to `last_year`.

    A logistic regression is trained on at most `max_examples` two-hop pairs from the network `training_years` earlier,
    labelled by whether they had co-authored by `last_year`. Its features are the exact number of common co-authors and
    the `AUTHOR_FEATURES` of both authors. All candidates are ranked by score, the predicted probability. `large_team`
    and `hub_degree` only tune execution and do not affect the result.
    """
    past_articles = graph.article_years().filter(F.col("year") <= last_year)
    history = materialize(graph.authorships().join(past_articles, "article_id"))
    train_history = history.filter(F.col("year") <= last_year - training_years)

    def build_snapshot(
        authorships: DataFrame, year: int
    ) -> tuple[TwoHopCandidates, DataFrame]:
        network = Neighbourhoods.of(
            authorships.select("author_id").distinct(), authorships, large_team
        )
        return TwoHopCandidates(network, authorships, hub_degree), materialize(
            _build_author_features(authorships, network, year)
        )

    tasks = [
        partial(build_snapshot, train_history, last_year - training_years),
        partial(build_snapshot, history, last_year),
        partial(_sample_two_hop_pairs, train_history, max_examples),
    ]
    (train_candidates, train_features), (candidates, features), sampled_pairs = (
        run_concurrently(history.sparkSession, tasks)
    )
    weights = fit_weights(
        _build_training_examples(
            sampled_pairs, train_candidates, train_features, candidates.network
        ),
        PRIOR,
    )
    if weights["log_common"] <= 0:
        weights = PRIOR
    # Round away floating-point noise from the nondeterministic order in which partitions are summed.
    weights = {name: round(weight, 6) for name, weight in weights.items()}

    author_scores = features.select(
        "node",
        sum(weights[name] * F.col(name) for name in AUTHOR_FEATURES).alias(
            "own_appeal"
        ),
    )
    ranking_score = weights["log_common"] * F.log("n_common") + F.col("appeal")
    top_k = candidates.best(
        author_scores.toDF("other", "appeal"), ranking_score, k
    ).join(author_scores, "node")
    score = 1 / (
        1 + F.exp(-(ranking_score + (F.col("own_appeal") + weights[INTERCEPT])))
    )
    return top_k.select(*PAIR, "n_common", "rank", score).toDF(
        "author_id", "candidate_id", "n_common", "rank", "score"
    )


def _build_author_features(
    authorships: DataFrame, network: Neighbourhoods, year: int
) -> DataFrame:
    activity = authorships.groupBy(F.col("author_id").alias("node")).agg(
        F.log(F.count("*")).alias("log_output"),
        F.log1p(year - F.max("year")).alias("idle_years"),
    )
    return activity.join(
        network.sizes().select("node", F.log("size").alias("log_coauthors")), "node"
    )


def _sample_two_hop_pairs(authorships: DataFrame, limit: int) -> DataFrame:
    """Sample pairs with a common co-author by taking one co-author from each of two articles by the same author."""
    coauthor_pairs = ring_pairs(
        authorships.select("article_id", "author_id"), "article_id", "author_id"
    )
    edges = materialize(coauthor_pairs.select("a", "b").distinct().toDF("via", "mate"))
    pairs = (
        ring_pairs(edges, "via", "mate")
        .select(F.least("a", "b"), F.greatest("a", "b"))
        .distinct()
        .toDF(*PAIR)
    )
    return materialize(hash_sample(materialize(pairs), PAIR, limit))


def _build_training_examples(
    sampled_pairs: DataFrame,
    train_candidates: TwoHopCandidates,
    features: DataFrame,
    label_network: Neighbourhoods,
) -> DataFrame:
    pairs = materialize(train_candidates.network.strangers(sampled_pairs))
    negatives = label_network.strangers(pairs).withColumn("label", F.lit(False))
    labelled = (
        train_candidates.with_common_coauthors(pairs)
        .join(negatives, PAIR, "left")
        .fillna(True, ["label"])
    )
    other_features = features.select("node", F.struct(*AUTHOR_FEATURES)).toDF(
        "other", "of_other"
    )
    return (
        labelled.join(features, "node")
        .join(other_features, "other")
        .selectExpr(
            "label",
            "ln(n_common) AS log_common",
            *[f"{name} + of_other.{name} AS {name}" for name in AUTHOR_FEATURES],
        )
    )
