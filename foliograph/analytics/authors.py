"""Article bylines and publication statistics for authors and affiliations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.functions.values import coalesce_blank
from foliograph.operators.cohorts import top_items_by_groups
from foliograph.operators.joins import join_aggregate
from foliograph.operators.pairs import tiled_pairs, with_group_size
from foliograph.sources.scratch import materialize
from foliograph.sources.tables import Graph


def build_bylines(graph: Graph) -> DataFrame:
    """Format each article's named authors as 'Surname, First; ...', ordered by earliest position, then by id."""
    full_name = F.concat_ws(
        ", ", coalesce_blank("sur_name"), F.nullif("first_name", F.lit(""))
    )
    names = graph.named_authors().select("author_id", full_name.alias("name"))
    ranks = graph.wrote.groupBy("article_id", "author_id").agg(
        F.min("priority").alias("priority")
    )
    entry = F.struct(F.isnull("priority"), "priority", "author_id", "name")
    teams = (
        ranks.join(names, "author_id")
        .groupBy("article_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("team"))
    )
    return graph.articles.join(teams, "article_id", "left").selectExpr(
        "article_id",
        "coalesce(array_size(team), 0) AS n_authors",
        "try_element_at(team.author_id, 1) AS first_author_id",
        "try_element_at(team.author_id, -1) AS last_author_id",
        "concat_ws('; ', team.name) AS byline",
    )


def compute_author_productivity(graph: Graph) -> DataFrame:
    """Compute each named author's stored article count, first/last authorships, fractional credit and active years."""
    priority = F.col("priority")
    roles = (
        graph.wrote.groupBy("article_id", "author_id")
        .agg(
            F.bool_or(priority == 1).alias("is_first"),
            F.max(priority).alias("priority"),
        )
        .join(graph.named_authors(), "author_id", "left_semi")
    )
    team_stats = roles.groupBy("article_id").agg(
        F.count("*").alias("team_size"), F.max(priority).alias("last_place")
    )
    return (
        join_aggregate(
            roles, team_stats.join(graph.article_years(), "article_id"), "article_id"
        )
        .groupBy("author_id")
        .agg(
            F.count("*").alias("n_articles"),
            F.count_if("is_first").alias("n_first"),
            F.count_if((priority == F.col("last_place")) & (priority > 1)).alias(
                "n_last"
            ),
            F.sum(1 / F.col("team_size")).alias("credit"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def keyword_profiles(graph: Graph, k: int = 5) -> DataFrame:
    """Return each named author's top k keywords by article count, with the share of their articles containing each."""
    ranked = top_items_by_groups(
        graph.authorships(),
        graph.keyword_uses(),
        "author_id",
        "article_id",
        "keyword_id",
        k,
    )
    article_counts = graph.wrote.groupBy("author_id").agg(
        F.count_distinct("article_id").alias("n_written")
    )
    enriched = ranked.join(article_counts, "author_id").join(
        graph.keywords, "keyword_id"
    )
    return enriched.selectExpr(
        "author_id",
        "rank",
        "keyword_id",
        "keyword",
        "n AS n_articles",
        "n / n_written AS share",
    )


def affiliation_pairs(graph: Graph) -> DataFrame:
    """Return affiliation pairs that share a stored article, with the count and year range of the shared articles."""
    authorships = graph.wrote.join(
        graph.author_keys().filter("affiliation != ''"), "author_id"
    )
    affiliations = authorships.select("article_id", "affiliation").distinct()
    with_year = materialize(
        with_group_size(affiliations, "article_id", graph.article_years()).filter(
            "group_size > 1"
        )
    )
    pairs = tiled_pairs(with_year, "article_id", "affiliation")
    return pairs.groupBy(
        F.col("a").alias("affiliation_a"), F.col("b").alias("affiliation_b")
    ).agg(
        F.count("*").alias("n_articles"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
