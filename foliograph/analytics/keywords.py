"""Keyword rankings, trends and weights. The blank placeholder keyword is always excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliograph.functions.values import coalesce_zero
from foliograph.operators.joins import join_aggregate
from foliograph.operators.pairs import tiled_pairs, with_group_size
from foliograph.operators.ranking import top_k, top_k_with_total
from foliograph.sources.scratch import materialize, materialize_all
from foliograph.sources.tables import Graph


def top_keywords(graph: Graph, k: int = 3) -> DataFrame:
    """Return each article's k most frequent keywords."""
    ranked = top_k(
        graph.keyword_uses(),
        ["article_id"],
        [F.desc_nulls_last("term_count"), "keyword_id"],
        k,
    )
    return ranked.join(graph.keywords, "keyword_id").select(
        "article_id", "rank", "keyword_id", "keyword", "tag", "term_count"
    )


def top_articles(graph: Graph, k: int = 10) -> DataFrame:
    """Return each keyword's top k stored articles by term count, with the keyword's document frequency."""
    edges = graph.keyword_uses().join(graph.articles, "article_id", "left_semi")
    ranked = top_k_with_total(
        edges,
        ["keyword_id"],
        [F.desc_nulls_last("term_count"), "article_id"],
        k,
        "n_articles",
    )
    return ranked.join(graph.articles, "article_id").select(
        "keyword_id", "rank", "article_id", "full_title", "term_count", "n_articles"
    )


def yearly_usage(graph: Graph) -> DataFrame:
    """Count articles per keyword and year, ignoring case and tag. Return (term, year, n_articles)."""
    terms = graph.real_keywords().select("keyword_id", F.lower("keyword").alias("term"))
    article_terms = (
        graph.present_in.join(terms, "keyword_id")
        .select("term", "article_id")
        .distinct()
    )
    with_year = article_terms.join(graph.article_years().dropna(), "article_id")
    return with_year.groupBy("term", "year").agg(F.count("*").alias("n_articles"))


def trends(graph: Graph) -> DataFrame:
    """Return `yearly_usage` with each term's `share` of all stored articles in that year."""
    usage = join_aggregate(
        yearly_usage(graph), graph.article_years().groupBy("year").count(), "year"
    )
    return usage.selectExpr("term", "year", "n_articles", "n_articles / count AS share")


def fastest_growing_terms(
    graph: Graph, k: int = 20, min_articles: int = 3
) -> DataFrame:
    """Return each year's top k terms by year-over-year growth, with add-one smoothing to dampen new terms."""
    # Each term has one row per year, so window partitions stay small even for very frequent terms.
    prior_year = Window.partitionBy("term").orderBy("year").rangeBetween(-1, -1)
    yoy_counts = yearly_usage(graph).withColumn(
        "n_before", coalesce_zero(F.sum("n_articles").over(prior_year))
    )
    growing_terms = yoy_counts.filter(F.col("n_articles") >= min_articles).filter(
        "n_articles > n_before"
    )
    scored = growing_terms.withColumn(
        "growth", F.expr("(n_articles + 1) / (n_before + 1)")
    )
    ranked = top_k(
        scored, ["year"], [F.desc("growth"), F.desc("n_articles"), "term"], k
    )
    return ranked.select("year", "rank", "term", "n_articles", "n_before", "growth")


def tfidf_weights(graph: Graph) -> DataFrame:
    """Compute the TF-IDF weight of each keyword edge, both raw and L2-normalized per article."""
    edges = materialize(graph.keyword_uses().filter("term_count >= 1"))
    total_articles = edges.select("article_id").distinct().count()
    doc_freq = edges.groupBy("keyword_id").agg(F.count("*").alias("n_articles"))
    weight = F.col("term_count") * (1 + F.log(total_articles / F.col("n_articles")))
    weighted = join_aggregate(edges, doc_freq, "keyword_id").withColumn(
        "weight", weight
    )
    l2_norms = weighted.groupBy("article_id").agg(
        F.expr("sqrt(sum(weight * weight)) AS length")
    )
    return join_aggregate(weighted, l2_norms, "article_id").selectExpr(
        "article_id",
        "keyword_id",
        "term_count",
        "n_articles",
        "weight",
        "weight / length AS unit_weight",
    )


def cooccurrence(graph: Graph, min_articles: int = 3) -> DataFrame:
    """Return keyword pairs that co-occur in at least `min_articles` articles, with their lift.

    Every qualifying pair must co-occur outside the `min_articles - 1` articles with the most keywords, so pair
    generation skips those articles. Instead, they are collected into a list per keyword, and the size of the
    intersection of a pair's two lists is added to its count afterwards.
    """
    edges = materialize(graph.keyword_uses().drop("term_count"))
    keyword_counts = edges.groupBy("article_id").count()
    total_articles = keyword_counts.count()
    longest_articles = (
        keyword_counts.orderBy(F.desc("count"), "article_id")
        .limit(min_articles - 1)
        .collect()
    )
    in_longest = F.col("article_id").isin([row.article_id for row in longest_articles])

    doc_freq = edges.groupBy("keyword_id").agg(F.count("*").alias("reach"))
    frequent, skipped = materialize_all(
        doc_freq.filter(F.col("reach") >= min_articles),
        edges.filter(in_longest)
        .groupBy("keyword_id")
        .agg(F.collect_list("article_id").alias("longest")),
    )
    candidates = edges.filter(~in_longest).join(frequent, "keyword_id", "left_semi")
    pairs = (
        tiled_pairs(
            with_group_size(candidates, "article_id"), "article_id", "keyword_id"
        )
        .groupBy("a", "b")
        .count()
    )

    pairs = pairs.join(skipped.toDF("a", "longest_a"), "a", "left").join(
        skipped.toDF("b", "longest_b"), "b", "left"
    )
    n_articles = F.col("count") + coalesce_zero(
        F.array_size(F.array_intersect("longest_a", "longest_b"))
    )
    frequent_pairs = pairs.select("a", "b", n_articles.alias("n_articles")).filter(
        F.col("n_articles") >= min_articles
    )
    enriched = frequent_pairs.join(frequent.toDF("a", "reach_a"), "a").join(
        frequent.toDF("b", "reach_b"), "b"
    )
    lift = (
        F.col("n_articles")
        * float(total_articles)
        / (F.col("reach_a").cast("double") * F.col("reach_b"))
    )
    return enriched.select("a", "b", "n_articles", lift).toDF(
        "keyword_a", "keyword_b", "n_articles", "lift"
    )
