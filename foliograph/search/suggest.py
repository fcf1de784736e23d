"""Batched suggestions: keyword autocomplete and expert search by keyword."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.operators.cohorts import top_items_by_groups
from foliograph.operators.joins import (
    join_aggregate,
    filter_aggregate_by_keys,
    prefilter_by_keys,
)
from foliograph.operators.parallel import repartition_by_range
from foliograph.operators.ranking import top_k_with_total
from foliograph.sources.scratch import materialize
from foliograph.sources.tables import Graph


def autocomplete_keywords(graph: Graph, requests: DataFrame, k: int = 10) -> DataFrame:
    """Return the k most used keywords that start with the text of each 'keyword_text' request, ignoring case.

    Each keyword is truncated to every requested prefix length, which turns prefix matching into an equi-join. A short
    prefix matches a large share of all keywords, so each prefix is limited to its top k before joining the requests.
    """
    request_prefixes = requests.filter("kind = 'keyword_text'").select(
        "request_id", F.lower(F.trim("search_text")).alias("typed")
    )
    prefixes = materialize(
        request_prefixes.select("typed").filter("typed != ''").distinct()
    )
    # This set stays small: n distinct lengths require at least n * n / 2 characters of input.
    prefix_lengths = prefixes.agg(F.collect_set(F.length("typed"))).scalar()

    def explode_prefixes(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("lowered", F.lower("keyword")).withColumn(
            "length", F.explode(prefix_lengths)
        )
        eligible = exploded.filter("length <= length(lowered)")
        return prefilter_by_keys(
            eligible.selectExpr(*df.columns, "left(lowered, length) AS typed"),
            prefixes,
            ["typed"],
        )

    keywords = graph.keywords.select("keyword_id", "keyword", "tag")
    candidate_ids = materialize(explode_prefixes(keywords).select("keyword_id"))
    edges = prefilter_by_keys(
        graph.present_in.select("keyword_id", "article_id"),
        candidate_ids,
        ["keyword_id"],
    )
    edges = repartition_by_range(
        edges, graph.present_in.count(), "keyword_id", "article_id"
    )
    article_counts = edges.groupBy("keyword_id").agg(
        F.count_distinct("article_id").alias("n_articles")
    )
    candidates = materialize(
        prefilter_by_keys(keywords, candidate_ids, ["keyword_id"]).join(
            article_counts, "keyword_id", "left"
        )
    )
    hits = repartition_by_range(
        explode_prefixes(candidates.fillna(0, ["n_articles"])),
        candidate_ids.count(),
        "typed",
        "keyword_id",
    )
    top_hits = top_k_with_total(
        hits, ["typed"], [F.desc("n_articles"), "keyword_id"], k, "n_hits"
    )
    return join_aggregate(request_prefixes, top_hits, "typed").select(
        "request_id", "rank", "keyword_id", "keyword", "tag", "n_articles", "n_hits"
    )


def find_experts(graph: Graph, requests: DataFrame, k: int = 5) -> DataFrame:
    """Return the k authors with the most articles on each 'keyword' request's keyword, ignoring case and tag."""
    term = F.lower("keyword").alias("term")
    request_terms = requests.filter("kind = 'keyword' AND keyword != ''").select(
        "request_id", term
    )
    matches = materialize(
        join_aggregate(
            graph.keywords.select("keyword_id", term),
            request_terms.select("term").distinct(),
            "term",
        )
    )
    articles = (
        graph.present_in.join(matches, "keyword_id")
        .select("term", "article_id")
        .distinct()
    )
    top_authors = top_items_by_groups(
        articles, graph.authorships(), "term", "article_id", "author_id", k
    )
    return join_aggregate(request_terms, top_authors, "term").selectExpr(
        "request_id", "rank", "author_id", "n AS n_articles"
    )
