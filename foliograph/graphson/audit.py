"""Integrity checks for a GraphSON dump. Each takes the output of `vertex_lines` or `project_edge_targets`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.functions.values import any_non_empty, case_when, coalesce_blank
from foliograph.graphson.reader import explode_edges, first_value, project_edge_targets
from foliograph.operators.joins import join_aggregate
from foliograph.operators.ranking import first_per
from foliograph.operators.unions import union_all
from foliograph.schema import ARTICLE_FIELDS, EDGE_KINDS, ID_TRIPLE
from foliograph.sources.scratch import materialize
from foliograph.sources.store import Store

EDGE_KEY = ["source_id", "edge_label", "target_id"]


def audit_edges(vertices: DataFrame, store: Store) -> DataFrame:
    """Return one row of referential integrity metrics for the dump, and publish `missing_keyword_targets`.

    Counts the articles that no author or keyword references, the targets that are not articles, and the
    keyword lines that reference such targets. Also reports the first article id and the first wrote
    target, since comparing the two reveals mismatched id formats.
    """
    vertices = materialize(project_edge_targets(vertices))
    edges = _explode_outline_edges(vertices)
    roles = edges.select("target_id", F.col("edge_label").alias("role")).union(
        vertices.filter("label = 'article'").select("vertex_id", "label")
    )
    targets = roles.groupBy("target_id").agg(
        *[
            F.bool_or(F.col("role") == role).alias(role)
            for role in ("article", "wrote", "present_in")
        ]
    )
    missing = store.write(
        "missing_keyword_targets",
        targets.filter("present_in AND NOT article").select("target_id"),
    )
    dangling_keyword_edges = edges.filter("label = 'keyword'").join(
        missing, "target_id", "left_semi"
    )
    metrics = union_all(
        [
            targets.selectExpr(
                "count_if(article AND NOT wrote) AS articles_without_wrote",
                "count_if(wrote AND NOT article) AS wrote_targets_missing",
                "count_if(article AND NOT present_in) AS articles_without_keywords",
                "count_if(present_in AND NOT article) AS keyword_targets_missing",
            ),
            dangling_keyword_edges.selectExpr(
                "count(DISTINCT line_id) AS keywords_affected"
            ),
            vertices.selectExpr(
                "count_if(label = 'keyword') AS keywords_total",
                "min_by(vertex_id, line_id) FILTER (WHERE label = 'article') AS first_article_id",
            ),
            edges.filter("label = 'author'").selectExpr(
                "min_by(target_id, struct(line_id, position)) AS first_wrote_target"
            ),
        ]
    )
    return metrics.select([F.max(name).alias(name) for name in metrics.columns])


def dangling_edges(adjacency_lists: DataFrame) -> DataFrame:
    """Return the distinct author and keyword edges whose target is not an article, with occurrence counts."""
    known_vertices = adjacency_lists.groupBy(F.col("vertex_id").alias("target_id")).agg(
        F.bool_or(F.col("label") == "article").alias("is_article")
    )
    resolved_edges = join_aggregate(
        _explode_outline_edges(adjacency_lists), known_vertices, "target_id", "left"
    )
    return (
        resolved_edges.filter("is_article IS NOT TRUE")
        .groupBy(EDGE_KEY)
        .agg(
            F.count("*").alias("n_copies"),
            (F.count("is_article") > 0).alias("target_exists"),
        )
    )


def asymmetric_edges(vertices: DataFrame) -> DataFrame:
    """Return edges that are listed at only one endpoint, or with different weights at the two endpoints."""
    per_weight = (
        explode_edges(vertices)
        .groupBy(*EDGE_KEY, "weight")
        .agg(
            F.bool_or(F.col("direction") == "in").alias("at_target"),
            F.bool_or(F.col("direction") == "out").alias("at_source"),
        )
    )
    problem = (
        F.when(~F.bool_or("at_target"), "out_only")
        .when(~F.bool_or("at_source"), "in_only")
        .when(F.bool_or(F.col("at_target") != F.col("at_source")), "weight_differs")
    )
    return (
        per_weight.groupBy(EDGE_KEY)
        .agg(problem.alias("problem"))
        .filter("problem IS NOT NULL")
    )


def reconcile_articles(vertices: DataFrame, stored_articles: DataFrame) -> DataFrame:
    """Reconcile the dump's articles with the stored articles by id triple, skipping all-blank triples."""
    fields = [coalesce_blank(first_value(name)).alias(name) for name in ARTICLE_FIELDS]
    article_lines = vertices.filter("label = 'article'").select(
        "vertex_id", "line_id", *fields
    )
    dump_df = first_per(article_lines, ["vertex_id"], ["line_id"]).select(
        *ARTICLE_FIELDS, F.lit(True).alias("in_dump")
    )
    stored_df = stored_articles.fillna("", ARTICLE_FIELDS).select(
        *ARTICLE_FIELDS, F.lit(False).alias("in_dump")
    )
    variants = (
        dump_df.union(stored_df)
        .filter(any_non_empty(ID_TRIPLE))
        .groupBy(ARTICLE_FIELDS)
        .agg(
            F.count_if("in_dump").alias("dumped"),
            F.count_if(~F.col("in_dump")).alias("stored"),
        )
    )
    status = (
        F.when(F.sum("stored") == 0, "dump_only")
        .when(F.sum("dumped") == 0, "store_only")
        .when(F.min(F.least("dumped", "stored")) > 0, "same")
        .otherwise("differs")
    )
    return variants.groupBy(ID_TRIPLE).agg(
        F.sum("dumped").alias("n_dump"),
        F.sum("stored").alias("n_store"),
        status.alias("status"),
    )


def _explode_outline_edges(adjacency_lists: DataFrame) -> DataFrame:
    """Explode author lines into wrote edges and keyword lines into present_in edges."""
    return adjacency_lists.select(
        "line_id",
        "label",
        F.col("vertex_id").alias("source_id"),
        case_when(
            F.col("label"), {kind.source.label: kind.label for kind in EDGE_KINDS}
        ).alias("edge_label"),
        F.posexplode("targets").alias("position", "target_id"),
    )
