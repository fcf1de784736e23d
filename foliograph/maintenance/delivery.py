"""Incremental build that merges a delivery (a batch of parsed articles) into the stored graph."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.extract.keywords import KeywordCounter
from foliograph.maintenance.refresh import refresh_keyword_edges, refresh_wrote_edges
from foliograph.maintenance.upsert import upsert_articles
from foliograph.operators.parallel import run_concurrently
from foliograph.operators.unions import union_all
from foliograph.schema import ARTICLE, PRESENT_IN, WROTE
from foliograph.sources.store import Store
from foliograph.sources.tables import Graph


def merge_delivery(
    graph: Graph, records: DataFrame, count_keywords: KeywordCounter, store: Store
) -> DataFrame:
    """Upsert each incoming article and replace its authors and keywords with those of its latest record.

    Publishes all five graph tables. To recover from a partial failure, rerun on `graph.updated_by(store)`.
    Returns (label, action, n): the number of articles and edges per action.
    """
    article_report = upsert_articles(
        graph, records, store, referrers=[graph.wrote, graph.present_in]
    )
    graph = graph.updated_by(store)
    refresh_tasks = [
        partial(refresh_wrote_edges, graph, records, store),
        partial(refresh_keyword_edges, graph, records, count_keywords, store),
    ]
    wrote_report, present_in_report = run_concurrently(store.spark, refresh_tasks)
    reports = {
        ARTICLE.label: article_report,
        WROTE.label: wrote_report,
        PRESENT_IN.label: present_in_report,
    }
    actions = union_all(
        report.select(F.lit(label).alias("label"), "action")
        for label, report in reports.items()
    )
    return actions.groupBy("label", "action").agg(F.count("*").alias("n"))
