"""Streaming jobs for edges: deduplication, edge-to-article matching and dangling edge monitoring."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foliograph.operators.joins import filter_aggregate_by_keys
from foliograph.operators.parallel import run_concurrently
from foliograph.operators.ranking import first_per
from foliograph.operators.unions import union_all
from foliograph.schema import TABLE_SCHEMAS, WROTE
from foliograph.sources.scratch import RollingTable
from foliograph.sources.store import Store
from foliograph.sources.tables import Graph
from foliograph.streaming.runtime import start
from foliograph.streaming.upsert import UpsertTable

SECONDS_PER_HOUR = 3_600
MICROS_PER_SECOND = 1_000_000


class EdgeDeduplicator:
    """Deduplicates an at-least-once stream of `wrote` edges into a table.

    The key is (author_id, article_id, priority), so a write retried under a new edge_id is also a duplicate.
    The earliest row is kept even if it arrives last. The stream is stateless because the table merges rows by key.
    """

    KEY = ("author_id", "article_id", "priority")

    def __init__(self, store: Store):
        self.table = UpsertTable(
            store, "distinct_wrote_edges", TABLE_SCHEMAS[WROTE.table], self._earliest
        )

    def start(self, edges: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a `wrote_edges` stream."""
        return self.table.follow(edges, interval, self._earliest)

    def result(self) -> DataFrame:
        """Return the deduplicated edges processed so far."""
        return self.table.read()

    def _earliest(self, edges: DataFrame) -> DataFrame:
        return first_per(edges, list(self.KEY), ["loaded_at", "edge_id"])


class EdgeArticleMatcher:
    """Joins `wrote` edges to their articles when both were loaded within `max_lag_seconds` of each other.

    Each article and edge is stored once, in a table rather than in streaming state. Unmatched edges stay pending
    until their article arrives. Each micro-batch runs as a batch join, so Spark can split skewed keys across tasks.
    """

    _ARTICLE = "article struct<pmid string, loaded_at timestamp>"

    def __init__(self, store: Store, max_lag_seconds: int = SECONDS_PER_HOUR):
        self.store = store
        self.max_lag_seconds = max_lag_seconds
        self.articles = UpsertTable(
            store, "seen_articles", f"article_id bigint, {self._ARTICLE}", lambda df: df
        )
        prefer_matched = partial(
            first_per, groups=["edge_id"], order=[F.desc_nulls_last("article")]
        )
        self.edges = UpsertTable(
            store,
            "seen_edges",
            f"{TABLE_SCHEMAS[WROTE.table]}, {self._ARTICLE}",
            prefer_matched,
        )
        self._batch = RollingTable()

    def start(
        self, edges: DataFrame, articles: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on `wrote_edges` and `article_vertices` streams."""
        events = union_all(
            [
                edges,
                articles.selectExpr("article_id", "struct(pmid, loaded_at) AS article"),
            ]
        )
        return start(
            events.writeStream.foreachBatch(self._match),
            self.store,
            "edge_article_match",
            interval,
        )

    def result(self) -> DataFrame:
        """Return the edges matched so far."""
        lag = F.unix_micros("loaded_at") - F.unix_micros("article.loaded_at")
        matched = self.edges.read().filter(
            F.abs(lag) <= self.max_lag_seconds * MICROS_PER_SECOND
        )
        return matched.select(
            "edge_id",
            "author_id",
            "article_id",
            "priority",
            "article.pmid",
            lag.alias("lag_micros"),
        )

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self._batch.advance(batch_df)
        new_edges = batch_df.filter("article IS NULL").drop("article")
        new_articles = batch_df.filter("article IS NOT NULL").select(
            "article_id", "article"
        )
        existing_articles = self.articles.unmerged_before(batch_id).drop("batch_id")
        lookup = filter_aggregate_by_keys(
            existing_articles, new_edges, ["article_id"]
        ).union(new_articles)
        pending = (
            self.edges.unmerged_before(batch_id)
            .filter("article IS NULL")
            .drop("article", "batch_id")
        )
        changes = new_edges.join(lookup, "article_id", "left").unionByName(
            pending.join(new_articles, "article_id")
        )
        upserts = [
            partial(self.edges.upsert, changes, batch_id),
            partial(self.articles.upsert, new_articles, batch_id),
        ]
        run_concurrently(batch_df.sparkSession, upserts)


class DanglingEdgeMonitor:
    """Tracks duplicate rows, dangling edges and null term counts in a `present_in` edge stream, per UTC hour.

    Streaming state identifies new edges. The joins to the vertex tables then run as a batch job, so Spark
    can split skewed keywords across tasks. Each micro-batch adds its counts to the table.
    """

    COUNTS = (
        "n_rows",
        "n_edges",
        "n_missing_article",
        "n_missing_keyword",
        "n_null_count",
    )

    def __init__(self, store: Store):
        schema = ", ".join(
            ["hour_start timestamp", *[f"{name} bigint" for name in self.COUNTS]]
        )
        self.table = UpsertTable(store, "hourly_edge_health", schema, self._add_up)
        self._batch = RollingTable()

    def start(
        self, edges: DataFrame, graph: Graph, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume checking a `present_in_edges` stream against the vertices of `graph`."""
        distinct_edges = edges.dropDuplicates(["edge_id"])
        load_times = edges.select("loaded_at")
        return self.table.follow(
            union_all([distinct_edges, load_times]),
            interval,
            partial(self._count, graph),
        )

    def result(self) -> DataFrame:
        """Return the hourly counts accumulated so far."""
        return self.table.read()

    def _count(self, graph: Graph, batch_df: DataFrame) -> DataFrame:
        """Compute the hourly counts for one micro-batch.

        The batch has one row with a null edge_id per input row, plus one row with an edge_id per new edge.
        """
        hour = F.timestamp_seconds(
            F.floor(F.unix_seconds("loaded_at") / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
        )
        batch_df = self._batch.advance(batch_df.withColumn("hour_start", hour))
        edge_counts = (
            batch_df.filter("edge_id IS NOT NULL")
            .join(
                graph.articles.selectExpr("article_id", "true AS has_article"),
                "article_id",
                "left",
            )
            .join(
                graph.keywords.selectExpr("keyword_id", "true AS has_keyword"),
                "keyword_id",
                "left",
            )
            .groupBy("hour_start")
            .agg(
                F.count("*").alias("n_edges"),
                F.count_if(F.isnull("has_article")).alias("n_missing_article"),
                F.count_if(F.isnull("has_keyword")).alias("n_missing_keyword"),
                F.count_if(F.isnull("term_count")).alias("n_null_count"),
            )
        )
        row_counts = (
            batch_df.filter("edge_id IS NULL")
            .groupBy("hour_start")
            .agg(F.count("*").alias("n_rows"))
        )
        return row_counts.join(edge_counts, "hour_start", "left").fillna(0)

    def _add_up(self, counts: DataFrame) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in self.COUNTS]
        return counts.groupBy("hour_start").agg(
            *totals, F.max("batch_id").alias("batch_id")
        )
