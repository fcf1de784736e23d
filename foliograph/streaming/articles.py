"""Streaming jobs for article XML ingestion and running author and keyword statistics."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foliograph.extract.authors import (
    explode_authors,
    explode_authors_with_first_mention,
)
from foliograph.extract.keywords import KeywordCounter, remove_stop_words
from foliograph.functions.keys import stable_id
from foliograph.functions.text import terms, word_counts
from foliograph.functions.values import any_non_empty, coalesce_blank
from foliograph.operators.joins import join_aggregate
from foliograph.operators.parallel import run_concurrently, ensure_parallelism
from foliograph.operators.ranking import latest_per_group, top_k
from foliograph.plans.staged_build import (
    build_edge_tables,
    add_vertex_id,
    build_vertex_tables,
)
from foliograph.schema import (
    ARTICLE_FIELDS,
    AUTHOR,
    AUTHOR_NAME,
    EDGE_KINDS,
    ID_TRIPLE,
    KEYWORD,
    string_columns_ddl,
)
from foliograph.sources.article_xml import (
    parse_files,
    get_readable_records,
    unreadable_files,
)
from foliograph.sources.scratch import RollingTable
from foliograph.sources.store import Store
from foliograph.streaming.runtime import start
from foliograph.streaming.upsert import UpsertTable

SECONDS_PER_DAY = 86_400

_REVISION_DDL = (
    "revision struct<article_id string, received_at timestamp, file_id bigint>"
)
_ARTICLES_SCHEMA = (
    f"{_REVISION_DDL}, n_deliveries bigint, {string_columns_ddl(ARTICLE_FIELDS)}"
)
_WROTE_SCHEMA = f"{_REVISION_DDL}, priority int, {string_columns_ddl(AUTHOR.key)}"
_PRESENT_IN_SCHEMA = (
    f"{_REVISION_DDL}, {string_columns_ddl(KEYWORD.key)}, term_count int"
)
_REJECTED_SCHEMA = (
    "file_id bigint, file_path string, n_bytes bigint, reason string, content binary"
)
_TOTALS_SCHEMA = (
    f"{string_columns_ddl(AUTHOR_NAME)}, n_records bigint, n_first bigint, first_seen timestamp, last_seen timestamp, "
    "claim struct<received_at timestamp, record_id bigint, earliness int, affiliation string>"
)


class XmlIngest:
    """Upserts the latest revision of each article, keyed by (pmid, pmc, doi), and its edges from incoming files.

    Each row has a `revision` struct of the article ID and the file's (received_at, file_id). Each table
    keeps the highest revision, so the result is independent of file arrival order.
    """

    def __init__(self, store: Store):
        self.store = store
        self.articles = UpsertTable(
            store, "article_vertices", _ARTICLES_SCHEMA, _merge_deliveries
        )
        self.wrote = UpsertTable(store, "wrote_edges", _WROTE_SCHEMA, _get_latest_edges)
        self.present_in = UpsertTable(
            store, "present_in_edges", _PRESENT_IN_SCHEMA, _get_latest_edges
        )
        self.rejected = UpsertTable(
            store, "rejected_files", _REJECTED_SCHEMA, lambda df: df
        )
        # The stream may run for months, so each micro-batch replaces the previous batch's scratch tables.
        self._parsed = RollingTable()
        self._newest = RollingTable()

    def start(
        self,
        files: DataFrame,
        count_keywords: KeywordCounter,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume ingesting a stream of `article_files`."""
        writer = files.writeStream.foreachBatch(partial(self._ingest, count_keywords))
        return start(writer, self.store, "xml_ingest", interval)

    def result(self) -> DataFrame:
        """Return each article with its delivery count, latest source file and edge counts."""
        articles = self.articles.read().select(
            "revision.*", "n_deliveries", *ARTICLE_FIELDS
        )
        for kind, edge_table in zip(
            EDGE_KINDS, [self.wrote, self.present_in], strict=True
        ):
            edge_counts = (
                edge_table.read()
                .groupBy("revision.article_id")
                .agg(F.count("*").alias(f"n_{kind.label}"))
            )
            articles = articles.join(edge_counts, "article_id")
        latest_file_cols = ["file_id", "received_at", "full_title", "publication_year"]
        return articles.select(
            *ID_TRIPLE, "n_deliveries", *latest_file_cols, "n_wrote", "n_present_in"
        )

    def snapshot(self, store: Store) -> None:
        """Publish the latest revisions to another store as the vertex and edge tables of a completed build."""
        articles, authors, keywords = (
            table.read().withColumn("article_id", F.col("revision.article_id"))
            for table in (self.articles, self.wrote, self.present_in)
        )
        mentions = add_vertex_id(authors, AUTHOR), add_vertex_id(keywords, KEYWORD)
        store.write_all(
            build_vertex_tables(articles, *mentions) | build_edge_tables(*mentions)
        )

    def _ingest(
        self, count_keywords: KeywordCounter, files: DataFrame, batch_id: int
    ) -> None:
        parsed = self._parsed.advance(
            parse_files(ensure_parallelism(files), require_id=True)
        )
        records = get_readable_records(parsed).withColumn(
            "article_id", stable_id(*ID_TRIPLE)
        )
        delivery_counts = records.groupBy("article_id").agg(
            F.count("*").alias("n_deliveries")
        )
        revision = F.struct(
            "article_id", "received_at", F.col("record_id").alias("file_id")
        )
        latest_records = latest_per_group(records, ["article_id"]).join(
            delivery_counts, "article_id"
        )
        latest_records = self._newest.advance(
            latest_records.withColumn("revision", revision)
        )
        upserts = [
            (
                self.articles,
                latest_records.select("revision", "n_deliveries", *ARTICLE_FIELDS),
            ),
            (
                self.wrote,
                explode_authors(latest_records, "revision", placeholder=True).drop(
                    "first_given"
                ),
            ),
            (self.present_in, count_keywords(latest_records, "revision")),
            (self.rejected, unreadable_files(parsed)),
        ]
        run_concurrently(
            files.sparkSession,
            [partial(table.upsert, df, batch_id) for table, df in upserts],
        )


def _merge_deliveries(articles: DataFrame) -> DataFrame:
    merged = articles.groupBy("revision.article_id").agg(
        F.max(F.struct("revision", *ARTICLE_FIELDS, "batch_id")).alias("newest"),
        F.sum("n_deliveries").alias("n_deliveries"),
    )
    return merged.select("newest.*", "n_deliveries")


def _get_latest_edges(edges: DataFrame) -> DataFrame:
    """Return the edges of each article's latest revision, using the latest batch if the file was redelivered."""
    version_cols = ["revision", "batch_id"]
    latest_versions = edges.groupBy("revision.article_id").agg(
        F.max(F.struct(*version_cols)).alias("version")
    )
    return join_aggregate(
        edges, latest_versions.select("version.*"), version_cols, "left_semi"
    )


class AuthorTotals:
    """Maintains record counts, first and last seen timestamps, and the current affiliation per author name.

    The stream is stateless. Each micro-batch writes partial aggregates, which the table merges.
    """

    def __init__(self, store: Store):
        self.table = UpsertTable(
            store,
            "author_totals",
            _TOTALS_SCHEMA,
            partial(self._add_up, batch_id=F.max),
        )

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume aggregating author totals over a stream of `parsed_articles`."""
        entries = explode_authors_with_first_mention(
            records, "record_id", "received_at"
        ).filter(any_non_empty(AUTHOR_NAME))
        increments = entries.selectExpr(
            *AUTHOR_NAME,
            "int(is_first_mention) AS n_records",
            "int(priority = 1) AS n_first",
            "received_at AS first_seen",
            "received_at AS last_seen",
            "if(affiliation != '', struct(received_at, record_id, -priority AS earliness, affiliation), NULL) AS claim",
        )
        return self.table.follow(increments, interval, self._add_up)

    def result(self) -> DataFrame:
        """Return the current totals per author name."""
        return (
            self.table.read()
            .withColumn("affiliation", coalesce_blank("claim.affiliation"))
            .drop("claim")
        )

    @staticmethod
    def _add_up(totals: DataFrame, **extra) -> DataFrame:
        aggs = {
            "n_records": F.sum,
            "n_first": F.sum,
            "first_seen": F.min,
            "last_seen": F.max,
            "claim": F.max,
        } | extra
        return totals.groupBy(AUTHOR_NAME).agg(
            *[agg_fn(name).alias(name) for name, agg_fn in aggs.items()]
        )


class DailyKeywords:
    """Maintains the top k terms per UTC day, ranked by the number of abstracts that contain them."""

    def __init__(self, store: Store, k: int = 10):
        schema = (
            "day date, rank int, term string, n_records bigint, n_occurrences bigint"
        )
        self.table = UpsertTable.by_key(
            store, "daily_keywords", schema, ["day", "term"]
        )
        self.k = k

    def start(
        self, records: DataFrame, stop_words: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume counting terms over a stream of `parsed_articles`.

        Counts only increase, so a term in a day's top k was also in the top k of the batch that last updated it.
        Each batch writes only its top k updated terms per day; all other counts remain in the state store.
        """
        day = F.date_from_unix_date(
            F.floor(F.unix_seconds("received_at") / SECONDS_PER_DAY).cast("int")
        )
        term_counts = records.select(
            day.alias("day"),
            F.inline(word_counts(terms("abstract"))).alias("term", "n"),
        )
        totals = (
            remove_stop_words(term_counts, "term", stop_words)
            .groupBy("day", "term")
            .agg(F.count("*").alias("n_records"), F.sum("n").alias("n_occurrences"))
        )
        return self.table.follow(totals, interval, self._leaders)

    def result(self) -> DataFrame:
        """Return the current top k terms for each day."""
        return self._leaders(self.table.read())

    def _leaders(self, totals: DataFrame) -> DataFrame:
        top_terms = top_k(
            totals,
            ["day"],
            [F.desc("n_records"), F.desc("n_occurrences"), "term"],
            self.k,
        )
        return top_terms.select("day", "rank", "term", "n_records", "n_occurrences")
