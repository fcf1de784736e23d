"""Tests that streaming job results are independent of arrival order, batching and restarts."""

from collections.abc import Iterator
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from foliograph.extract.keywords import make_shape_keyword_counter
from foliograph.sources.tables import Graph, read_table
from foliograph.streaming import queries, sql, upsert
from foliograph.streaming.articles import AuthorTotals, DailyKeywords, XmlIngest
from foliograph.streaming.edges import (
    DanglingEdgeMonitor,
    EdgeArticleMatcher,
    EdgeDeduplicator,
)
from foliograph.streaming.runtime import read_parquet_stream
from foliograph.streaming.upsert import UpsertTable
from tests import plain
from tests.support import (
    make_article_xml,
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_df,
    make_sql_query_params,
    stored,
    write_table,
)


@pytest.fixture
def deliveries(spark, odd_dir, tmp_path):
    """Return a generator function that writes a table in three random batches, yielding its stream after each."""

    def deliver_batches(table_name: str) -> Iterator[DataFrame]:
        rows = stored(odd_dir, table_name)
        Random(2).shuffle(rows)
        for batch_id in range(3):
            write_table(
                tmp_path / table_name / f"{batch_id}.parquet",
                table_name,
                rows[batch_id::3],
            )
            yield read_parquet_stream(spark, str(tmp_path / table_name), table_name)

    return deliver_batches


@pytest.mark.parametrize(("query", "statement"), make_sql_query_params(queries, sql))
def test_query_matches_sql_in_non_utc_time_zone(
    spark, small_dir, configure, query, statement
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    assert_matches_sql(query(spark, small_dir), small_dir, statement)


def test_author_totals_across_restarts(odd_dir, store, deliveries):
    for stream_df in deliveries("parsed_articles"):
        AuthorTotals(store).start(stream_df).awaitTermination()
    assert_matches_sql(AuthorTotals(store).result(), odd_dir, sql.STREAM_AUTHOR_TOTALS)


def test_daily_keywords_across_restarts(spark, odd_dir, store, deliveries):
    for stream_df in deliveries("parsed_articles"):
        DailyKeywords(store).start(
            stream_df, read_table(spark, odd_dir, "stop_words")
        ).awaitTermination()
    assert_matches_sql(
        DailyKeywords(store).result(), odd_dir, sql.STREAM_DAILY_KEYWORDS
    )


def test_edge_article_join_across_restarts(odd_dir, store, deliveries):
    for edges, articles in zip(
        deliveries("wrote_edges"), deliveries("article_vertices"), strict=True
    ):
        EdgeArticleMatcher(store).start(edges, articles).awaitTermination()
    assert_matches_sql(
        EdgeArticleMatcher(store).result(), odd_dir, sql.STREAM_EDGE_ARTICLE_MATCH
    )
    assert EdgeArticleMatcher(store).articles.unmerged_before(3).count() == len(
        stored(odd_dir, "article_vertices")
    )
    assert not list(Path(store.root).rglob("state"))


def test_dangling_edge_monitor_across_restarts(spark, odd_dir, store, deliveries):
    for stream_df in deliveries("present_in_edges"):
        DanglingEdgeMonitor(store).start(
            stream_df, Graph.read(spark, odd_dir)
        ).awaitTermination()
    assert_matches_sql(
        DanglingEdgeMonitor(store).result(), odd_dir, sql.STREAM_DANGLING_MONITOR
    )


def test_edge_deduplication_keeps_earliest_row_across_restarts(
    odd_dir, store, deliveries
):
    for stream_df in deliveries("wrote_edges"):
        EdgeDeduplicator(store).start(stream_df).awaitTermination()
    assert_rows_equal(
        EdgeDeduplicator(store).result(), plain.get_earliest_edges(odd_dir)
    )
    assert not list(Path(store.root).rglob("state"))


def test_ingest_is_exactly_once_after_mid_batch_failure(
    spark, odd_dir, store, deliveries
):
    count_keywords = make_shape_keyword_counter(
        read_table(spark, odd_dir, "stop_words")
    )
    for batch_id, stream_df in enumerate(deliveries("article_files")):
        if batch_id == 1:
            # Block one table's output path with a file so its write fails while the other writes succeed.
            blocking_file = Path(store.root) / "wrote_edges" / f"{batch_id:08d}"
            blocking_file.touch()
            with pytest.raises(StreamingQueryException):
                XmlIngest(store).start(stream_df, count_keywords).awaitTermination()
            blocking_file.unlink()
        XmlIngest(store).start(stream_df, count_keywords).awaitTermination()

    job = XmlIngest(store)
    expected_articles = plain.expected_stream_articles(odd_dir)
    assert_rows_equal(job.result(), expected_articles)
    n_ingested = sum(n_deliveries for _, _, _, n_deliveries, *_ in expected_articles)
    assert (
        job.rejected.read().count()
        == len(stored(odd_dir, "article_files")) - n_ingested
    )


def test_redelivered_file_does_not_duplicate_edges(spark, store, tmp_path):
    file_row = (
        1,
        "a.nxml",
        make_article_xml("1", abstract="cell wall", authors=[("Li", "Na", "Lab")]),
        at(0),
    )
    job = XmlIngest(store)
    count_keywords = make_shape_keyword_counter(make_df(spark, "stop_words", []))
    for batch_id in range(2):
        write_table(
            tmp_path / "feed" / f"{batch_id}.parquet", "article_files", [file_row]
        )
        job.start(
            read_parquet_stream(spark, str(tmp_path / "feed"), "article_files"),
            count_keywords,
        ).awaitTermination()
    assert_rows_equal(
        job.result().select("n_deliveries", "n_wrote", "n_present_in"), [(2, 1, 2)]
    )


def test_stream_reads_latest_published_table_version(spark, store):
    for sur_name in ("Old", "New"):
        record = {
            "record_id": 1,
            "author_list": [[sur_name, None]],
            "received_at": at(0),
        }
        store.write("parsed_articles", make_df(spark, "parsed_articles", [record]))
    assert_rows_equal(
        queries.stream_author_totals(spark, store.root).select("sur_name"), [("New",)]
    )


def test_empty_stream_produces_empty_results(spark, store, tmp_path):
    job = XmlIngest(store)
    count_keywords = make_shape_keyword_counter(make_df(spark, "stop_words", []))
    (tmp_path / "feed").mkdir()
    job.start(
        read_parquet_stream(spark, str(tmp_path / "feed"), "article_files"),
        count_keywords,
    ).awaitTermination()
    for job_class in (
        XmlIngest,
        AuthorTotals,
        DailyKeywords,
        EdgeDeduplicator,
        EdgeArticleMatcher,
        DanglingEdgeMonitor,
    ):
        assert job_class(store).result().collect() == []


def test_upsert_keeps_latest_value_per_key_after_compaction_and_replay(
    spark, store, monkeypatch
):
    monkeypatch.setattr(upsert, "FAN_IN", 2)
    batches = [[("a", 0), ("b", 0), ("c", 0)], [("b", 1)], [("c", 2)], [("d", 3)], []]
    for batch_ids in ([0, 1, 1, 2], [2, 3, 3, 4]):
        table = UpsertTable.by_key(store, "values", "key string, value int", ["key"])
        for batch_id in batch_ids:
            table.upsert(
                make_df(spark, "key string, value int", batches[batch_id]), batch_id
            )
    assert_rows_equal(table.read(), [("a", 0), ("b", 1), ("c", 2), ("d", 3)])
    assert {Path(file).parts[-3] for file in table.read().inputFiles()} == {
        "00000003",
        "00000004",
    }
    assert [Path(folder).name for folder in table.superseded()] == [
        "00000001",
        "00000002",
    ]


def test_upsert_storage_stays_proportional_to_table_size_after_many_batches(
    spark, store
):
    table = UpsertTable.by_key(store, "values", "id bigint", ["id"])
    for batch_id in range(100):
        table.upsert(
            spark.range(10 * batch_id, 10 * batch_id + 30, numPartitions=1), batch_id
        )
    assert_rows_equal(table.read(), spark.range(1_020))
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(store.root).rglob("*.parquet")
        )
        < 1.2 * 1_020
    )
