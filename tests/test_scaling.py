"""Scalability and fault-tolerance tests: physical plans and results after task retries."""

import re

import pytest
from pyspark.sql import DataFrame

from foliograph.extract import queries as extract
from foliograph.extract.keywords import make_shape_keyword_counter
from foliograph.graphson import queries as graphson
from foliograph.operators.joins import join_aggregate, filter_aggregate_by_keys
from foliograph.operators.ranking import add_global_row_numbers, top_k
from foliograph.plans.sql import GRAPH_BUILD_RESUME
from foliograph.plans.staged_build import build_graph, edges_by_natural_key
from foliograph.search.index import build_index_entries
from foliograph.sources.tables import Graph, read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    fail_first_task_attempts,
)


@pytest.fixture
def final_plan(capsys):
    """Provide a function that runs a query and returns its final physical plan after adaptive query execution."""

    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which a third of the rows share the same key."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_aggregate_uses_skew_join_when_not_broadcast(
    skewed, configure, final_plan, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        }
    )
    assert "skew=true" in final_plan(
        join_aggregate(skewed, skewed.groupBy("key").count(), "key", how)
    )


def test_small_key_filter_is_pushed_below_shuffle(spark, skewed, final_plan):
    keys_df = spark.range(3, numPartitions=1).toDF("key")
    plan = final_plan(
        filter_aggregate_by_keys(skewed.groupBy("key").count(), keys_df, ["key"])
    )
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")


def test_top_k_applies_group_limit_before_shuffle(skewed, final_plan):
    before_shuffle = final_plan(top_k(skewed, ["key"], ["value"], 3)).split("Exchange")[
        -1
    ]
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize(
    "query",
    [
        extract.abstract_pos_tagging,
        extract.keyword_edge_extract,
        extract.wrote_edge_extract,
        graphson.graphson_edge_list,
        graphson.graphson_property_list,
    ],
)
def test_extraction_avoids_python_udfs_and_shuffles_by_key(
    spark, small_dir, final_plan, query
):
    assert not re.search(
        "hashpartitioning|SinglePartition|Python|Arrow",
        final_plan(query(spark, small_dir)),
    )


def test_each_line_of_a_dump_is_parsed_once(spark, small_dir, final_plan):
    assert (
        final_plan(graphson.graphson_edge_symmetry(spark, small_dir)).count("from_json")
        == 1
    )


def test_filtering_index_entries_by_field_prunes_other_columns(
    spark, small_dir, final_plan
):
    entries_df = build_index_entries(Graph.read(spark, small_dir)).filter(
        "label = 'article' AND field = 'full_title'"
    )
    assert re.findall("ReadSchema: (.*)", final_plan(entries_df)) == [
        "struct<article_id:bigint,full_title:string>"
    ]


def test_row_numbers_are_contiguous_and_unique_after_task_retries(spark):
    numbered_df = add_global_row_numbers(
        fail_first_task_attempts(spark.range(0, 900, 3)), ["id"], "number"
    )
    assert_rows_equal(numbered_df, [(3 * number, number) for number in range(300)])


def test_build_does_not_drop_or_duplicate_edges_after_task_retries(
    spark, odd_dir, store
):
    count_keywords = make_shape_keyword_counter(
        read_table(spark, odd_dir, "stop_words")
    )
    records_df = fail_first_task_attempts(read_table(spark, odd_dir, "parsed_articles"))
    build_graph(
        records_df,
        lambda documents, key: fail_first_task_attempts(count_keywords(documents, key)),
        store,
    )
    assert_matches_sql(
        edges_by_natural_key(Graph(store.read)), odd_dir, GRAPH_BUILD_RESUME
    )
