"""Generate ids for articles, authors, keywords and edges, and validate the underlying natural keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.extract.authors import explode_authors
from foliograph.functions.keys import stable_id, vertex_id
from foliograph.operators.joins import join_aggregate
from foliograph.operators.ranking import add_global_row_numbers
from foliograph.schema import (
    ARTICLE,
    ARTICLE_FIELDS,
    AUTHOR,
    AUTHOR_NAME,
    ID_TRIPLE,
    KEYWORD_KEY,
    WROTE,
    EdgeKind,
)
from foliograph.sources.store import Store


def with_edge_id(edges: DataFrame, kind: EdgeKind) -> DataFrame:
    """Add a deterministic `edge_id` derived from the edge's label, endpoints and weight."""
    edge_id = stable_id(
        F.lit(kind.label), kind.source.id, ARTICLE.id, kind.weight_column
    )
    return edges.withColumn("edge_id", edge_id)


def assign_stable_ids(records: DataFrame, store: Store) -> DataFrame:
    """Return the records' distinct wrote edges with their ids, and publish them with both key-to-id mappings."""
    entries = explode_authors(
        records.fillna("", ARTICLE_FIELDS), *ARTICLE_FIELDS, placeholder=True
    )
    key_cols = [*ARTICLE_FIELDS, *AUTHOR_NAME, "priority"]
    endpoint_ids = {
        ARTICLE.id: stable_id(*ARTICLE_FIELDS),
        AUTHOR.id: stable_id(*AUTHOR_NAME),
    }
    edges_with_ids = with_edge_id(
        entries.select(key_cols).distinct().withColumns(endpoint_ids), WROTE
    ).select(
        *key_cols,
        vertex_id(ARTICLE).alias("article_vertex_id"),
        vertex_id(AUTHOR).alias("author_vertex_id"),
        "edge_id",
    )
    edges = store.write("wrote_edge_ids", edges_with_ids)
    store.write_all(
        {
            "article_ids": edges.select(
                *ARTICLE_FIELDS, "article_vertex_id"
            ).distinct(),
            "author_ids": edges.select(*AUTHOR_NAME, "author_vertex_id").distinct(),
        }
    )
    return edges


def dense_keyword_index(keywords: DataFrame) -> DataFrame:
    """Assign a contiguous zero-based index to the distinct (keyword, tag) pairs, in sort order."""
    pairs = (
        keywords.fillna("", KEYWORD_KEY)
        .groupBy(KEYWORD_KEY)
        .agg(F.count("*").alias("n_vertices"))
    )
    return add_global_row_numbers(pairs, KEYWORD_KEY, "dense_index")


def find_join_key_fanout(records: DataFrame) -> DataFrame:
    """Find records that would not match exactly once in an equi-join on the five article fields or the id triple.

    A null in the join key matches nothing and drops the record's edges; a duplicate key multiplies them.
    Match counts come from an aggregation, so the fan-out is never materialized.
    """
    n_edges = F.greatest(F.size("author_list"), F.lit(1)).cast("bigint")
    fanout = records.select("record_id", *ARTICLE_FIELDS, n_edges.alias("n_edges"))
    for name, join_key in {
        "five_field_matches": ARTICLE_FIELDS,
        "triple_matches": ID_TRIPLE,
    }.items():
        duplicates = (
            records.groupBy(join_key)
            .agg(F.count("*").alias(name))
            .filter(F.col(name) > 1)
        )
        n_self_matches = F.concat(*join_key).isNotNull().cast("bigint")
        fanout = join_aggregate(fanout, duplicates, join_key, "left").withColumn(
            name, F.coalesce(name, n_self_matches)
        )
    return fanout.filter("five_field_matches != 1 OR triple_matches != 1").selectExpr(
        "record_id",
        "five_field_matches",
        "triple_matches",
        "n_edges",
        "n_edges * five_field_matches AS five_field_edges",
        "n_edges * triple_matches AS triple_edges",
    )
