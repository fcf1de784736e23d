"""Upsert newly parsed articles and their authors into the stored vertex tables.

Each job writes a complete new table to its store without modifying its inputs. To chain jobs,
pass `graph.updated_by(store)` to the next one.

New vertex ids start above the highest stored id. Pass edge tables that may contain dangling edges as `referrers`:
the ids they reference are then skipped too, so that no existing edge attaches to a new vertex.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.extract.authors import explode_authors
from foliograph.functions.values import any_non_empty
from foliograph.operators.joins import (
    anti_join,
    filter_aggregate_by_keys,
    prefilter_by_keys,
)
from foliograph.operators.ranking import latest_per_group, add_global_row_numbers
from foliograph.operators.unions import union_all
from foliograph.schema import (
    ARTICLE,
    ARTICLE_FIELDS,
    AUTHOR,
    AUTHOR_KEY,
    ID_TRIPLE,
    VertexKind,
)
from foliograph.sources.scratch import materialize
from foliograph.sources.store import Store
from foliograph.sources.tables import Graph


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each non-blank id triple, with null article fields replaced by ''."""
    return latest_per_group(
        records.fillna("", ARTICLE_FIELDS).filter(any_non_empty(ID_TRIPLE)), ID_TRIPLE
    )


def get_min_ids_by_key(
    vertices: DataFrame, kind: VertexKind, lookup_keys: DataFrame
) -> DataFrame:
    """Return the lowest stored id for each natural key in `lookup_keys`. Stored nulls are treated as ''."""
    min_ids = (
        vertices.fillna("", kind.key)
        .groupBy(kind.key)
        .agg(F.min(kind.id).alias(kind.id))
    )
    return filter_aggregate_by_keys(min_ids, lookup_keys, kind.key)


def assign_new_ids(
    df: DataFrame, key: list[str], id_column: str, *tables: DataFrame
) -> DataFrame:
    """Assign sequential ids ordered by the unique `key`, starting above the highest `id_column` value in `tables`."""
    max_id = (
        union_all(table.select(id_column) for table in tables)
        .agg(F.max(id_column))
        .first()[0]
    )
    return add_global_row_numbers(
        df, key, id_column, start=0 if max_id is None else max_id + 1
    )


def upsert_articles(
    graph: Graph, records: DataFrame, store: Store, referrers: Sequence[DataFrame] = ()
) -> DataFrame:
    """Upsert the latest record for each id triple into the article vertices.

    Writes `article_vertices`, and `unidentified_records` for records with a blank triple. Returns every
    vertex with its previously stored id and the `action` taken: 'inserted', 'updated' or 'unchanged'.
    """
    latest_records = materialize(get_latest_records(records).select(ARTICLE_FIELDS))
    stored_articles = graph.articles.fillna("", ARTICLE_FIELDS).select(
        ARTICLE.id,
        *ID_TRIPLE,
        F.struct("full_title", "publication_year").alias("before")
    )
    candidate_articles = prefilter_by_keys(stored_articles, latest_records, ID_TRIPLE)
    updated = candidate_articles.join(latest_records, ID_TRIPLE).filter(
        "before != struct(full_title, publication_year)"
    )
    new_articles = latest_records.join(
        candidate_articles.select(ID_TRIPLE).distinct(), ID_TRIPLE, "left_anti"
    )
    inserted = assign_new_ids(
        new_articles, ID_TRIPLE, ARTICLE.id, graph.articles, *referrers
    )
    changes = union_all(
        df.select(ARTICLE.id, *ARTICLE_FIELDS, F.lit(action).alias("action"))
        for action, df in {"updated": updated, "inserted": inserted}.items()
    )
    changes = store.write(
        "article_changes", changes.withColumn("loaded_at", F.current_timestamp())
    )

    tables = {
        ARTICLE.table: union_all(
            [anti_join(graph.articles, changes, [ARTICLE.id]), changes.drop("action")]
        ),
        "unidentified_records": records.filter(~any_non_empty(ID_TRIPLE)),
    }
    merged_articles = store.write_all(tables)[ARTICLE.table]
    report = merged_articles.join(
        changes.select(ARTICLE.id, "action"), ARTICLE.id, "left"
    )
    return (
        report.fillna("", ARTICLE_FIELDS)
        .fillna("unchanged", ["action"])
        .selectExpr(
            ARTICLE.id,
            "if(action = 'inserted', NULL, article_id) AS stored_id",
            *ARTICLE_FIELDS,
            "action"
        )
    )


def upsert_authors(
    graph: Graph, records: DataFrame, store: Store, referrers: Sequence[DataFrame] = ()
) -> DataFrame:
    """Insert new authors from the records into `author_vertices`. Existing authors are never updated.

    Returns the mapping from each delivered (sur_name, first_name, affiliation) to its author_id.
    """
    delivered_authors = materialize(
        explode_authors(records)
        .groupBy(AUTHOR_KEY)
        .agg(F.count("*").alias("n_entries"))
    )
    stored_ids = get_min_ids_by_key(
        graph.author_keys(), AUTHOR, delivered_authors
    ).withColumnRenamed(AUTHOR.id, "stored_id")
    resolved_authors = materialize(
        delivered_authors.join(stored_ids, AUTHOR_KEY, "left")
    )
    matched = resolved_authors.filter("stored_id IS NOT NULL").selectExpr(
        "*", "'matched' AS action", "stored_id AS author_id"
    )
    new_authors = resolved_authors.filter("stored_id IS NULL").withColumn(
        "action", F.lit("inserted")
    )
    inserted = assign_new_ids(
        new_authors, AUTHOR_KEY, AUTHOR.id, graph.authors, *referrers
    )
    tables = {
        AUTHOR.table: union_all(
            [graph.authors, inserted.select(AUTHOR.id, *AUTHOR_KEY)]
        ),
        "delivered_authors": matched.unionByName(inserted),
    }
    return store.write_all(tables)["delivered_authors"]
