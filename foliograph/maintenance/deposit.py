"""Import exported `wrote` edges into the stored graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.functions.values import any_non_empty
from foliograph.maintenance.upsert import get_min_ids_by_key, assign_new_ids
from foliograph.operators.joins import join_aggregate, filter_aggregate_by_keys
from foliograph.schema import ARTICLE, AUTHOR, ID_TRIPLE, WROTE
from foliograph.sources.edge_files import parse_edge_files
from foliograph.sources.scratch import materialize
from foliograph.sources.store import Store
from foliograph.sources.tables import Graph

_WROTE_KEY = ["author_id", "article_id", "priority"]


def import_wrote_edges(graph: Graph, files: DataFrame, store: Store) -> DataFrame:
    """Resolve exported edges to stored vertices by natural key and insert the new edges.

    Publishes `wrote_edges`, `rejected_wrote_edges` and `unreadable_edge_files`. Returns the `outcome` of each
    exported edge: 'no_article', 'no_author', 'bad_priority', 'exists', 'repeat' or 'inserted'. If the graph's edges
    are those in `store`, new edges are appended without rewriting the existing ones.
    """
    exported, unreadable_files = parse_edge_files(files)
    article_ids = get_min_ids_by_key(
        graph.articles.filter(any_non_empty(ID_TRIPLE)), ARTICLE, exported
    )
    resolved = join_aggregate(exported, article_ids, ARTICLE.key, "left")
    resolved = materialize(
        join_aggregate(
            resolved,
            get_min_ids_by_key(graph.author_keys(), AUTHOR, exported),
            AUTHOR.key,
            "left",
        )
    )

    file_position = F.struct("file_id", "position")
    first_occurrences = resolved.groupBy(_WROTE_KEY).agg(
        F.min(file_position).alias("first_place")
    )
    existing_keys = filter_aggregate_by_keys(
        graph.wrote.select(_WROTE_KEY).distinct(), resolved, _WROTE_KEY
    )
    new_keys = first_occurrences.join(existing_keys, _WROTE_KEY, "left_anti")
    outcome = (
        F.when(F.isnull(ARTICLE.id), "no_article")
        .when(F.isnull(AUTHOR.id), "no_author")
        .when(F.isnull("priority") | (F.col("priority") < 1), "bad_priority")
        .when(F.isnull("first_place"), "exists")
        .when(file_position > F.col("first_place"), "repeat")
        .otherwise("inserted")
    )
    classified = join_aggregate(resolved, new_keys, _WROTE_KEY, "left").withColumn(
        "outcome", outcome
    )
    classified = store.write("deposit_outcomes", classified.drop("first_place"))

    inserted = assign_new_ids(
        classified.filter("outcome = 'inserted'").select(_WROTE_KEY),
        _WROTE_KEY,
        "edge_id",
        graph.wrote,
    )
    rejected = classified.filter(
        "outcome IN ('no_article', 'no_author', 'bad_priority')"
    )
    store.write_all(
        {"rejected_wrote_edges": rejected, "unreadable_edge_files": unreadable_files}
    )
    store.extend(
        WROTE.table,
        graph.wrote,
        inserted.withColumn("loaded_at", F.current_timestamp()),
    )
    return classified.select(
        "file_id", "position", ARTICLE.id, AUTHOR.id, "priority", "outcome"
    )
