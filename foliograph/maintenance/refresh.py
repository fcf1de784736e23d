"""Refresh the edges of stored articles that have been redelivered.

An article is revised if a record matches its id triple; the latest matching record determines its edges.
Unchanged edges keep their ids and load timestamps, so the refresh is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.extract.authors import explode_authors
from foliograph.extract.keywords import KeywordCounter
from foliograph.maintenance.affiliations import match_by_name, with_further_affiliations
from foliograph.maintenance.upsert import (
    get_min_ids_by_key,
    get_latest_records,
    assign_new_ids,
)
from foliograph.operators.joins import (
    anti_join,
    join_aggregate,
    semi_join,
    prefilter_by_keys,
)
from foliograph.operators.unions import union_all
from foliograph.schema import (
    ARTICLE,
    AUTHOR_KEY,
    FURTHER_AFFILIATIONS,
    ID_TRIPLE,
    KEYWORD_KEY,
    PRESENT_IN,
    WROTE,
    EdgeKind,
)
from foliograph.sources.scratch import materialize
from foliograph.sources.store import Store
from foliograph.sources.tables import Graph

# Join keys for matching stored and new edges. An author may be listed twice, so the key includes the position.
_EDGE_KEYS = {
    WROTE: [ARTICLE.id, *AUTHOR_KEY, "priority"],
    PRESENT_IN: [ARTICLE.id, *KEYWORD_KEY],
}


def refresh_keyword_edges(
    graph: Graph, records: DataFrame, count_keywords: KeywordCounter, store: Store
) -> DataFrame:
    """Replace each revised article's keywords with those of its latest abstract.

    Writes `present_in_edges` and `keyword_vertices`, with new keywords added. Returns each old and new
    keyword of the revised articles with its `action`: 'inserted', 'updated', 'unchanged' or 'deleted'.
    """
    revised = _revised_articles(graph, records, "abstract")
    wanted = count_keywords(revised, ARTICLE.id).withColumnRenamed(
        "term_count", "new_weight"
    )
    changes = _replace_edges(graph, PRESENT_IN, revised, wanted, store)
    return changes.selectExpr(
        *_EDGE_KEYS[PRESENT_IN],
        "old.weight AS old_count",
        "new_weight AS new_count",
        "action",
    )


def refresh_wrote_edges(graph: Graph, records: DataFrame, store: Store) -> DataFrame:
    """Replace each revised article's authors with those of its latest record, or the placeholder if it has none.

    Writes `wrote_edges` and `author_vertices`, with new authors added. Returns each old and new author
    position of the revised articles with its `action`: 'inserted', 'unchanged' or 'deleted'.
    If the graph identifies authors by name, new affiliations are added to the author's `further_affiliations`.
    """
    revised = _revised_articles(graph, records, "author_list", "affiliation_list")
    author_entries = explode_authors(revised, ARTICLE.id, placeholder=True)
    wanted = author_entries.selectExpr(*_EDGE_KEYS[WROTE], "priority AS new_weight")
    replace_fn = (
        _replace_edges if graph.further_affiliations is None else _replace_edges_by_name
    )
    return replace_fn(graph, WROTE, revised, wanted, store).select(
        *_EDGE_KEYS[WROTE], "action"
    )


def _revised_articles(graph: Graph, records: DataFrame, *columns: str) -> DataFrame:
    """Return the article_id of each revised article with the given columns of its latest record."""
    stored_articles = graph.articles.fillna("", ID_TRIPLE).select(
        ARTICLE.id, *ID_TRIPLE
    )
    candidate_articles = prefilter_by_keys(
        stored_articles, records.fillna("", ID_TRIPLE), ID_TRIPLE
    )
    return materialize(
        join_aggregate(
            candidate_articles, get_latest_records(records), ID_TRIPLE
        ).select(ARTICLE.id, *columns)
    )


def _replace_edges(
    graph: Graph, kind: EdgeKind, revised: DataFrame, wanted: DataFrame, store: Store
) -> DataFrame:
    """Write the edge table with the revised articles' edges replaced by `wanted`, and return the changes."""
    source, edges = kind.source, graph.table(kind)
    changes = store.write(
        f"{kind.label}_changes", _diff_edges(graph, kind, revised, wanted)
    )
    weighted_changes = changes.withColumn(kind.weight_column, F.col("new_weight"))
    new_edges = weighted_changes.filter("action = 'inserted'").select(
        ARTICLE.id, *source.key, kind.weight_column
    )
    # Write vertices first so that a failure between the writes leaves no dangling edges.
    vertices = store.write(
        source.table, _add_missing_source_vertices(graph, kind, new_edges)
    )

    edges_with_ids = assign_new_ids(
        new_edges, _EDGE_KEYS[kind], "edge_id", edges
    ).withColumn("loaded_at", F.current_timestamp())
    inserted_edges = join_aggregate(
        edges_with_ids, get_min_ids_by_key(vertices, source, new_edges), source.key
    ).select(edges.columns)
    retained_edges = weighted_changes.filter(
        "action IN ('unchanged', 'updated')"
    ).selectExpr(
        "old.edge_id",
        f"old.{source.id}",
        ARTICLE.id,
        kind.weight_column,
        "if(action = 'unchanged', old.loaded_at, current_timestamp()) AS loaded_at",
    )
    unaffected_edges = anti_join(edges, revised, [ARTICLE.id])
    store.write(
        kind.table, union_all([inserted_edges, retained_edges, unaffected_edges])
    )
    return changes


def _replace_edges_by_name(
    graph: Graph, kind: EdgeKind, revised: DataFrame, wanted: DataFrame, store: Store
) -> DataFrame:
    """Run `_replace_edges` after mapping each author entry to the main affiliation of its matched author."""
    matches = materialize(match_by_name(graph, wanted))
    normalized_edges = (
        wanted.join(matches, AUTHOR_KEY)
        .withColumn("affiliation", F.col("main"))
        .select(wanted.columns)
    )
    changes = _replace_edges(graph, kind, revised, normalized_edges, store)
    author_ids = get_min_ids_by_key(store.read(kind.source.table), kind.source, changes)
    store.write(
        FURTHER_AFFILIATIONS, with_further_affiliations(graph, matches, author_ids)
    )
    return changes


def _diff_edges(
    graph: Graph, kind: EdgeKind, revised: DataFrame, wanted: DataFrame
) -> DataFrame:
    """Diff the revised articles' stored edges against `wanted`; `old` is the highest-weight stored edge per key."""
    source, key = kind.source, _EDGE_KEYS[kind]
    edge_struct = F.struct(
        F.col(kind.weight_column).alias("weight"), "edge_id", source.id, "loaded_at"
    )
    stored_edges = (
        semi_join(graph.table(kind), revised, [ARTICLE.id])
        .join(graph.table(source).fillna("", source.key), source.id)
        .groupBy(key)
        .agg(F.max(edge_struct).alias("old"))
    )
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new_weight"), "deleted")
        .when(F.col("old.weight") == F.col("new_weight"), "unchanged")
        .otherwise("updated")
    )
    return stored_edges.join(wanted, key, "full").withColumn("action", action)


def _add_missing_source_vertices(
    graph: Graph, kind: EdgeKind, new_edges: DataFrame
) -> DataFrame:
    """Return the source vertex table with a vertex added for each key in `new_edges` that is not yet stored."""
    source = kind.source
    vertices = graph.table(kind.source)
    missing_keys = (
        new_edges.select(source.key)
        .distinct()
        .join(get_min_ids_by_key(vertices, source, new_edges), source.key, "left_anti")
    )
    # Also skip ids referenced only by dangling edges, which would otherwise attach to a new vertex.
    return union_all(
        [
            vertices,
            assign_new_ids(
                missing_keys, source.key, source.id, vertices, graph.table(kind)
            ),
        ]
    )
