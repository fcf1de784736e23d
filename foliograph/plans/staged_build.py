"""Build the graph from parsed articles in checkpointed stages that a later run can resume from."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliograph.extract.authors import explode_authors
from foliograph.extract.ids import with_edge_id
from foliograph.extract.keywords import KeywordCounter
from foliograph.functions.keys import natural_key, stable_id
from foliograph.operators.ranking import latest_per_group
from foliograph.operators.unions import union_all
from foliograph.schema import (
    ARTICLE,
    ARTICLE_FIELDS,
    AUTHOR,
    AUTHOR_NAME,
    EDGE_KINDS,
    KEYWORD,
    KEYWORD_KEY,
    PRESENT_IN,
    WROTE,
    EdgeKind,
    VertexKind,
)
from foliograph.sources.store import Store
from foliograph.sources.tables import Graph

log = logging.getLogger(__name__)

# Natural key columns of each vertex kind in a build. Authors are deduplicated by name, regardless of affiliation.
BUILD_KEYS = {ARTICLE: ARTICLE_FIELDS, AUTHOR: AUTHOR_NAME, KEYWORD: KEYWORD_KEY}

STAGES = ["documents", "mentions", "vertices", "edges"]


def build_graph(
    records: DataFrame,
    count_keywords: KeywordCounter,
    store: Store,
    stop_after: str = "edges",
) -> list[str]:
    """Build the vertex and edge tables in `store` and return the names of the stages that ran.

    A stage is marked complete only after all its tables are written. A rerun on the same store skips
    completed stages and rewrites the rest, ignoring any partial output from a failed run. Each store
    therefore holds a single build; new input requires a new store.
    """
    if stop_after not in STAGES:
        raise ValueError(
            f"stop_after must be one of {', '.join(STAGES)}, not {stop_after}"
        )
    stage_builders = {
        "documents": lambda: {"documents": get_latest_documents(records)},
        "mentions": lambda: build_mention_tables(
            store.read("documents"), count_keywords
        ),
        "vertices": lambda: build_vertex_tables(
            *map(store.read, ["documents", "author_mentions", "keyword_mentions"])
        ),
        "edges": lambda: build_edge_tables(
            *map(store.read, ["author_mentions", "keyword_mentions"])
        ),
    }
    pending = [
        name
        for name in STAGES[: STAGES.index(stop_after) + 1]
        if not store.is_marked(name)
    ]
    for name in pending:
        log.info("Running stage %s of the build in %s", name, store.root)
        store.write_all(stage_builders[name]())
        store.mark(name)
    return pending


def add_vertex_id(df: DataFrame, kind: VertexKind) -> DataFrame:
    """Add a stable vertex id derived from the natural key columns for `kind`."""
    return df.withColumn(kind.id, stable_id(*BUILD_KEYS[kind]))


def get_latest_documents(records: DataFrame) -> DataFrame:
    """Return the latest record for each article, keyed by its stable article_id."""
    latest = latest_per_group(
        add_vertex_id(records.fillna("", ARTICLE_FIELDS), ARTICLE), [ARTICLE.id]
    )
    return latest.select(
        ARTICLE.id, *ARTICLE_FIELDS, "abstract", "author_list", "affiliation_list"
    )


def build_mention_tables(
    documents: DataFrame, count_keywords: KeywordCounter
) -> dict[str, DataFrame]:
    """Build the author and keyword mention tables, with the article id and the author or keyword id on each row."""
    authors = explode_authors(documents, ARTICLE.id, placeholder=True).drop(
        "first_given"
    )
    keywords = count_keywords(documents, ARTICLE.id)
    return {
        "author_mentions": add_vertex_id(authors, AUTHOR),
        "keyword_mentions": add_vertex_id(keywords, KEYWORD),
    }


def build_vertex_tables(
    documents: DataFrame, author_mentions: DataFrame, keyword_mentions: DataFrame
) -> dict[str, DataFrame]:
    """Build the three vertex tables and a separate author affiliations table."""
    return {
        ARTICLE.table: documents.select(ARTICLE.id, *ARTICLE_FIELDS),
        AUTHOR.table: author_mentions.select(AUTHOR.id, *AUTHOR_NAME).distinct(),
        KEYWORD.table: keyword_mentions.select(KEYWORD.id, *KEYWORD_KEY).distinct(),
        "author_affiliations": author_mentions.select(
            AUTHOR.id, *AUTHOR.key
        ).distinct(),
    }


def build_edge_tables(
    author_mentions: DataFrame, keyword_mentions: DataFrame
) -> dict[str, DataFrame]:
    """Build the two edge tables from the same mentions as the vertices, which rules out dangling edges."""
    return {
        kind.table: with_edge_id(
            mentions.select(kind.source.id, ARTICLE.id, kind.weight_column), kind
        )
        for kind, mentions in [(WROTE, author_mentions), (PRESENT_IN, keyword_mentions)]
    }


def edges_by_natural_key(graph: Graph) -> DataFrame:
    """Return the edges of a built graph with the natural keys of their endpoints.

    The build's hex ids are joined as binary, which halves their size in the shuffles.
    """

    def unhex_id(kind: VertexKind) -> Column:
        return F.unhex(kind.id).alias(kind.id)

    def build_key_lookup(kind: VertexKind, key_col: str) -> DataFrame:
        return graph.table(kind).select(
            unhex_id(kind), natural_key(*BUILD_KEYS[kind]).alias(key_col)
        )

    def resolve_edges(kind: EdgeKind) -> DataFrame:
        edges = graph.table(kind).select(
            unhex_id(kind.source), unhex_id(ARTICLE), kind.weight_column
        )
        edges = edges.join(build_key_lookup(kind.source, "source_key"), kind.source.id)
        return edges.join(build_key_lookup(ARTICLE, "article_key"), ARTICLE.id).select(
            F.lit(kind.label).alias("label"),
            "source_key",
            "article_key",
            F.col(kind.weight_column).alias("weight"),
        )

    return union_all(map(resolve_edges, EDGE_KINDS))
