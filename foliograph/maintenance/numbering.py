"""Convert a built or loaded graph with string ids into a stored graph with numeric surrogate keys."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliograph.maintenance.affiliations import main_affiliation
from foliograph.operators.parallel import run_concurrently
from foliograph.operators.ranking import add_global_row_numbers
from foliograph.schema import (
    ARTICLE,
    AUTHOR,
    AUTHOR_NAME,
    EDGE_KINDS,
    FURTHER_AFFILIATIONS,
    TABLE_SCHEMAS,
    VERTEX_KINDS,
    EdgeKind,
    VertexKind,
)
from foliograph.sources.folders import exists
from foliograph.sources.store import Store
from foliograph.sources.tables import Graph, table_location


def store_graph(source_store: Store, store: Store) -> Graph:
    """Publish the tables of a build or loaded dump with their declared schemas, making `store` a data directory.

    Numeric vertex ids are assigned deterministically in string id order. `article_numbers`, `author_numbers` and
    `keyword_numbers` map each `external_id` to its numeric id.
    All author affiliations are preserved; see `maintenance.affiliations`.
    """
    affiliations = source_store.read("author_affiliations")
    authors = affiliations.groupBy(AUTHOR.id, *AUTHOR_NAME).agg(
        main_affiliation().alias("affiliation")
    )
    graph = Graph(
        lambda name: authors if name == AUTHOR.table else source_store.read(name)
    )
    run_concurrently(
        store.spark,
        [partial(_write_vertices, graph, kind, store) for kind in VERTEX_KINDS],
    )
    edge_tasks = [partial(_write_edges, graph, kind, store) for kind in EDGE_KINDS]
    run_concurrently(
        store.spark,
        [*edge_tasks, partial(_write_further_affiliations, affiliations, store)],
    )
    return Graph.read(store.spark, store.root)


def write_empty_graph(store: Store) -> None:
    """Publish empty graph tables that deliveries can be merged into."""
    spark = store.spark
    table_names = [
        FURTHER_AFFILIATIONS,
        *[kind.table for kind in [*VERTEX_KINDS, *EDGE_KINDS]],
    ]
    if any(
        exists(spark, table_location(spark, store.root, name)) for name in table_names
    ):
        raise FileExistsError(f"There already is a graph in {store.root}")
    store.write_all(
        {name: spark.createDataFrame([], TABLE_SCHEMAS[name]) for name in table_names}
    )


def read_vertex_id_map(store: Store, kind: VertexKind) -> DataFrame:
    """Read the published mapping from `external_id` to numeric id for a vertex kind."""
    return store.read(f"{kind.label}_numbers")


def _write_vertices(graph: Graph, kind: VertexKind, store: Store) -> DataFrame:
    with_ids = add_global_row_numbers(
        graph.table(kind).withColumnRenamed(kind.id, "external_id"),
        ["external_id"],
        kind.id,
    )
    store.write(f"{kind.label}_numbers", with_ids.select("external_id", kind.id))
    return store.write(kind.table, _conform_to_schema(with_ids, kind.table))


def _write_further_affiliations(affiliations: DataFrame, store: Store) -> DataFrame:
    id_map = read_vertex_id_map(store, AUTHOR)
    with_ids = affiliations.withColumnRenamed(AUTHOR.id, "external_id").join(
        id_map, "external_id"
    )
    further_affiliations = with_ids.join(
        store.read(AUTHOR.table), [AUTHOR.id, "affiliation"], "left_anti"
    )
    return store.write(
        FURTHER_AFFILIATIONS,
        _conform_to_schema(
            further_affiliations.dropna(subset="affiliation"), FURTHER_AFFILIATIONS
        ),
    )


def _write_edges(graph: Graph, kind: EdgeKind, store: Store) -> DataFrame:
    key_cols = [ARTICLE.id, kind.source.id, kind.weight_column]
    edges = graph.table(kind).select(key_cols)
    # Join on article first: built and loaded edges are clustered by article, so its long id compresses in the shuffle.
    for endpoint in (ARTICLE, kind.source):
        edges = edges.withColumnRenamed(endpoint.id, "external_id").join(
            read_vertex_id_map(store, endpoint), "external_id"
        )
        edges = edges.drop("external_id")
    return store.write(
        kind.table,
        _conform_to_schema(
            add_global_row_numbers(edges, key_cols, "edge_id"), kind.table
        ),
    )


def _conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Set `loaded_at` and conform `df` to the table's schema, filling missing columns with null."""
    return df.withColumn("loaded_at", F.current_timestamp()).to(
        StructType.fromDDL(TABLE_SCHEMAS[table])
    )
