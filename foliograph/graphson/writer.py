"""Writing GraphSON, with every edge listed at both endpoints under the same id.

A hub (high-degree vertex) would produce an unbounded line that a single task would have to build. Its edges are
therefore hash-partitioned across several lines that repeat its id and properties; this package's readers merge them.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from foliograph.functions.keys import STABLE_ID_DIGITS, stable_id, vertex_id
from foliograph.graphson.reader import UNREADABLE, parse_lines, read_dump
from foliograph.operators.joins import join_aggregate
from foliograph.operators.unions import union_all
from foliograph.schema import (
    ARTICLE,
    ARTICLE_FIELDS,
    AUTHOR,
    AUTHOR_NAME,
    EDGE_KINDS,
    KEYWORD,
    KEYWORD_KEY,
    VERTEX_KINDS,
    EdgeKind,
    VertexKind,
)
from foliograph.sources.scratch import materialize, materialize_all
from foliograph.sources.store import Store
from foliograph.sources.tables import Graph

# Approximate number of edges, or values of one property, per line.
ITEMS_PER_LINE = 1_000
# Codec for compressed dumps. Unlike the faster codecs it also compresses hex ids, and any tool can read it.
DUMP_CODEC = "gzip"


def export_graph(
    graph: Graph,
    store: Store,
    items_per_line: int = ITEMS_PER_LINE,
    codec: str | None = None,
) -> str:
    """Publish the stored graph with `write_dump`, dropping duplicate and dangling edge rows."""

    def get_valid_edges(kind: EdgeKind) -> DataFrame:
        edges = graph.table(kind).select(
            "edge_id", kind.source.id, ARTICLE.id, kind.weight_column
        )
        # The joins co-locate duplicate rows, so deduplicating afterwards needs no extra shuffle.
        return graph.with_stored_ends(edges, kind).distinct()

    edges = materialize_all(*map(get_valid_edges, EDGE_KINDS))
    tables = {kind.table: graph.table(kind) for kind in VERTEX_KINDS}
    tables |= {kind.table: df for kind, df in zip(EDGE_KINDS, edges, strict=True)}
    affiliations = None if graph.further_affiliations is None else graph.author_keys()
    return write_dump(
        graph_lines(Graph.of(tables), affiliations, items_per_line), store, codec
    )


def graph_lines(
    graph: Graph,
    affiliations: DataFrame | None = None,
    items_per_line: int = ITEMS_PER_LINE,
    built: bool = False,
) -> DataFrame:
    """Serialize a graph to (label, line) rows. Its edges must be distinct and reference stored vertices.

    An author's `affiliations` property defaults to their own affiliation. For authors merged by name,
    pass their distinct (author_id, sur_name, first_name, affiliation) rows as `affiliations` instead.
    For `built`, see `to_lines`.
    """
    name_properties = {name: F.array(name) for name in AUTHOR_NAME}
    if affiliations is None:
        authors = _vertices(
            graph.authors,
            AUTHOR,
            name_properties | {"affiliations": F.array("affiliation")},
        )
    else:
        hubs = _find_hubs(affiliations, AUTHOR.id, items_per_line)
        grouped = _with_part_number(
            affiliations, hubs, AUTHOR.id, "affiliation"
        ).groupBy(AUTHOR.id, *AUTHOR_NAME, "part")
        chunks = grouped.agg(
            F.sort_array(F.collect_list("affiliation")).alias("listed")
        )
        authors = _vertices(
            chunks,
            AUTHOR,
            name_properties | {"affiliations": F.col("listed")},
            sheet=F.col("part"),
        )
    articles = _vertices(
        graph.articles, ARTICLE, {name: F.array(name) for name in ARTICLE_FIELDS}
    )
    keywords = _vertices(
        graph.keywords, KEYWORD, {name: F.array(name) for name in KEYWORD_KEY}
    )
    return to_lines(
        union_all([articles, authors, keywords]), _edges(graph), items_per_line, built
    )


def to_lines(
    vertices: DataFrame,
    edges: DataFrame,
    items_per_line: int = ITEMS_PER_LINE,
    built: bool = False,
) -> DataFrame:
    """Serialize vertices and the distinct edges between them to (label, line) rows.

    `vertices` has vertex_id, label, properties in GraphSON's layout, and the chunk index `sheet`: 0, or higher for
    overflow rows of a multi-valued property. `edges` has edge_id, edge_label, source_id, target_id and weight.
    Set `built` if all ids are stable ids from a graph build; the output is the same but the shuffle is smaller.
    """
    endpoints = edges.selectExpr(
        "stack(2, 'inE', target_id, source_id, 'outE', source_id, target_id) AS (side, vertex_id, far_id)",
        "edge_id",
        "edge_label",
        "weight",
    )
    # Materialize the hubs so Spark knows the table is small and can join it without shuffling the edges.
    hubs = materialize(_find_hubs(endpoints, "vertex_id", items_per_line))
    parts = F.expr(
        "if(sheet = 0, sequence(0, coalesce(n_parts, 1) - 1), array(-sheet))"
    )
    vertex_parts = vertices.join(hubs, "vertex_id", "left").withColumn(
        "part", F.explode(parts)
    )
    # Partial aggregation does not shrink collected lists, so repartition by output line before aggregating.
    fragments = union_all(
        [vertex_parts, _with_part_number(endpoints, hubs, "vertex_id", "edge_id")]
    )
    lines = (
        _group_built_by_line(fragments) if built else _group_by_line(fragments)
    ).agg(
        F.first("label", ignorenulls=True).alias("label"),
        _collect_edge_lists("inE", "outV"),
        _collect_edge_lists("outE", "inV"),
        F.first("properties", ignorenulls=True).alias("properties"),
    )
    vertex = F.struct("id", "label", "inE", "outE", "properties")
    return lines.select(
        "label", F.to_json(vertex, {"ignoreNullFields": "true"}).alias("line")
    )


def write_dump(lines: DataFrame, store: Store, codec: str | None = None) -> str:
    """Publish `graphson_by_label`, partitioned by label, and merge the partitions into `graphson_merged`.

    Returns the location of the merged dump.
    """
    partitioned_location = store.write_lines(
        "graphson_by_label", lines, partition_by="label", codec=codec
    )
    return store.write_lines(
        "graphson_merged", read_dump(store.spark, partitioned_location), codec=codec
    )


def split_by_label(lines: DataFrame, store: Store) -> DataFrame:
    """Publish the lines of a mixed dump unchanged as `graphson_by_route`, partitioned by route.

    Returns the line count and distinct vertex count per file and route.
    """
    parsed_id = F.when(F.col("route") != UNREADABLE, F.col("vertex_id"))
    routed = materialize(
        parse_lines(lines).select(
            "file_name", "route", "line", parsed_id.alias("vertex_id")
        )
    )
    store.write_lines("graphson_by_route", routed, partition_by="route")
    return routed.groupBy("file_name", "route").agg(
        F.count("*").alias("n_lines"), F.count_distinct("vertex_id").alias("n_vertices")
    )


def _vertices(
    df: DataFrame,
    kind: VertexKind,
    properties: dict[str, Column],
    sheet: Column | None = None,
) -> DataFrame:
    """Build vertex rows with GraphSON properties, omitting nulls. Only the last property may be multi-valued.

    Property ids are unique within a vertex: each is the property's index in `properties` plus the value's
    index. The last property uses a separate id range for each chunk (`sheet`).
    """
    sheet = F.lit(0).cast("bigint") if sheet is None else sheet
    first_ids = [F.lit(index).cast("bigint") for index in range(len(properties))]
    first_ids[-1] += F.shiftleft(sheet, 32)

    def build_entries(values: Column, first_id: Column) -> Column:
        return F.transform(
            F.array_compact(values),
            lambda value, i: F.struct((first_id + i).alias("id"), value.alias("value")),
        )

    property_map = F.map_from_arrays(
        F.lit(list(properties)),
        F.array(*map(build_entries, properties.values(), first_ids)),
    )
    return df.select(
        vertex_id(kind).alias("vertex_id"),
        F.lit(kind.label).alias("label"),
        F.map_filter(property_map, lambda _, entries: F.size(entries) > 0).alias(
            "properties"
        ),
        sheet.alias("sheet"),
    )


def _edges(graph: Graph) -> DataFrame:
    return union_all(
        graph.table(kind).select(
            F.concat(F.lit(f"{kind.label}-"), F.col("edge_id").cast("string")).alias(
                "edge_id"
            ),
            F.lit(kind.label).alias("edge_label"),
            vertex_id(kind.source).alias("source_id"),
            vertex_id(ARTICLE).alias("target_id"),
            F.col(kind.weight_column).alias("weight"),
        )
        for kind in EDGE_KINDS
    )


def _find_hubs(items: DataFrame, key_column: str, items_per_line: int) -> DataFrame:
    """Return (`key_column`, n_parts) for the keys with more than `items_per_line` items."""
    if items_per_line < 1:
        raise ValueError(f"items_per_line must be at least 1, not {items_per_line}")
    return (
        items.groupBy(key_column)
        .agg(F.ceil(F.count("*") / items_per_line).alias("n_parts"))
        .filter("n_parts > 1")
    )


def _with_part_number(
    items: DataFrame, hubs: DataFrame, key_column: str, hash_column: str
) -> DataFrame:
    """Add `part`, the 0-based hash bucket that assigns each item to one of its key's output lines."""
    part = F.pmod(F.xxhash64(hash_column), F.coalesce("n_parts", F.lit(1)))
    return join_aggregate(items, hubs, key_column, "left").withColumn("part", part)


def _group_by_line(fragments: DataFrame) -> GroupedData:
    """Group vertex and edge rows by the `id` and `part` of their output line."""
    return fragments.repartition("vertex_id", "part").groupBy(
        F.col("vertex_id").alias("id"), "part"
    )


def _group_built_by_line(fragments: DataFrame) -> GroupedData:
    """Like `_group_by_line`, but shuffle vertex ids as bytes and recompute edge ids from them after the shuffle."""
    for id_column in ("vertex_id", "far_id"):
        digest = F.unhex(F.right(id_column, F.lit(STABLE_ID_DIGITS)))
        fragments = fragments.withColumns(
            {
                f"{id_column}_digest": digest,
                id_column: F.left(id_column, F.length(id_column) - STABLE_ID_DIGITS),
            }
        )
    line_key = ["vertex_id", "vertex_id_digest", "part"]
    vertex_hex, neighbour_hex = (
        F.lower(F.hex(f"{id_column}_digest")) for id_column in ("vertex_id", "far_id")
    )
    outgoing = F.col("side") == "outE"
    source = F.when(outgoing, vertex_hex).otherwise(neighbour_hex)
    target = F.when(outgoing, neighbour_hex).otherwise(vertex_hex)
    restored_ids = {
        "id": F.concat("vertex_id", vertex_hex),
        "far_id": F.concat("far_id", neighbour_hex),
        "edge_id": F.concat(
            "edge_label", F.lit("-"), stable_id("edge_label", source, target, "weight")
        ),
    }
    return (
        fragments.drop("edge_id")
        .repartition(*line_key)
        .withColumns(restored_ids)
        .groupBy(*line_key, "id")
    )


def _collect_edge_lists(side: str, neighbour_field: str) -> Column:
    """Aggregate the edges of `side` (inE or outE) into a sorted list per label, or null for a label without edges."""
    edge_lists = []
    for kind in EDGE_KINDS:
        entry = F.struct(
            F.col("edge_id").alias("id"),
            F.col("far_id").alias(neighbour_field),
            F.struct(F.col("weight").alias(kind.weight_property)).alias("properties"),
        )
        entries = F.collect_list(
            F.when((F.col("side") == side) & (F.col("edge_label") == kind.label), entry)
        )
        edge_lists.append(
            F.when(F.size(entries) > 0, F.sort_array(entries)).alias(kind.label)
        )
    return F.struct(*edge_lists).alias(side)
