"""The full-text index: an inverted index with one entry per label, field, term and vertex."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliograph.functions.text import WORD, terms, word_counts
from foliograph.operators.joins import anti_join, semi_join, prefilter_by_keys
from foliograph.operators.parallel import repartition_by_range, run_concurrently
from foliograph.operators.unions import union_all
from foliograph.schema import (
    ARTICLE,
    AUTHOR,
    AUTHOR_KEY,
    AUTHOR_NAME,
    ID_TRIPLE,
    KEYWORD,
    KEYWORD_KEY,
    VertexKind,
)
from foliograph.sources.scratch import materialize
from foliograph.sources.store import Store
from foliograph.sources.tables import Graph

INDEX_TABLE = "search_index"
INDEXED_FIELDS = {
    ARTICLE: [*ID_TRIPLE, "full_title"],
    AUTHOR: AUTHOR_KEY,
    KEYWORD: KEYWORD_KEY,
}
# The fields that make up a vertex's name. Among hits with equal scores, the shorter name ranks higher.
NAME_FIELDS = {ARTICLE: ["full_title"], AUTHOR: AUTHOR_NAME, KEYWORD: KEYWORD_KEY}
N_BUCKETS = 4
# Rough estimate, used to choose the number of partitions when sorting the entries.
ENTRIES_PER_VERTEX = 10

_VERTEX_KEY = ["label", "vertex_id"]
_TERM_KEY = ["label", "field", "term"]
_ENTRY_SCHEMA = "vertex_id bigint, name_length int, term string, n_occurrences int, label string, field string, bucket int"


class SearchIndex:
    """The stored index: a base segment, plus a patch segment for the vertices changed since the base was built.

    Both are partitioned by label, field and a hash bucket of the term, and sorted by term across the files of each
    partition. Both also store a fingerprint per vertex, which `refresh` uses to detect changes.
    """

    def __init__(self, store: Store):
        self.store = store

    def exists(self) -> bool:
        """Return whether an index has been built."""
        return self.store.has(INDEX_TABLE)

    def build(self, graph: Graph) -> DataFrame:
        """Publish a new base segment, replacing any existing index, and return its entries."""
        self.store.write_folder(
            INDEX_TABLE,
            partial(
                _write_index_segment,
                build_index_entries(graph),
                _compute_fingerprints(graph),
            ),
        )
        return self.entries()

    def entries(self) -> DataFrame:
        """Return the current entries, with the same columns as `build_index_entries`."""
        base, patch = self._base(), self._patch()
        if patch is None:
            return base[0]
        return anti_join(base[0], patch[1], _VERTEX_KEY).unionByName(patch[0])

    def refresh(self, graph: Graph) -> DataFrame:
        """Write a new patch that upserts the graph's new and changed vertices and deletes its removed ones.

        Returns (label, field, term, n_added, n_removed, n_vertices) for the terms whose set of vertices has changed.
        """
        indexed = self._base()[1]
        patch = self._patch()
        previous_entries = self.entries()
        if patch is not None:
            indexed = indexed.join(patch[1], _VERTEX_KEY, "left_anti").unionByName(
                patch[1]
            )
        fingerprints = _compute_fingerprints(graph).join(
            indexed.toDF(*_VERTEX_KEY, "indexed"), _VERTEX_KEY, "full"
        )
        changed = materialize(
            fingerprints.filter("fingerprint IS DISTINCT FROM indexed").drop("indexed")
        )
        new_entries = materialize(build_index_entries(graph, only=changed))
        if not changed.isEmpty():
            patch_tables = [new_entries, changed]
            if patch is not None:
                unchanged = [df.join(changed, _VERTEX_KEY, "left_anti") for df in patch]
                patch_tables = map(union_all, zip(unchanged, patch_tables, strict=True))
            self._patches().write_folder(
                "patch", partial(_write_index_segment, *patch_tables)
            )
        return _diff_index_terms(
            semi_join(previous_entries, changed, _VERTEX_KEY),
            new_entries,
            self.entries(),
        )

    def _base(self) -> tuple[DataFrame, DataFrame]:
        return self._read_part(self.store.location(INDEX_TABLE))

    def _patches(self) -> Store:
        return Store(self.store.spark, self.store.location(INDEX_TABLE))

    def _patch(self) -> tuple[DataFrame, DataFrame] | None:
        patch_store = self._patches()
        return (
            self._read_part(patch_store.location("patch"))
            if patch_store.has("patch")
            else None
        )

    def _read_part(self, folder: str) -> tuple[DataFrame, DataFrame]:
        spark = self.store.spark
        vertices = spark.read.schema(
            "label string, vertex_id bigint, fingerprint bigint"
        ).parquet(f"{folder}/vertices")
        return spark.read.schema(_ENTRY_SCHEMA).parquet(f"{folder}/entries"), vertices


def build_index_entries(graph: Graph, only: DataFrame | None = None) -> DataFrame:
    """Build the index entries, optionally restricted to the vertices in `only`.

    Returns (label, field, vertex_id, name_length, term, n_occurrences, bucket), where name_length is the number of
    terms in the vertex's `NAME_FIELDS`. A filter on label and field prunes the scan to the relevant columns, so
    searches can run directly on these entries as well as on the stored index.
    """

    def build_field_entries(kind: VertexKind, field: str) -> DataFrame:
        is_multivalued = (
            field == "affiliation" and graph.further_affiliations is not None
        )
        df = _vertices(
            graph.author_keys() if is_multivalued else graph.table(kind), kind
        )
        df = df if only is None else semi_join(df, only, _VERTEX_KEY)
        name_length = F.regexp_count(
            F.concat_ws(" ", *NAME_FIELDS[kind]), F.lit(WORD)
        ).alias("name_length")
        values = df.select(
            "label",
            F.lit(field).alias("field"),
            "vertex_id",
            name_length,
            F.col(field).alias("text"),
        )
        entries = values.select(
            "*", F.inline(word_counts(terms("text"))).alias("term", "n_occurrences")
        ).drop("text")
        if is_multivalued:
            return entries.groupBy(entries.columns[:-1]).agg(
                F.sum("n_occurrences").cast("int").alias("n_occurrences")
            )
        return entries

    entries = union_all(
        build_field_entries(kind, field)
        for kind, fields in INDEXED_FIELDS.items()
        for field in fields
    )
    return entries.withColumn("bucket", term_bucket())


def term_bucket() -> Column:
    """Return the hash bucket of the `term` column."""
    return F.pmod(F.hash("term"), N_BUCKETS).alias("bucket")


def compute_term_statistics(index: DataFrame) -> DataFrame:
    """Compute the vertex count, total occurrences and lowest vertex id per label, field and term."""
    return index.groupBy(_TERM_KEY).agg(
        F.count("*").alias("n_vertices"),
        F.sum("n_occurrences").alias("n_occurrences"),
        F.min("vertex_id").alias("first_vertex_id"),
    )


def _vertices(df: DataFrame, kind: VertexKind) -> DataFrame:
    return df.select(
        F.lit(kind.label).alias("label"),
        F.col(kind.id).alias("vertex_id"),
        *INDEXED_FIELDS[kind],
    )


def _compute_fingerprints(graph: Graph) -> DataFrame:
    def fingerprint_vertices(kind: VertexKind) -> DataFrame:
        fingerprint = F.xxhash64(
            F.array_join(F.array(INDEXED_FIELDS[kind]), "\x1f", "")
        )
        if kind is AUTHOR and graph.further_affiliations is not None:
            authors = _vertices(graph.author_keys(), kind).groupBy(_VERTEX_KEY)
            return authors.agg(F.bit_xor(fingerprint).alias("fingerprint"))
        return _vertices(graph.table(kind), kind).select(
            *_VERTEX_KEY, fingerprint.alias("fingerprint")
        )

    return union_all(map(fingerprint_vertices, INDEXED_FIELDS))


def _write_index_segment(entries: DataFrame, vertices: DataFrame, folder: str) -> None:
    sort_key = ["label", "field", "bucket", "term", "vertex_id"]
    # Including vertex_id in the sort key splits the entries of a very frequent term across several tasks and files.
    partitioned = repartition_by_range(
        entries, vertices.count() * ENTRIES_PER_VERTEX, *sort_key
    )
    writer = partitioned.sortWithinPartitions(sort_key).write.partitionBy(sort_key[:3])
    writes = [
        partial(writer.parquet, f"{folder}/entries"),
        partial(vertices.write.parquet, f"{folder}/vertices"),
    ]
    run_concurrently(entries.sparkSession, writes)


def _diff_index_terms(
    old_entries: DataFrame, new_entries: DataFrame, index: DataFrame
) -> DataFrame:
    signed_entries = union_all(
        [
            old_entries.withColumn("sign", F.lit(-1)),
            new_entries.withColumn("sign", F.lit(1)),
        ]
    )
    deltas = (
        signed_entries.groupBy(*_TERM_KEY, "vertex_id")
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )
    count_exprs = [
        F.expr("count_if(sign > 0) AS n_added"),
        F.expr("count_if(sign < 0) AS n_removed"),
    ]
    changes = materialize(deltas.groupBy(_TERM_KEY).agg(*count_exprs))
    totals = (
        prefilter_by_keys(index, changes, _TERM_KEY)
        .groupBy(_TERM_KEY)
        .agg(F.count("*").alias("n_vertices"))
    )
    return changes.join(totals, _TERM_KEY, "left").fillna(0)
