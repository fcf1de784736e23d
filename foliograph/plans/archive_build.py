"""The main pipeline, which builds and publishes a GraphSON graph from an archive of article XML."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliograph.extract.keywords import KeywordCounter
from foliograph.functions.keys import in_hash_sample, natural_key
from foliograph.functions.values import case_when
from foliograph.graphson.prune import prune_keywords
from foliograph.graphson.reader import first_value, read_dump
from foliograph.graphson.totals import read_vertex_totals
from foliograph.graphson.writer import (
    DUMP_CODEC,
    ITEMS_PER_LINE,
    graph_lines,
    write_dump,
)
from foliograph.operators.unions import union_all
from foliograph.plans.staged_build import (
    BUILD_KEYS,
    get_latest_documents,
    build_edge_tables,
    build_mention_tables,
    build_vertex_tables,
)
from foliograph.schema import EDGE_KINDS, VERTEX_KINDS
from foliograph.sources.archive import read_archive
from foliograph.sources.article_xml import (
    parse_files,
    get_readable_records,
    unreadable_files,
)
from foliograph.sources.scratch import materialize
from foliograph.sources.store import Store
from foliograph.sources.tables import Graph


def build_from_archive(
    spark: SparkSession,
    archive_path: str,
    output_dir: str,
    count_keywords: KeywordCounter,
    items_per_line: int = ITEMS_PER_LINE,
    codec: str | None = None,
) -> DataFrame:
    """Parse an archive, write its graph per label, merge, audit and prune it, and publish it as `graph`.

    Files that fail to parse are quarantined in `unreadable_files`. Reads the published graph back and returns
    one row per vertex with its natural key and edge totals. The graph is written as plain text unless `codec`
    is set; intermediate dumps are always compressed.
    """
    store = Store(spark, output_dir)
    parsed = materialize(parse_files(read_archive(spark, archive_path)))
    graph, affiliations = assemble_graph(
        get_readable_records(parsed), unreadable_files(parsed), count_keywords, store
    )
    merged_path = write_dump(
        graph_lines(graph, affiliations, items_per_line, built=True), store, DUMP_CODEC
    )
    published_path = prune_keywords(
        read_dump(spark, merged_path), store, "graph", codec
    )
    return read_vertex_totals(spark, published_path, published_natural_key()).select(
        "label",
        "natural_key",
        "vertex_id",
        "n_wrote",
        "n_present_in",
        "priority_sum",
        "count_sum",
    )


def build_sample(
    files: DataFrame,
    count_keywords: KeywordCounter,
    store: Store,
    fraction: float = 0.01,
    seed: int = 81,
) -> DataFrame:
    """Run a trial build on a deterministic sample of the files, selected by path before parsing.

    Publishes `sampled_files` and `sampled_graph`, and returns file, vertex and edge counts.
    """
    # Unsampled files become null rows, so a single archive scan yields both the sample and the total file count.
    masked = materialize(
        files.select(
            F.when(in_hash_sample("file_path", fraction, seed), F.struct("*")).alias(
                "file"
            )
        )
    )
    parsed = materialize(
        parse_files(masked.filter("file IS NOT NULL").select("file.*"))
    )
    sampled = store.write(
        "sampled_files", parsed.select("file_id", "file_path", "reason")
    )
    graph, affiliations = assemble_graph(
        get_readable_records(parsed), unreadable_files(parsed), count_keywords, store
    )
    store.write_lines("sampled_graph", graph_lines(graph, affiliations))

    tables = {
        "files": masked,
        "sampled": sampled,
        "unreadable": sampled.filter("reason IS NOT NULL"),
    }
    tables |= {kind.label: graph.table(kind) for kind in [*VERTEX_KINDS, *EDGE_KINDS]}
    return union_all(
        df.select(F.lit(name).alias("item"), F.count("*").alias("n"))
        for name, df in tables.items()
    )


def published_natural_key() -> Column:
    """Return an aggregate expression that extracts a vertex's natural key from its published lines."""
    keys = {
        kind.label: natural_key(*map(first_value, key_cols))
        for kind, key_cols in BUILD_KEYS.items()
    }
    return F.max(case_when(F.col("label"), keys)).alias("natural_key")


def assemble_graph(
    records: DataFrame,
    unreadable: DataFrame,
    count_keywords: KeywordCounter,
    store: Store,
) -> tuple[Graph, DataFrame]:
    """Build the graph and author affiliations from the records, and quarantine the unreadable files."""
    documents = store.write_all(
        {"documents": get_latest_documents(records), "unreadable_files": unreadable}
    )["documents"]
    mention_tables = store.write_all(build_mention_tables(documents, count_keywords))
    mentions = mention_tables["author_mentions"], mention_tables["keyword_mentions"]
    tables = build_vertex_tables(documents, *mentions) | build_edge_tables(*mentions)
    return Graph.of(tables), tables["author_affiliations"]
