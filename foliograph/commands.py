"""Build, validate, load, maintain and query a graph of articles, authors and keywords on Spark."""

from pyspark.sql import DataFrame, SparkSession

from foliograph.catalog import all_queries
from foliograph.extract.keywords import KeywordCounter, make_shape_keyword_counter
from foliograph.graphson.audit import audit_edges
from foliograph.graphson.load import load_dump
from foliograph.graphson.prune import prune_keywords, repair_dump
from foliograph.graphson.reader import read_dump, vertex_lines
from foliograph.graphson.writer import ITEMS_PER_LINE, export_graph, split_by_label
from foliograph.learning.tagger import (
    make_tagger_keyword_counter,
    load_tagger,
    publish_tagger,
)
from foliograph.maintenance import merge
from foliograph.maintenance.delivery import merge_delivery
from foliograph.maintenance.deposit import import_wrote_edges
from foliograph.maintenance.numbering import write_empty_graph, store_graph
from foliograph.maintenance.withdrawal import withdraw_articles
from foliograph.plans.archive_build import build_from_archive, build_sample
from foliograph.plans.folder_ingest import ingest_folder
from foliograph.plans.staged_build import build_graph
from foliograph.search.fulltext import (
    search_articles,
    search_authors,
    search_keywords,
    search_titles,
)
from foliograph.search.index import SearchIndex
from foliograph.sources.archive import read_archive, write_archive
from foliograph.sources.article_xml import parse_and_save_files
from foliograph.sources.edge_files import load_edge_files, read_edge_files
from foliograph.sources.store import Store
from foliograph.sources.tables import Graph, read_stop_words, read_table
from foliograph.sources.trees import read_folder, build_file_inventory
from foliograph.streaming.articles import XmlIngest
from foliograph.streaming.runtime import read_parquet_stream

# Help text for each command parameter, shown by --help.
ARGUMENTS = {
    "archive": "a folder of sequence files of (path, bytes)",
    "built": "the output folder of `build-tables` or `snapshot`",
    "data": "a data folder, which holds tables such as those of the stored graph",
    "delivery": "a data folder with the table parsed_articles, as `parse` makes it",
    "dump": "a file or folder tree of GraphSON lines",
    "feed": "a folder in which Parquet files of the table article_files arrive",
    "folder": "a folder tree of input files",
    "fraction": "the share of the files to use",
    "interval": "how often to look for new files, such as '5 minutes'",
    "items_per_line": "about how many edges go on one line; hubs take several lines",
    "name": "one of the queries listed below",
    "name_pattern": "a glob that file names must match",
    "output": "the folder under which results are published",
    "requests": "a data folder with the table lookup_requests",
    "seed": "which sample to draw",
    "stop_after": "the last stage to run: documents, mentions, vertices or edges",
    "stop_words": "a text file with one stop word to a line, in place of Spark's list for English",
    "tagger": "the output folder of `train-tagger`, to tag keywords in context and not by spelling",
    "watched": "the output folder of `watch`",
}


def inventory(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """List all files recursively, and count files, XML files, empty files and bytes per folder."""
    return build_file_inventory(spark, folder, Store(spark, output))


def pack(
    spark: SparkSession, folder: str, archive: str, name_pattern: str = "*.nxml"
) -> None:
    """Pack a folder tree of XML files into a new archive of sequence files."""
    write_archive(read_folder(spark, folder, name_pattern), archive, stamped=True)


def build(
    spark: SparkSession,
    archive: str,
    output: str,
    stop_words: str = "",
    tagger: str = "",
    items_per_line: int = ITEMS_PER_LINE,
) -> DataFrame:
    """Build and audit a GraphSON graph from an archive of article XML."""
    return build_from_archive(
        spark,
        archive,
        output,
        _build_keyword_counter(spark, stop_words, tagger),
        items_per_line,
    )


def sample(
    spark: SparkSession,
    archive: str,
    output: str,
    fraction: float = 0.01,
    seed: int = 81,
    stop_words: str = "",
    tagger: str = "",
) -> DataFrame:
    """Run the build on a deterministic sample of an archive, and report the graph size."""
    files = read_archive(spark, archive)
    return build_sample(
        files,
        _build_keyword_counter(spark, stop_words, tagger),
        Store(spark, output),
        fraction,
        seed,
    )


def parse(spark: SparkSession, archive: str, output: str) -> None:
    """Parse an archive into the parsed_articles table, and quarantine unreadable files."""
    parse_and_save_files(read_archive(spark, archive), Store(spark, output))


def build_tables(
    spark: SparkSession,
    delivery: str,
    output: str,
    stop_after: str = "edges",
    stop_words: str = "",
    tagger: str = "",
) -> None:
    """Build vertex and edge tables from a delivery's parsed_articles. Rerun to resume."""
    records = read_table(spark, delivery, "parsed_articles")
    build_graph(
        records,
        _build_keyword_counter(spark, stop_words, tagger),
        Store(spark, output),
        stop_after,
    )


def train_tagger(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Train a part-of-speech tagger on a data folder's tagged_sentences, and report its held-out accuracy."""
    store = Store(spark, output)
    publish_tagger(read_table(spark, data, "tagged_sentences"), store)
    return store.read("held_out_accuracy")


def ingest(spark: SparkSession, folder: str, output: str) -> None:
    """Load a folder tree of XML into article and author tables, disambiguating authors by affiliation."""
    ingest_folder(spark, folder, output)


def load_edges(spark: SparkSession, folder: str, output: str) -> None:
    """Load a folder of exported JSON arrays of wrote edges into one typed table."""
    load_edge_files(read_edge_files(spark, folder), Store(spark, output))


def audit(spark: SparkSession, dump: str, output: str) -> DataFrame:
    """Count the orphan articles and dangling edges in a GraphSON dump."""
    return audit_edges(vertex_lines(read_dump(spark, dump)), Store(spark, output))


def prune(spark: SparkSession, dump: str, output: str) -> None:
    """Rewrite a GraphSON dump, dropping keywords that reference missing articles."""
    prune_keywords(read_dump(spark, dump), Store(spark, output))


def repair(spark: SparkSession, dump: str, output: str) -> DataFrame:
    """Rewrite a GraphSON dump, dropping invalid edges and listing valid ones at both endpoints."""
    return repair_dump(read_dump(spark, dump), Store(spark, output))


def split(spark: SparkSession, dump: str, output: str) -> DataFrame:
    """Partition the lines of a GraphSON dump into one folder per vertex label."""
    return split_by_label(read_dump(spark, dump), Store(spark, output))


def load(spark: SparkSession, dump: str, data: str) -> None:
    """Load a GraphSON dump as the stored graph of a data folder. Rejected records go to its `loaded` subfolder."""
    staging_store = Store(spark, f"{data}/loaded")
    load_dump(read_dump(spark, dump), staging_store)
    load_tables(spark, staging_store.root, data)


def load_tables(spark: SparkSession, built: str, data: str) -> None:
    """Load the vertex and edge tables of a build as the stored graph of a data folder."""
    store_graph(Store(spark, built), Store(spark, data))
    _refresh_index(spark, data)


def init(spark: SparkSession, data: str) -> None:
    """Initialize an empty stored graph in a data folder, to be populated by `update`."""
    write_empty_graph(Store(spark, data))


def export(
    spark: SparkSession, data: str, output: str, items_per_line: int = ITEMS_PER_LINE
) -> None:
    """Export the stored graph of a data folder as GraphSON, per label and merged."""
    export_graph(Graph.read(spark, data), Store(spark, output), items_per_line)


def index(spark: SparkSession, data: str) -> None:
    """Build the full-text index of a data folder's stored graph, replacing any existing index."""
    SearchIndex(Store(spark, data)).build(Graph.read(spark, data))


def search(spark: SparkSession, requests: str, data: str, output: str) -> None:
    """Run a batch of searches on the stored index, writing article_hits, title_hits, author_hits and keyword_hits."""
    lookup_requests = read_table(spark, requests, "lookup_requests")
    graph = Graph.read(spark, data)
    entries = SearchIndex(Store(spark, data)).entries()
    hits = {
        "article_hits": search_articles(entries, lookup_requests),
        "title_hits": search_titles(graph, entries, lookup_requests),
        "author_hits": search_authors(entries, lookup_requests),
        "keyword_hits": search_keywords(graph, entries, lookup_requests),
    }
    Store(spark, output).write_all(hits)


def update(
    spark: SparkSession,
    delivery: str,
    data: str,
    stop_words: str = "",
    tagger: str = "",
) -> DataFrame:
    """Merge a delivery's parsed_articles into a stored graph, along with their authors, keywords and edges."""
    records = read_table(spark, delivery, "parsed_articles")
    count_keywords = _build_keyword_counter(spark, stop_words, tagger)
    changes = merge_delivery(
        Graph.read(spark, data), records, count_keywords, Store(spark, data)
    )
    _refresh_index(spark, data)
    return changes


def withdraw(spark: SparkSession, requests: str, data: str) -> DataFrame:
    """Delete the requested articles from a stored graph, along with any authors and keywords this orphans."""
    lookup_requests = read_table(spark, requests, "lookup_requests")
    report = withdraw_articles(
        Graph.read(spark, data), lookup_requests, Store(spark, data)
    )
    _refresh_index(spark, data)
    return report


def deposit_edges(spark: SparkSession, folder: str, data: str) -> None:
    """Import wrote edges from a folder of exported JSON arrays into a stored graph, skipping existing edges."""
    import_wrote_edges(
        Graph.read(spark, data), read_edge_files(spark, folder), Store(spark, data)
    )


def merge_duplicates(spark: SparkSession, data: str) -> None:
    """Deduplicate a stored graph's articles and keywords, and remap their edges to the canonical vertices."""
    merge.merge_duplicates(Graph.read(spark, data), Store(spark, data))
    _refresh_index(spark, data)


def watch(
    spark: SparkSession,
    feed: str,
    output: str,
    interval: str = "",
    stop_words: str = "",
    tagger: str = "",
) -> DataFrame:
    """Stream article_files from a folder at the given trigger interval, or until caught up if none is set."""
    job = XmlIngest(Store(spark, output))
    files = read_parquet_stream(spark, feed, "article_files")
    job.start(
        files, _build_keyword_counter(spark, stop_words, tagger), interval
    ).awaitTermination()
    return job.result()


def snapshot(spark: SparkSession, watched: str, output: str) -> None:
    """Write the data ingested by a stopped `watch` as vertex and edge tables, ready for `load-tables`."""
    XmlIngest(Store(spark, watched)).snapshot(Store(spark, output))


def query(spark: SparkSession, name: str, data: str, output: str) -> DataFrame:
    """Run a query on a data folder, and publish its result under the query's name."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name}. Choose one of: {', '.join(queries)}"
        )
    return queries[name](spark, data)


def _build_keyword_counter(
    spark: SparkSession, stop_words: str, tagger: str
) -> KeywordCounter:
    stop_words_df = read_stop_words(spark, stop_words)
    return (
        make_tagger_keyword_counter(load_tagger(Store(spark, tagger)), stop_words_df)
        if tagger
        else make_shape_keyword_counter(stop_words_df)
    )


def _refresh_index(spark: SparkSession, data: str) -> None:
    """Refresh the data folder's search index, if it exists, to reflect changed vertices."""
    search_index = SearchIndex(Store(spark, data))
    if search_index.exists():
        search_index.refresh(Graph.read(spark, data))
