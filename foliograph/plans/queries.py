"""Graph builds that run on the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from foliograph.extract.keywords import make_shape_keyword_counter
from foliograph.learning.tagger import make_tagger_keyword_counter, train_tagger
from foliograph.plans.archive_build import build_sample
from foliograph.plans.roundtrip import run_round_trip
from foliograph.plans.staged_build import build_graph, edges_by_natural_key
from foliograph.sources.store import Store
from foliograph.sources.tables import Graph, read_table_parallel, read_table


def graph_build_sampled(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 81
) -> DataFrame:
    """Run the build on a deterministic sample of the input files and report the graph's size."""
    files = read_table(spark, data_dir, "article_files")
    count_keywords = make_shape_keyword_counter(
        read_table(spark, data_dir, "stop_words")
    )
    return build_sample(
        files, count_keywords, Store.scratch(spark, "sample"), fraction, seed
    )


def graph_build_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the parsed articles' graph through the vertices stage, resume the build, and return the stored edges."""
    records = read_table(spark, data_dir, "parsed_articles")
    count_keywords = make_shape_keyword_counter(
        read_table(spark, data_dir, "stop_words")
    )
    store = Store.scratch(spark, "build")
    build_graph(records, count_keywords, store, stop_after="vertices")
    build_graph(records, count_keywords, store)
    return edges_by_natural_key(Graph(store.read))


def graph_build_learned_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the parsed articles' graph with a context-aware keyword tagger and return the stored edges."""
    tagger = train_tagger(read_table_parallel(spark, data_dir, "tagged_sentences"))
    count_keywords = make_tagger_keyword_counter(
        tagger, read_table(spark, data_dir, "stop_words")
    )
    store = Store.scratch(spark, "build")
    build_graph(read_table(spark, data_dir, "parsed_articles"), count_keywords, store)
    return edges_by_natural_key(Graph(store.read))


def graph_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the input files through build, load, update and export, and return the exported vertices."""
    count_keywords = make_shape_keyword_counter(
        read_table(spark, data_dir, "stop_words")
    )
    return run_round_trip(
        read_table_parallel(spark, data_dir, "article_files"),
        count_keywords,
        Store.scratch(spark, "trip"),
    )
