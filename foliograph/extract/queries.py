"""Queries that extract authors, keywords, edges and ids from the parsed articles in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from foliograph.extract.authors import explode_authors, authors_by_name
from foliograph.extract.ids import (
    assign_stable_ids,
    dense_keyword_index,
    find_join_key_fanout,
)
from foliograph.extract.keywords import (
    make_shape_keyword_counter,
    tagged_tokens,
    build_vocabulary,
)
from foliograph.schema import ARTICLE_FIELDS, AUTHOR_KEY
from foliograph.sources.store import Store
from foliograph.sources.tables import read_table_parallel, read_table


def abstract_pos_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tokens of each abstract, including stop words, with fine and coarse part-of-speech tags."""
    return tagged_tokens(read_table_parallel(spark, data_dir, "parsed_articles"))


def wrote_edge_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one wrote edge per author entry, or a placeholder edge for a record without authors."""
    records = read_table_parallel(spark, data_dir, "parsed_articles").fillna(
        "", ARTICLE_FIELDS
    )
    entries = explode_authors(records, "record_id", *ARTICLE_FIELDS, placeholder=True)
    return entries.select("record_id", "priority", *AUTHOR_KEY, *ARTICLE_FIELDS)


def keyword_edge_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one present_in edge per record and keyword, with the keyword's count in the abstract."""
    count_keywords = make_shape_keyword_counter(
        read_table(spark, data_dir, "stop_words")
    )
    return count_keywords(
        read_table_parallel(spark, data_dir, "parsed_articles"), "record_id"
    )


def author_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the author dimension: one row per name, with all of its affiliations."""
    return authors_by_name(read_table_parallel(spark, data_dir, "parsed_articles"))


def keyword_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus vocabulary: one row per keyword and tag, with its frequencies."""
    return build_vocabulary(keyword_edge_extract(spark, data_dir))


def stable_graph_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ids for articles, authors and wrote edges that are stable across runs and deliveries."""
    return assign_stable_ids(
        read_table_parallel(spark, data_dir, "parsed_articles"),
        Store.scratch(spark, "ids"),
    )


def keyword_dense_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous zero-based indices to the stored keywords, for use as matrix or array positions."""
    return dense_keyword_index(read_table(spark, data_dir, "keyword_vertices"))


def article_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose edges would be dropped or duplicated by a join on article fields."""
    return find_join_key_fanout(read_table(spark, data_dir, "parsed_articles"))
