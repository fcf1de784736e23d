"""Queries that train models on a data directory and return their predictions."""

from pyspark.sql import DataFrame, SparkSession

from foliograph.learning import tagger
from foliograph.learning.collaborators import suggest_collaborators
from foliograph.learning.topics import summarize_article_topics, learn_topics
from foliograph.sources.store import Store
from foliograph.sources.tables import Graph, read_table_parallel, read_table


def pos_tagger_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a part-of-speech tagger, tag the held-out sentences with it, and save its accuracy."""
    sentences = read_table_parallel(spark, data_dir, "tagged_sentences")
    return tagger.publish_tagger(sentences, Store.scratch(spark, "tagger")).drop("tag")


def keyword_edges_learned_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each abstract's keywords with predicted tags. A word can have different tags in different contexts."""
    model = tagger.train_tagger(
        read_table_parallel(spark, data_dir, "tagged_sentences")
    )
    records = read_table_parallel(spark, data_dir, "parsed_articles")
    return tagger.tags_per_keyword(
        model, records, read_table(spark, data_dir, "stop_words")
    )


def abstract_learned_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each abstract's tokens with their predicted part-of-speech tags and coarse tags."""
    model = tagger.train_tagger(
        read_table_parallel(spark, data_dir, "tagged_sentences")
    )
    return tagger.tag_abstracts(
        model, read_table_parallel(spark, data_dir, "parsed_articles")
    )


def collaboration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict five new collaborators for each author, based on articles up to 2020."""
    return suggest_collaborators(Graph.read(spark, data_dir), last_year=2020)


def article_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's topic mixture and its main topic's share in the year of publication."""
    store = Store.scratch(spark, "topics")
    learn_topics(Graph.read(spark, data_dir), store)
    return summarize_article_topics(store)
