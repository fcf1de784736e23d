"""Extract keywords and present_in edges from abstracts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliograph.functions.text import coarse_tag, shape_tag, tokens, word_counts
from foliograph.functions.values import coalesce_blank, coalesce_zero
from foliograph.schema import KEYWORD_KEY

# Stop word lists up to this size are inlined in the query plan; longer lists use an anti join.
MAX_INLINE_STOP_WORDS = 5_000

# Keyword extraction strategy. Takes documents with an `abstract` and the name of their unique key, and returns
# (key, keyword, tag, term_count) for each distinct tagged keyword. A document without keywords gets the
# placeholder ('', '', 0), so that its article still has an edge.
KeywordCounter = Callable[[DataFrame, str], DataFrame]


def tagged_tokens(records: DataFrame) -> DataFrame:
    """Tokenize each abstract into one row per token, with its position and fine and coarse part-of-speech tags."""
    exploded = records.select(
        "record_id", F.posexplode(tokens("abstract")).alias("i", "token")
    )
    tagged = exploded.select(
        "record_id",
        (F.col("i") + 1).alias("position"),
        "token",
        shape_tag(F.col("token")).alias("tag"),
    )
    return tagged.withColumn("coarse_tag", coarse_tag(F.col("tag")))


def remove_stop_words(
    df: DataFrame, word: Column | str, stop_words: DataFrame
) -> DataFrame:
    """Drop rows whose lowercased `word` is a stop word."""
    stop_word_lookup = stop_words.select(F.col("word").alias("_stop_word"))
    return df.join(stop_word_lookup, F.lower(word) == F.col("_stop_word"), "left_anti")


def make_shape_keyword_counter(stop_words: DataFrame) -> KeywordCounter:
    """Create a `KeywordCounter` that drops stop words and tags the remaining tokens by word shape.

    If the stop word list is small enough to inline, counting runs within each row and needs no shuffle.
    """
    stop_list = [
        row.word for row in stop_words.limit(MAX_INLINE_STOP_WORDS + 1).collect()
    ]

    def count_keywords(documents: DataFrame, key: str) -> DataFrame:
        counts = word_counts(tokens("abstract"))
        if len(stop_list) <= MAX_INLINE_STOP_WORDS:
            keyword_counts = F.filter(
                counts, lambda entry: ~F.lower(entry.word).isin(stop_list)
            )
            words = documents.select(key, F.inline_outer(keyword_counts))
        else:
            keyword_counts = remove_stop_words(
                documents.select(key, F.inline(counts)), "word", stop_words
            )
            words = documents.select(key).join(keyword_counts, key, "left")
        tag = F.when(F.isnull("word"), "").otherwise(shape_tag(F.col("word")))
        return words.select(
            key,
            coalesce_blank("word").alias("keyword"),
            tag.alias("tag"),
            coalesce_zero("n").alias("term_count"),
        )

    return count_keywords


def build_vocabulary(keyword_counts: DataFrame) -> DataFrame:
    """Aggregate `KeywordCounter` output into document frequency and term count statistics per tagged keyword."""
    return keyword_counts.groupBy(KEYWORD_KEY).agg(
        F.count("*").alias("n_records"),
        F.min("term_count").alias("min_count"),
        F.max("term_count").alias("max_count"),
        F.sum("term_count").alias("total_count"),
    )
