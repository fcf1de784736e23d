"""A part-of-speech tagger trained on manually tagged sentences.

The model is a naive Bayes classifier over a token's spelling and its two neighbours. Training takes a single
aggregation. Features are hashed, so the model has a fixed size and can tag any amount of text without a join.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliograph.extract.keywords import KeywordCounter, remove_stop_words
from foliograph.functions.text import WORD, coarse_tag, tokens, word_counts
from foliograph.functions.values import let
from foliograph.operators.parallel import estimate_task_count
from foliograph.sources.store import Store

N_FEATURES = 2**15
SMOOTHING = 0.01
# Rough estimate, used to choose the number of partitions for keyword counting.
KEYWORDS_PER_ABSTRACT = 50

# Punctuation is never a keyword, but it is useful context for tagging adjacent words.
TOKEN_PATTERN = rf"{WORD}|[^\p{{L}}\p{{N}}\p{{Z}}\s]"

# Patterns for the word shape feature; the first match takes precedence.
SHAPE_PATTERNS = {
    "number": r"\A\p{N}+\z",
    "capital": r"\A\p{Lu}",
    "word": r"\A\p{L}+\z",
    "mixed": r"\p{L}",
}


def train_tagger(sentences: DataFrame, n_features: int = N_FEATURES) -> PipelineModel:
    """Train a tagger on the labelled tokens, excluding held-out sentences."""
    train_df = sentence_tokens(sentences.filter("NOT held_out")).filter(
        "tag IS NOT NULL"
    )
    label_indexer = StringIndexer(
        inputCol="tag", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    if not label_indexer.labels:
        raise ValueError("There is no tagged token to learn from.")
    stages = [
        HashingTF(inputCol="clues", outputCol="features", numFeatures=n_features),
        NaiveBayes(smoothing=SMOOTHING, probabilityCol="", rawPredictionCol=""),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_tag",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))


def publish_tagger(sentences: DataFrame, store: Store) -> DataFrame:
    """Train and publish a `tagger`, then evaluate the saved model on the held-out sentences.

    Publishes `held_out_accuracy` and `held_out_tags`, and returns the latter: (sentence_id, position, token,
    tag, predicted_tag).
    """
    store.write_folder("tagger", train_tagger(sentences).save)
    tagged = load_tagger(store).transform(sentence_tokens(sentences.filter("held_out")))
    tagged = store.write(
        "held_out_tags",
        tagged.select("sentence_id", "position", "token", "tag", "predicted_tag"),
    )
    store.write("held_out_accuracy", accuracy_report(tagged))
    return tagged


def load_tagger(store: Store) -> PipelineModel:
    """Load the latest published model."""
    return PipelineModel.load(store.location("tagger"))


def accuracy_report(tagged: DataFrame) -> DataFrame:
    """Compute the accuracy of `predicted_tag` per true tag. The row with a null tag holds the overall accuracy."""
    counts = (
        tagged.filter("tag IS NOT NULL")
        .rollup("tag")
        .agg(
            F.count("*").alias("n_tokens"),
            F.expr("count_if(predicted_tag = tag)").alias("n_correct"),
        )
    )
    return counts.selectExpr("*", "n_correct / n_tokens AS accuracy")


def make_tagger_keyword_counter(
    model: PipelineModel, stop_words: DataFrame
) -> KeywordCounter:
    """Build a counter of (keyword, predicted tag) pairs, excluding stop words. A word can have several tags."""

    def count_keywords(documents: DataFrame, key: str) -> DataFrame:
        # Repartition by key before tokenizing, so that the aggregation needs no further shuffle.
        n_partitions = estimate_task_count(
            documents.sparkSession, documents.count() * KEYWORDS_PER_ABSTRACT
        )
        abstracts = documents.select(key, "abstract").repartition(n_partitions, key)
        occurrences = _tagged_keywords(model, abstracts, key, stop_words)
        counts = occurrences.groupBy(key, "keyword", "tag").agg(
            F.count("*").cast("int").alias("term_count")
        )
        return (
            documents.select(key)
            .join(counts, key, "left")
            .fillna({"keyword": "", "tag": "", "term_count": 0})
        )

    return count_keywords


def tags_per_keyword(
    model: PipelineModel, records: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Return each record's keywords with their total count, predicted tags and count per tag."""
    occurrences = _tagged_keywords(model, records, "record_id", stop_words)
    keywords = occurrences.groupBy("record_id", "keyword").agg(
        F.count("*").cast("int").alias("term_count"),
        word_counts(F.collect_list("tag")).alias("counted"),
    )
    return keywords.withColumns(
        {"tags": F.col("counted.word"), "tag_counts": F.col("counted.n")}
    ).drop("counted")


def tag_abstracts(model: PipelineModel, records: DataFrame) -> DataFrame:
    """Return one row per token of each abstract, with its position, predicted tag and coarse tag."""
    tagged = model.transform(
        _with_token_features(
            _explode_with_context(records, tokens("abstract"), "record_id")
        )
    )
    fine_tags = tagged.selectExpr(
        "record_id", "position", "token", "predicted_tag AS tag"
    )
    return fine_tags.withColumn("coarse_tag", coarse_tag(F.col("tag")))


def sentence_tokens(sentences: DataFrame) -> DataFrame:
    """Explode tagged sentences into one row per non-null token, with its true `tag` and features (`clues`)."""
    token_df = _explode_with_context(
        sentences, F.col("tokens.token"), "sentence_id", tags=F.col("tokens")
    )
    return _with_token_features(token_df.filter("token IS NOT NULL"))


def _tagged_keywords(
    model: PipelineModel, documents: DataFrame, key: str, stop_words: DataFrame
) -> DataFrame:
    """Return (key, keyword, tag) for each keyword occurrence in the `abstract` column."""
    words = _explode_with_context(
        documents, tokens("abstract", TOKEN_PATTERN), key
    ).filter(F.col("token").rlike(WORD))
    tagged = model.transform(
        _with_token_features(remove_stop_words(words, "token", stop_words))
    )
    return tagged.selectExpr(key, "token AS keyword", "predicted_tag AS tag")


def _explode_with_context(
    df: DataFrame, tokens_col: Column, key: str, tags: Column | None = None
) -> DataFrame:
    """Return one row per token with the previous and next tokens, padding text boundaries with a full stop."""

    def add_context(token_array: Column) -> Column:
        return F.transform(
            token_array,
            lambda token, i: F.struct(
                (i + 1).alias("position"),
                token.alias("token"),
                F.coalesce(F.get(token_array, i - 1), F.lit(".")).alias("before"),
                F.coalesce(F.get(token_array, i + 1), F.lit(".")).alias("after"),
                *([] if tags is None else [F.get(tags, i)["tag"].alias("tag")]),
            ),
        )

    return df.select(key, F.inline(let(tokens_col, add_context)))


def _with_token_features(token_df: DataFrame) -> DataFrame:
    shape = F.coalesce(
        *[
            F.when(F.col("token").rlike(pattern), name)
            for name, pattern in SHAPE_PATTERNS.items()
        ]
    )
    features = {
        "word": F.lower("token"),
        "ending": F.substring("token", -3, 3),
        "short ending": F.substring("token", -2, 2),
        "shape": F.concat_ws(" ", shape, F.when(F.col("before") == ".", "opening")),
        "before": F.substring(F.lower("before"), -3, 3),
        "after": F.substring(F.lower("after"), -3, 3),
    }
    return token_df.withColumn(
        "clues",
        F.array(*[F.concat(F.lit(f"{name}="), col) for name, col in features.items()]),
    )
