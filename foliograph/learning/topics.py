"""Topic modelling of keyword counts with latent Dirichlet allocation (LDA).

The model is a table sharded by term, so it can hold a weight per term and topic for any vocabulary size. Articles
are partitioned into blocks. Each pass sends a block the weights of its terms (once per block, not per article),
infers the topic mixtures (the zero-order collapsed update, CVB0, of Asuncion et al., 2009), and aggregates the
expected term-topic counts.

A few words occur in most abstracts and would dominate every topic if raw counts were used. Counts are therefore
weighted by inverse document frequency (after Wilson and Chew, 2010), and topics are described by distinctive terms.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.operators.blocks import BlockMatrix, Run, to_list_array
from foliograph.operators.joins import join_aggregate
from foliograph.operators.ranking import top_k
from foliograph.sources.scratch import RollingTable, materialize
from foliograph.sources.store import Store
from foliograph.sources.tables import Graph

TERMS_PER_TOPIC = 8
# Small Dirichlet priors encourage sparsity: few topics per article and few terms per topic.
TOPIC_SMOOTHING = 0.1
TERM_SMOOTHING = 0.1
# One in this many (article, term) pairs is held out from training for evaluation.
HELD_OUT_ONE_IN = 10
# Approximate maximum number of (article, term) pairs per block. Larger blocks reuse each term's weights more often.
USES_PER_BLOCK = 2_500_000

_SWEEPS_PER_PASS = 5

# Output schemas for each article's topic mixture and each held-out (article, term) pair's likelihood.
_MIXTURE_SCHEMA = "article_id bigint, mix array<double>"
_LIKELIHOOD_SCHEMA = "weight double, chance double, unigram_chance double"


def learn_topics(
    graph: Graph, store: Store, n_topics: int = 10, n_passes: int = 10, seed: int = 1
) -> None:
    """Fit a topic model on all stored articles and publish five tables.

    - `topic_mixes`: each article's year and topic mixture, which is uniform for articles without keywords.
    - `term_topics`: each term's weighted count per topic.
    - `topics`: each topic's most distinctive terms.
    - `topic_years`: per year, each topic's mean share in articles with keywords, and how often it is the main topic.
    - `topic_quality`: the perplexity of the held-out terms under the topic model and under a unigram baseline.
    """
    terms = graph.real_keywords().select("keyword_id", F.lower("keyword").alias("term"))
    uses = (
        graph.keyword_uses()
        .join(terms, "keyword_id")
        .join(graph.articles, "article_id", "left_semi")
    )
    uses = materialize(
        uses.groupBy("article_id", "term").agg(
            F.expr("sum(greatest(term_count, 1)) AS n")
        )
    )
    vocabulary = materialize(uses.groupBy("term").agg(F.count("*").alias("reach")))
    n_articles = uses.agg(F.count_distinct("article_id")).first()[0]
    n_terms = vocabulary.count()
    weight = (1 + F.log("n")) * (1 - F.log(n_articles + 1.0, "reach"))
    held_out = (
        F.pmod(F.xxhash64(F.lit(seed), "article_id", "term"), HELD_OUT_ONE_IN) == 0
    )
    uses = join_aggregate(uses, vocabulary, "term").withColumns(
        {"weight": weight, "hidden": held_out}
    )
    uses = materialize(uses.drop("n", "reach"))
    initial_topic = F.pmod(F.xxhash64(F.lit(seed), "article_id"), n_topics).cast("int")
    matrix = BlockMatrix(
        uses.withColumn("picked", initial_topic),
        "article_id",
        "term",
        n_terms,
        USES_PER_BLOCK,
    )

    def compute_topic_totals(model: DataFrame) -> np.ndarray:
        totals = model.agg(
            *[F.sum(F.get("totals", topic)) for topic in range(n_topics)]
        ).first()
        return np.array(list(totals), float) + n_terms * TERM_SMOOTHING

    state = RollingTable()
    model = state.advance(matrix.column_sums(partial(_init_topic_counts, n_topics)))
    for _ in range(n_passes):
        model = state.advance(
            matrix.column_sums(
                partial(_expected_topic_counts, compute_topic_totals(model)), model
            )
        )

    totals = compute_topic_totals(model)
    mixtures = graph.article_years().join(
        matrix.map_runs(partial(_infer_topic_mixtures, totals), model, _MIXTURE_SCHEMA),
        "article_id",
        "left",
    )
    output_tables = {
        "topic_mixes": _with_main_topic(mixtures, n_topics),
        "term_topics": matrix.unpacked(
            matrix.column_sums(
                partial(_expected_topic_counts, totals, revealed=True), model
            ),
            "counts",
        ),
        "topic_quality": _compute_perplexities(
            matrix.map_runs(
                partial(_held_out_likelihoods, totals), model, _LIKELIHOOD_SCHEMA
            )
        ),
    }
    mixtures = store.write_all(output_tables)["topic_mixes"]
    store.write_all(
        {
            "topics": _top_topic_terms(mixtures, uses, vocabulary, n_articles),
            "topic_years": _topic_shares_by_year(mixtures),
        }
    )


def summarize_article_topics(store: Store) -> DataFrame:
    """Return each article's topic mixture, with its main topic's top terms and share in the year of publication."""
    topics = store.read("topics").toDF("main_topic", "topic_terms")
    years = store.read("topic_years").selectExpr(
        "year", "topic AS main_topic", "share AS topic_share_in_year"
    )
    joined = (
        store.read("topic_mixes")
        .join(topics, "main_topic", "left")
        .join(years, ["year", "main_topic"], "left")
    )
    return joined.select(
        "article_id",
        "year",
        "topic_mix",
        "main_topic",
        "topic_terms",
        "topic_share_in_year",
    )


def _init_topic_counts(n_topics: int, uses: Run, _: np.ndarray) -> np.ndarray:
    """Initialize the counts by assigning each article to a single topic, chosen by hash."""
    return (uses["picked"][:, None] == np.arange(n_topics)) * (
        uses["weight"] * ~uses["hidden"]
    )[:, None]


def _expected_topic_counts(
    totals: np.ndarray, uses: Run, in_topics: np.ndarray, revealed: bool = False
) -> np.ndarray:
    """Compute expected topic counts per (article, term) pair. Held-out pairs count only if `revealed` is true."""
    _, offsets, article_idx = _index_articles(uses)
    term_probs = (in_topics + TERM_SMOOTHING) / totals
    weights = uses["weight"] if revealed else uses["weight"] * ~uses["hidden"]
    counts = _normalize_rows(term_probs, weights)
    for _ in range(_SWEEPS_PER_PASS):
        other_term_counts = np.add.reduceat(counts, offsets)[article_idx] - counts
        counts = _normalize_rows(
            term_probs * (other_term_counts + TOPIC_SMOOTHING), weights
        )
    return counts


def _infer_topic_mixtures(
    totals: np.ndarray, uses: Run, in_topics: np.ndarray
) -> pa.Table:
    article_ids, offsets, _ = _index_articles(uses)
    mixtures = _mixtures_from_counts(
        _expected_topic_counts(totals, uses, in_topics, revealed=True), offsets
    )
    return pa.table({"article_id": article_ids, "mix": to_list_array(mixtures)})


def _held_out_likelihoods(
    totals: np.ndarray, uses: Run, in_topics: np.ndarray
) -> pa.Table:
    _, offsets, article_idx = _index_articles(uses)
    mixtures = _mixtures_from_counts(
        _expected_topic_counts(totals, uses, in_topics), offsets
    )
    smoothed = in_topics + TERM_SMOOTHING
    probs = (smoothed / totals * mixtures[article_idx]).sum(axis=1)
    unigram_probs = smoothed.sum(axis=1) / totals.sum()
    likelihoods = pa.table(
        {"weight": uses["weight"], "chance": probs, "unigram_chance": unigram_probs}
    )
    return likelihoods.filter(uses["hidden"])


def _index_articles(uses: Run) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique article ids, the start offset of each article, and the article index of each row."""
    return np.unique(uses["article_id"], return_index=True, return_inverse=True)


def _mixtures_from_counts(counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _normalize_rows(np.add.reduceat(counts, offsets) + TOPIC_SMOOTHING, 1)


def _normalize_rows(rows: np.ndarray, totals: np.ndarray | float) -> np.ndarray:
    return rows * (totals / rows.sum(axis=1))[:, None]


def _compute_perplexities(likelihoods: DataFrame) -> DataFrame:
    return likelihoods.selectExpr(
        "count(*) AS n_held_out",
        "exp(-sum(weight * ln(chance)) / sum(weight)) AS perplexity",
        "exp(-sum(weight * ln(unigram_chance)) / sum(weight)) AS unigram_perplexity",
    )


def _with_main_topic(mixtures: DataFrame, n_topics: int) -> DataFrame:
    return mixtures.selectExpr(
        "article_id",
        "year",
        f"coalesce(mix, array_repeat(1 / {n_topics}, {n_topics})) AS topic_mix",
        "int(array_position(mix, array_max(mix)) - 1) AS main_topic",
    )


def _top_topic_terms(
    mixtures: DataFrame, uses: DataFrame, vocabulary: DataFrame, n_articles: int
) -> DataFrame:
    """Group articles by main topic and return the terms that are both frequent and overrepresented in each group."""
    main_topics = mixtures.selectExpr("article_id", "main_topic AS topic")
    doc_freqs = (
        uses.join(main_topics, "article_id")
        .groupBy("topic", "term")
        .agg(F.count("*").alias("n_found"))
    )
    topic_sizes = main_topics.groupBy("topic").agg(F.count("*").alias("n_led"))
    n_expected = F.col("reach") * (F.col("n_led") / n_articles)
    score = F.col("n_found") * F.log(F.col("n_found") / n_expected)
    term_stats = join_aggregate(
        doc_freqs.join(vocabulary, "term"), topic_sizes, "topic"
    )
    top_terms = top_k(term_stats, ["topic"], [score.desc(), "term"], TERMS_PER_TOPIC)
    ranked = F.sort_array(F.collect_list(F.struct("rank", "term")))
    return top_terms.groupBy("topic").agg(ranked["term"].alias("topic_terms"))


def _topic_shares_by_year(mixtures: DataFrame) -> DataFrame:
    shares = mixtures.dropna().selectExpr(
        "year", "main_topic", "posexplode(topic_mix) AS (topic, share)"
    )
    return shares.groupBy("year", "topic").agg(
        F.avg("share").alias("share"),
        F.expr("count_if(topic = main_topic)").alias("n_articles"),
    )
