"""Tests for the trained models, evaluated on held-out data."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest
import regex
from pyspark.sql import functions as F

from foliograph.functions.text import WORD
from foliograph.learning import queries
from foliograph.learning.collaborators import suggest_collaborators
from foliograph.learning.topics import summarize_article_topics, learn_topics
from foliograph.sources.tables import Graph
from tests import plain
from tests.support import assert_rows_equal, make_graph, stored, to_sorted_tuples


def read_tagged_tokens(data_dir: str, held_out: bool) -> dict[tuple, dict]:
    return {
        (sentence["sentence_id"], position): element
        for sentence in stored(data_dir, "tagged_sentences")
        for position, element in enumerate(sentence["tokens"] or [], 1)
        if sentence["held_out"] == held_out and element and element["token"] is not None
    }


def count_training_tags(data_dir: str) -> dict[str, Counter]:
    tag_counts = defaultdict(Counter)
    for element in read_tagged_tokens(data_dir, held_out=False).values():
        if element["tag"] is not None:
            tag_counts[element["token"]][element["tag"]] += 1
    return dict(tag_counts)


def coauthors_up_to(data_dir: str, year: str) -> dict[int, Counter]:
    article_ids = {
        article["article_id"]
        for article in stored(data_dir, "article_vertices")
        if regex.fullmatch("[0-9]{4}", article["publication_year"] or "")
        and article["publication_year"] <= year
    }
    return plain.count_coauthorships(data_dir, article_ids)


def candidates_in_2020(data_dir: str) -> dict[int, Counter]:
    """Return each author's second-degree co-authors as of 2020, with the number of common co-authors."""
    coauthors = coauthors_up_to(data_dir, "2020")
    return {
        author: Counter(
            other
            for neighbor in neighbors
            for other in coauthors[neighbor]
            if other != author and other not in neighbors
        )
        for author, neighbors in coauthors.items()
    }


def assert_valid_suggestions(rows: list, candidates: dict[int, Counter]) -> None:
    suggestions_by_author = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.rank):
        assert row.n_common == candidates[row.author_id][row.candidate_id] > 0
        assert math.isfinite(row.score)
        suggestions_by_author[row.author_id].append(row)
    for author, author_candidates in candidates.items():
        suggestions = suggestions_by_author[author]
        assert [row.rank for row in suggestions] == list(
            range(1, min(len(author_candidates), 5) + 1)
        )
        assert len({row.candidate_id for row in suggestions}) == len(suggestions)
        assert suggestions == sorted(suggestions, key=lambda row: -row.score)


def test_tagger_outperforms_most_frequent_tag_baseline(spark, medium_dir):
    ground_truth = read_tagged_tokens(medium_dir, held_out=True)
    train_counts = count_training_tags(medium_dir)
    overall_counts = sum(train_counts.values(), Counter())
    predicted = {
        row[:2]: row[3]
        for row in to_sorted_tuples(queries.pos_tagger_train(spark, medium_dir))
    }
    errors = Counter()
    for token_key, element in ground_truth.items():
        if element["tag"] is not None:
            counts = train_counts.get(element["token"], overall_counts)
            errors["baseline"] += max(sorted(counts), key=counts.get) != element["tag"]
            errors["model"] += predicted[token_key] != element["tag"]
    assert errors["model"] <= 0.75 * errors["baseline"]


def test_every_held_out_token_gets_a_known_tag(spark, odd_dir):
    rows = to_sorted_tuples(queries.pos_tagger_train(spark, odd_dir))
    expected = [
        (*token_key, element["token"])
        for token_key, element in read_tagged_tokens(odd_dir, held_out=True).items()
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert {row[3] for row in rows} <= {"NN", "VB"}


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_learned_tags_preserve_term_counts_and_match_dominant_training_tags(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    train_counts = count_training_tags(data_dir)
    stop_words = plain.stop_words(data_dir)
    rows = to_sorted_tuples(queries.keyword_edges_learned_tags(spark, data_dir))
    expected = [
        (record["record_id"], *keyword_and_count)
        for record in stored(data_dir, "parsed_articles")
        for keyword_and_count in plain.keywords(record["abstract"], stop_words).items()
    ]
    assert_rows_equal([row[:3] for row in rows], expected)

    n_unambiguous = n_matching = 0
    for _, keyword, term_count, tags, tag_counts in rows:
        assert list(tags) == sorted(set(tags)) and sum(tag_counts) == term_count
        for dominant_tag, n in train_counts.get(keyword, Counter()).most_common(1):
            if (
                train_counts[keyword].total() >= 5
                and n >= 0.8 * train_counts[keyword].total()
            ):
                n_unambiguous += term_count
                n_matching += dict(zip(tags, tag_counts, strict=True)).get(
                    dominant_tag, 0
                )
    assert n_matching >= 0.85 * n_unambiguous


def test_abstract_tags_match_dominant_unigram_and_bigram_tags(spark, medium_dir):
    train_counts = count_training_tags(medium_dir)
    train_tokens = read_tagged_tokens(medium_dir, held_out=False)
    bigram_tag_counts = defaultdict(Counter)
    for (sentence_id, position), element in train_tokens.items():
        if element["tag"] and (
            previous := train_tokens.get((sentence_id, position - 1))
        ):
            bigram_tag_counts[previous["token"], element["token"]][element["tag"]] += 1

    def get_dominant_tag(counts: Counter) -> str | None:
        return next(
            (
                tag
                for tag, n in counts.items()
                if counts.total() >= 5 and n >= 0.8 * counts.total()
            ),
            None,
        )

    predictions = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(queries.abstract_learned_tagging(spark, medium_dir))
    }
    abstracts = {
        record["record_id"]: record["abstract"] or ""
        for record in stored(medium_dir, "parsed_articles")
    }
    words = {
        (i, position): word
        for i, text in abstracts.items()
        for position, word in enumerate(regex.findall(WORD, text), 1)
    }
    assert {token_key: row[0] for token_key, row in predictions.items()} == words
    unigram_matches, bigram_matches = [], []
    for (record_id, position), (token, tag, _) in predictions.items():
        tag_counts = train_counts.get(token, Counter())
        if expected := get_dominant_tag(tag_counts):
            unigram_matches.append(tag == expected)
        expected = get_dominant_tag(
            bigram_tag_counts[words.get((record_id, position - 1)), token]
        )
        if expected and tag_counts[expected] < max(tag_counts.values()):
            bigram_matches.append(tag == expected)
    assert sum(unigram_matches) >= 0.95 * len(unigram_matches) and sum(
        bigram_matches
    ) > 0.6 * len(bigram_matches)
    tag_pairs = {row[1:] for row in predictions.values()}
    assert {("NNS", "NOUN"), ("JJ", "ADJ"), ("DT", "DET")} <= tag_pairs and all(
        coarse_tag for _, coarse_tag in tag_pairs
    )


def test_suggestion_hit_rate_is_comparable_to_common_neighbors_baseline(
    spark, medium_dir
):
    candidates = candidates_in_2020(medium_dir)
    all_coauthors = coauthors_up_to(medium_dir, "9999")
    rows = queries.collaboration_prediction(spark, medium_dir).collect()
    assert_valid_suggestions(rows, candidates)
    baseline_hits = sum(
        candidate in all_coauthors[author]
        for author, author_candidates in candidates.items()
        for _, candidate in sorted(
            (-n, candidate) for candidate, n in author_candidates.items()
        )[:5]
    )
    assert (
        sum(row.candidate_id in all_coauthors[row.author_id] for row in rows)
        >= 0.9 * baseline_hits
        > 0
    )


def test_suggestions_are_independent_of_hub_and_large_team_thresholds(spark, small_dir):
    graph = Graph.read(spark, small_dir)
    rows = suggest_collaborators(graph, large_team=4, hub_degree=3).collect()
    assert_valid_suggestions(rows, candidates_in_2020(small_dir))
    assert_rows_equal(rows, suggest_collaborators(graph))


def test_candidates_from_overlapping_large_teams_rank_first(spark):
    first_team = list(range(100, 165))
    first_only = range(120, 165)
    second_only = list(range(200, 245))
    teams = [
        first_team,
        first_team[:20] + second_only,
        [*range(64), 164],
        [*first_only, *second_only],
    ]
    edges = [(author, article) for article, team in enumerate(teams) for author in team]
    graph = make_graph(
        spark,
        article_vertices=[
            {"article_id": i, "publication_year": "2022" if i == 3 else "2019"}
            for i in range(4)
        ],
        author_vertices=[(author, "Li") for author in range(245)],
        wrote_edges=[(i, *edge) for i, edge in enumerate(edges)],
    )
    actual_df = (
        suggest_collaborators(graph)
        .filter("author_id >= 120")
        .select("author_id", "candidate_id", "n_common")
    )
    expected = [
        (author, candidate, 20)
        for author in first_only
        for candidate in second_only[:5]
    ]
    assert_rows_equal(
        actual_df,
        expected
        + [
            (author, candidate, 20)
            for author in second_only
            for candidate in first_only[:5]
        ],
    )


def test_topic_model_outperforms_unigram_perplexity_and_covers_all_terms(
    spark, medium_dir, store
):
    graph = Graph.read(spark, medium_dir)
    learn_topics(graph, store)
    metrics = store.read("topic_quality").first()
    assert metrics.perplexity < 0.6 * metrics.unigram_perplexity
    topic_sizes = [
        n
        for topic, n in to_sorted_tuples(
            store.read("topic_mixes").groupBy("main_topic").count()
        )
        if topic is not None
    ]
    assert len(topic_sizes) == 10 and min(topic_sizes) > 0.03 * sum(topic_sizes)
    used_keywords_df = graph.real_keywords().join(
        graph.present_in.join(graph.articles, "article_id"), "keyword_id", "left_semi"
    )
    assert_rows_equal(
        store.read("term_topics").select("term"),
        used_keywords_df.select(F.lower("keyword")).distinct(),
    )


def test_topics_recover_disjoint_vocabularies_and_yearly_shares(spark, store):
    rng = Random(3)
    edges = [
        (10 * (article % 2) + word, article)
        for article in range(200)
        for word in rng.sample(range(10), 6)
    ]
    graph = make_graph(
        spark,
        article_vertices=[
            {"article_id": i, "publication_year": str(2000 + i % 2)} for i in range(201)
        ],
        keyword_vertices=[(i, f"{'cell' if i < 10 else 'star'}{i}") for i in range(20)],
        present_in_edges=[(i, *edge, 2) for i, edge in enumerate(edges)],
    )
    learn_topics(graph, store, n_topics=2)
    *with_keywords, without_keywords = (
        summarize_article_topics(store).orderBy("article_id").collect()
    )
    assert len(with_keywords) == 200
    for row in with_keywords:
        assert sum(row.topic_mix) == pytest.approx(1)
        assert {term[:4] for term in row.topic_terms} == {
            "star" if row.article_id % 2 else "cell"
        }
        assert row.topic_share_in_year > 0.8
    assert (without_keywords.topic_mix, without_keywords.main_topic) == (
        [0.5, 0.5],
        None,
    )


def test_topics_are_independent_of_block_size(spark, small_dir, store, monkeypatch):
    results = []
    for block_size in (10**9, 50):
        monkeypatch.setattr("foliograph.learning.topics.USES_PER_BLOCK", block_size)
        learn_topics(Graph.read(spark, small_dir), store, n_passes=2)
        results.append(
            [
                share
                for row in sorted(store.read("topic_mixes").collect())
                for share in row.topic_mix
            ]
        )
    assert results[0] == pytest.approx(results[1])


def test_top_terms_exclude_word_present_in_every_article(spark, store):
    rng = Random(3)
    edges = [
        (10 * (article % 2) + word, article, 1)
        for article in range(200)
        for word in rng.sample(range(10), 4)
    ]
    edges += [(20, article, 30) for article in range(200)]
    graph = make_graph(
        spark,
        article_vertices=[(i,) for i in range(200)],
        keyword_vertices=[
            (i, f"{['cell', 'star', 'data'][i // 10]}{i}") for i in range(21)
        ],
        present_in_edges=[(i, *edge) for i, edge in enumerate(edges)],
    )
    learn_topics(graph, store, n_topics=2)
    prefixes = [
        sorted({term[:4] for term in terms})
        for _, terms in to_sorted_tuples(store.read("topics"))
    ]
    assert sorted(prefixes) == [["cell"], ["star"]]


def test_graph_without_keywords_has_uniform_distribution_and_no_main_topic(
    spark, store
):
    learn_topics(make_graph(spark, article_vertices=[(1,)]), store, n_topics=2)
    assert_rows_equal(
        summarize_article_topics(store), [(1, None, [0.5, 0.5], None, None, None)]
    )


def test_every_article_has_normalized_topic_distribution(spark, odd_dir):
    totals = [
        (row.article_id, sum(row.topic_mix))
        for row in queries.article_topics(spark, odd_dir).collect()
    ]
    assert_rows_equal(
        totals,
        [
            (article["article_id"], 1.0)
            for article in stored(odd_dir, "article_vertices")
        ],
    )
