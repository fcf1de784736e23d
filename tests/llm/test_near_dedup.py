"""Tests for near-duplicate grouping against exact all-pairs Jaccard similarity, using synthetic texts."""

import re
from random import Random

import numpy as np
import pytest

from foliograph.llm import frames, near_dedup, queries, sql
from foliograph.llm.minhash import MinHash, signature, signature_matrix
from foliograph.llm.near_dedup import drop_near_duplicates, near_duplicates
from foliograph.llm.stars import star_components
from tests import plain
from tests.llm.support import (
    run_document_sql,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df


def brute_force_near_dedup(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    def is_near_duplicate(a: int, b: int) -> bool:
        n_shared = len(shingles[a] & shingles[b])
        return n_shared > 0 and 100 * n_shared >= 80 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        )

    groups = plain.find_connected_components(shingles, is_near_duplicate)
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for group in groups
        for doc_id in group
    ]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    edited = list(words)
    for i in rng.sample(range(len(words)), n_edits):
        edited[i] = random_words(rng, 1)[0]
    return edited


@pytest.fixture(scope="module")
def crowded_rows() -> list[tuple]:
    """Return a cluster near the similarity threshold, a chain of edits, and near-duplicate pairs sharing a template."""
    rng = Random(2)
    base, chain, template = (random_words(rng, n_words) for n_words in (100, 100, 70))
    texts = [
        apply_random_edits(rng, base, rng.choice([0, 1, 1, 2, 3, 4]))
        for _ in range(120)
    ]
    for _ in range(40):
        texts.append(chain := apply_random_edits(rng, chain, 2))
    for _ in range(50):
        page = template + random_words(rng, 14)
        texts += [page, [*page, "more"]]
    texts += [template + random_words(rng, n_words) for n_words in range(6, 30)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts, -20)]


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.near_duplicate_groups(spark, medium_dir)
    expected = run_document_sql(medium_dir, sql.NEAR_DUPLICATE_GROUPS)
    assert result.columns == expected.column_names
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("block_weight", [1_000_000, 12_000])
def test_skewed_buckets_match_brute_force_regardless_of_tiling(
    spark, crowded_rows, block_weight
):
    result = near_duplicates(
        documents(spark, crowded_rows), MinHash(shingle_words=4), block_weight
    )
    assert_rows_equal(result, brute_force_near_dedup(crowded_rows, 4))


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    rng = Random(5)
    n_tile_rows = []
    original_tile_links = near_dedup._tile_links
    template = random_words(rng, 104)
    pages = [template + random_words(rng, rng.randrange(15, 40)) for _ in range(600)]
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in enumerate([*pages, [*pages[-1], "more"]])
    ]

    def counting_tile_links(tiles, *args):
        n_tile_rows.append(tiles.count())
        return original_tile_links(tiles, *args)

    monkeypatch.setattr(near_dedup, "_tile_links", counting_tile_links)
    duplicates = near_duplicates(documents(spark, rows), block_weight=12_000).filter(
        "NOT kept"
    )
    assert_rows_equal(duplicates.select("doc_id", "component_id"), [(600, 599)])
    assert n_tile_rows[0] < 20 * len(rows)


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    rng = Random(1)
    long_words = random_words(rng, 200_000)
    words = random_words(rng, 14)
    other_words = random_words(rng, 23)
    texts = [
        None,
        "",
        " \t\n",
        None,
        "Two Words",
        "two\x0bwords",
        "two words two",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += [
        " ".join(part)
        for part in (
            long_words,
            long_words[:170_000],
            long_words[:100_000] + random_words(rng, 100_000),
        )
    ]
    texts += [
        " ".join(part) for part in (words, words[:12], other_words, other_words[:19])
    ]
    rows = list(enumerate(texts))
    result = near_duplicates(with_conflicting_columns(documents(spark, rows)))
    expected = brute_force_near_dedup(rows, 5)
    assert {
        doc_id: component_id
        for doc_id, _, component_id, is_kept in expected
        if not is_kept
    } == {5: 4, 12: 11, 15: 14}
    assert_rows_equal(result, expected)


def test_drop_near_duplicates_preserves_columns_and_deduplicates_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (None, "c"),
        (3, "old"),
        (3, "recent"),
        (4, "old"),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_rows_equal(
        deduplicated,
        with_conflicting_columns(
            documents(spark, [(1, "a b"), (3, "recent"), (4, "old")])
        ),
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_signature_agreement_has_binomial_mean_and_std():
    minhash = MinHash(shingle_words=1)
    rng = Random(4)
    agreements = []
    for _ in range(400):
        words = random_words(rng, 100)
        shingle_sets = [
            minhash.shingles(" ".join(part).encode())
            for part in (words[:90], words[10:])
        ]
        left, right = signature_matrix(
            [signature(s, *minhash.hash_family()) for s in shingle_sets],
            minhash.n_hashes,
        )
        agreements.append((left == right).sum())
    assert np.mean(agreements) == pytest.approx(0.8 * 160, abs=1)
    assert np.std(agreements) == pytest.approx((160 * 0.8 * 0.2) ** 0.5, rel=0.15)
    assert 100 < minhash.least_agreement() < min(agreements)


def test_finds_connected_components_of_shuffled_chain_and_hub(spark):
    chain = Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(999, leaf) for leaf in range(500, 600)],
        (7, 7),
        (1000, 1000),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in [*range(501, 600), 999]
    ]
    assert_rows_equal(
        star_components(make_df(spark, "a bigint, b bigint", edges + edges)), expected
    )
