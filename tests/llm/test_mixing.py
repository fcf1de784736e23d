"""Tests for temperature-based source weighting and sampling, using synthetic documents."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from foliograph.llm import frames, queries
from foliograph.llm.mixing import Mixture, mix_sources, mixed_documents, source_weights
from tests.llm.support import assert_jvm_only, documents, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, stored, to_sorted_tuples

SOURCE_TOTALS = np.array([900_000, 80_000, 15_000, 5_000])


def compute_mixing_stats(spark, **settings) -> tuple[float, np.ndarray, float, float]:
    """Validate the weights and return the exponent, weights, normalized entropy and maximum epochs of any source."""
    totals = make_df(
        spark, "source_tokens bigint", [(int(total),) for total in SOURCE_TOTALS]
    )
    rows = (
        source_weights(totals, Mixture(budget_share=1, **settings))
        .orderBy(F.desc("source_tokens"))
        .collect()
    )
    weights = np.array([row.weight for row in rows])
    assert weights == pytest.approx(
        SOURCE_TOTALS ** rows[0].exponent / (SOURCE_TOTALS ** rows[0].exponent).sum()
    )
    return (
        rows[0].exponent,
        weights,
        -(weights @ np.log(weights)) / np.log(4),
        rows[-1].quota / SOURCE_TOTALS[-1],
    )


def test_exponent_achieves_target_entropy(spark):
    _, _, entropy, _ = compute_mixing_stats(spark, target_entropy=0.8, max_epochs=100)
    assert entropy == pytest.approx(0.8, abs=1e-5)


def test_max_epochs_overrides_target_entropy(spark):
    _, _, entropy, epochs = compute_mixing_stats(
        spark, target_entropy=0.8, max_epochs=4
    )
    assert entropy < 0.8 and 3.999 < epochs <= 4


def test_exponent_is_bounded_by_uniform_and_proportional_weighting(spark):
    assert compute_mixing_stats(spark, target_entropy=1, max_epochs=100)[0] == 0
    assert compute_mixing_stats(spark, target_entropy=0.1, max_epochs=100)[0] == 1
    with pytest.raises(ValueError, match="at most max_epochs"):
        Mixture(budget_share=3, max_epochs=2)


def test_sampling_fills_each_quota_from_permuted_blocks(spark, monkeypatch):
    rng = Random(1)
    sources = ["hot"] * 2_000 + ["mid"] * 400 + [None] * 100
    docs = documents(
        spark,
        [
            (i, None, None, source, rng.randrange(1, 60))
            for i, source in enumerate(sources)
        ],
    )
    mixture = Mixture(
        budget_share=1, target_entropy=0.95, max_epochs=3.5, block_tokens=300
    )
    result = mix_sources(docs, mixture, F.col("n_chars"))
    assert_jvm_only(result)
    budget = sum(row.n_chars for row in docs.collect())
    samples_by_source = defaultdict(list)
    for sample in sorted(result.collect(), key=lambda sample: sample.token_offset):
        samples_by_source[sample.source].append(sample)

    assert sum(
        samples[0].weight for samples in samples_by_source.values()
    ) == pytest.approx(1)
    for samples in samples_by_source.values():
        *offsets, total = accumulate((sample.n_tokens for sample in samples), initial=0)
        assert [sample.token_offset for sample in samples] == offsets
        assert 0 <= samples[0].weight * budget - total < 60
        assert [sample.progress for sample in samples] == sorted(
            sample.progress for sample in samples
        )
    assert set(
        Counter(sample.doc_id for sample in samples_by_source["hot"]).values()
    ) == {1}
    sample_counts = Counter(sample.doc_id for sample in samples_by_source[None])
    assert len(sample_counts) == 100 and set(sample_counts.values()) == {3, 4}
    first_epoch, second_epoch = (
        [sample.doc_id for sample in samples_by_source[None] if sample.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)

    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    assert_rows_equal(
        mix_sources(docs.repartition(7), mixture, F.col("n_chars")), result
    )


def test_proportional_weights_sample_each_valid_document_once(spark):
    valid_rows = [
        (1, "a b", None, None),
        (2, "word " * 300_000, None, ""),
        (3, " c\td\n", None, "+"),
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [*valid_rows, valid_rows[0], (4, None, None, "s"), (5, " "), (None, "x")],
        )
    )
    mixed = mixed_documents(docs, Mixture(budget_share=1, max_epochs=1))
    assert mixed.columns == docs.columns
    assert_rows_equal(mixed, with_conflicting_columns(documents(spark, valid_rows)))


def test_upsamples_single_source_to_budget_and_handles_empty_input(spark):
    mixture = Mixture(budget_share=2)
    assert_rows_equal(
        mixed_documents(documents(spark, [(1, "a")]), mixture),
        documents(spark, [(1, "a")] * 2),
    )
    assert mix_sources(documents(spark, []), mixture).collect() == []


def test_query_stays_just_within_token_budget(spark, medium_dir):
    word_counts = {
        doc["doc_id"]: len(doc["text"].encode().split())
        for doc in stored(medium_dir, "documents")
    }
    samples = to_sorted_tuples(
        queries.source_mixture(spark, medium_dir).select("doc_id", "n_tokens")
    )
    assert all(word_counts[doc_id] == n_tokens for doc_id, n_tokens in samples)
    assert (
        0.75
        < sum(n_tokens for _, n_tokens in samples) / sum(word_counts.values())
        <= 0.8
    )
