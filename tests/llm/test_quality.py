"""Tests for the quality classifier on held-out labels and its byte-level CNN on synthetic texts."""

from random import Random
from zlib import crc32

import numpy as np
import pytest

from foliograph.llm import queries
from foliograph.llm.byte_cnn import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteCnn,
    chunk_starts,
    extract_chunks,
)
from foliograph.llm.quality import drop_low_quality, quality_score, train_quality_model
from tests.llm.support import documents, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, stored

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_text(is_high_quality: bool, n_words: int, seed: int = 0) -> str:
    words = Random(seed).choices(
        "the cell grows when light and water reach it".split(), k=n_words
    )
    return (" " if is_high_quality else "### ").join(words)


@pytest.fixture(scope="module")
def model(spark) -> ByteCnn:
    rows = [(i, generate_text(i % 2, 5 + i, i)) for i in range(100)] + [
        (100, None),
        (None, "lost"),
        (0, "### again"),
    ]
    labels = [(i, i % 2) for i in range(101)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (3, 7),
        (500, 0),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    return train_quality_model(
        docs,
        with_conflicting_columns(make_df(spark, LABELS_SCHEMA, labels)),
        n_steps=60,
    )


def test_predicts_held_out_labels(spark, medium_dir):
    labels = {
        label["doc_id"]: label["quality"] for label in stored(medium_dir, "labels")
    }
    rows = queries.document_quality(spark, medium_dir).collect()
    assert len(rows) == len(stored(medium_dir, "documents"))
    for row in rows:
        assert row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    for quality in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == quality
        ]
        assert predictions.count(quality) >= 0.85 * len(predictions) > 0


def test_scoring_handles_edge_cases_and_uses_full_text(spark, model):
    mostly_low_quality = generate_text(True, 2_000) + generate_text(False, 200_000)
    texts = [
        None,
        "",
        "é",
        mostly_low_quality,
        generate_text(True, 200_000),
        generate_text(True, 200_000),
    ]
    docs = documents(spark, list(enumerate(texts)))
    scores = [
        score
        for _, score in sorted(docs.select("doc_id", quality_score(model)).collect())
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[3] < 0.5 < scores[4] == scores[5]


def test_drop_low_quality_preserves_columns_and_high_quality_rows(spark, model):
    high_quality_rows = [(1, generate_text(True, 50))] * 2 + [
        (None, generate_text(True, 60))
    ]
    docs = with_conflicting_columns(
        documents(spark, [*high_quality_rows, (2, generate_text(False, 50))])
    )
    assert_rows_equal(
        drop_low_quality(docs, model),
        with_conflicting_columns(documents(spark, high_quality_rows)),
    )
    assert drop_low_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    model = train_quality_model(
        documents(spark, [(1, "a"), (2, "b")]), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert model.probability(b"anything") == pytest.approx(expected)


@pytest.mark.parametrize("n_bytes", [0, 1, 127, 128, 129, 248, 249, 5_000])
def test_chunks_overlap_and_cover_every_byte(n_bytes):
    starts = chunk_starts(n_bytes)
    assert starts[0] == 0 and starts[-1] + CHUNK_BYTES == max(n_bytes, CHUNK_BYTES)
    assert all(0 < stride <= CHUNK_BYTES - FILTER_BYTES for stride in np.diff(starts))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteCnn(
        *(
            weights + rng.normal(0, 0.1, weights.shape)
            for weights in ByteCnn.initial(rng)
        )
    )
    text = rng.bytes(300)
    gradients = network.gradient(
        extract_chunks(text, chunk_starts(len(text)))[None], np.ones(1)
    )
    for weights, gradient in zip(network, gradients, strict=True):
        loss_before = -np.log(network.probability(text))
        delta = rng.normal(0, 1e-7, weights.shape)
        weights += delta
        assert -np.log(network.probability(text)) - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
