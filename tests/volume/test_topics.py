"""Tests for block matrix operations and the topic model training built on them."""

from random import Random

import numpy as np
import pytest

from foliograph.learning.topics import _init_topic_counts, learn_topics
from foliograph.operators import blocks
from tests.support import make_df, make_graph, to_sorted_tuples


def test_block_matrix_column_sums_match_dense_products(spark, monkeypatch):
    monkeypatch.setattr(blocks, "COLUMNS_PER_SHARD", 4)
    dense = np.random.default_rng(1).integers(-9, 4, (60, 25)).clip(0)
    entries = [
        (row, f"c{column:02}", int(dense[row, column]))
        for row, column in np.argwhere(dense).tolist()
    ]
    matrix = blocks.BlockMatrix(
        make_df(spark, "row bigint, column string, value int", entries),
        "row",
        "column",
        25,
        20,
    )

    def multiply_by_row_totals(batch, vectors):
        row_totals = np.zeros((60, 2))
        np.add.at(row_totals, batch["row"], vectors * batch["value"][:, None])
        return row_totals[batch["row"]] * batch["value"][:, None]

    initial_sums = matrix.column_sums(
        lambda batch, _: np.stack([batch["value"], batch["value"] ** 2], axis=1)
    )
    actual = to_sorted_tuples(
        matrix.unpacked(
            matrix.column_sums(multiply_by_row_totals, initial_sums), "sums"
        )
    )
    expected = (
        dense.T @ dense @ np.stack([dense.sum(axis=0), (dense**2).sum(axis=0)], axis=1)
    )
    assert actual == [
        (f"c{column:02}", tuple(sums)) for column, sums in enumerate(expected.tolist())
    ]


def test_initial_topic_counts_exclude_held_out_occurrences():
    occurrences = {
        "picked": np.array([0, 1]),
        "weight": np.array([2.0, 3.0]),
        "hidden": np.array([False, True]),
    }
    assert _init_topic_counts(2, occurrences, np.zeros((2, 0))) == pytest.approx(
        np.array([[2, 0], [0, 0]])
    )


def test_training_pass_does_not_shuffle_one_row_per_occurrence(
    spark, store, shuffled_bytes
):
    rng = Random(3)
    occurrences = [
        (keyword_id, article_id)
        for article_id in range(6000)
        for keyword_id in rng.sample(range(20), 10)
    ]
    graph = make_graph(
        spark,
        article_vertices=[(i,) for i in range(6000)],
        keyword_vertices=[(i, f"word{i}") for i in range(20)],
        present_in_edges=[
            (i, *occurrence, 1) for i, occurrence in enumerate(occurrences)
        ],
    )
    baseline_bytes, one_pass_bytes = (
        shuffled_bytes(lambda n=n: learn_topics(graph, store, n_topics=2, n_passes=n))
        for n in (0, 1)
    )
    assert one_pass_bytes - baseline_bytes < 5 * len(occurrences)
