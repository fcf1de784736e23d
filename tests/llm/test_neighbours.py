"""Tests for nearest-neighbour search against brute-force inner product ranking."""

from collections import defaultdict

import numpy as np
import pytest

from foliograph.llm import neighbours, queries
from foliograph.llm.kdtree import KdTree, box_distances, chi_square_quantile
from foliograph.llm.neighbours import VectorIndex
from foliograph.llm.projected_search import LeafSearch, Projection
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, make_df, stored

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def validate_and_compute_recall(rows: list, vectors: dict[int, list], k: int) -> float:
    """Validate scores and ranking for each query (ids divisible by 20) and return recall@k."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    hits_by_query, n_correct = defaultdict(list), 0
    for row in sorted(rows, key=lambda row: row.rank):
        hits_by_query[row.query_id].append(row)
    assert sorted(hits_by_query) == sorted(ids[ids % 20 == 0])
    for query_id, hits in hits_by_query.items():
        scores = dict(
            zip(
                ids,
                (matrix * matrix[ids == query_id]).cumsum(axis=1)[:, -1],
                strict=True,
            )
        )
        del scores[query_id]
        ranking = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        retrieved_ids = {hit.vec_id for hit in hits}
        assert [hit.rank for hit in hits] == list(range(1, k + 1))
        assert [(hit.vec_id, hit.score) for hit in hits] == [
            (i, scores[i]) for i in ranking if i in retrieved_ids
        ]
        n_correct += len(retrieved_ids & set(ranking[:k]))
    return n_correct / (k * len(hits_by_query))


def generate_clustered_vectors(
    rng: np.random.Generator, n_vectors: int, n_clusters: int
) -> np.ndarray:
    centroids = rng.normal(size=(n_clusters, 32))
    vectors = centroids[rng.integers(n_clusters, size=n_vectors)] + rng.normal(
        0, 0.1, (n_vectors, 32)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_query_meets_recall_target(spark, medium_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in stored(medium_dir, "embeddings")
    }
    assert (
        validate_and_compute_recall(
            queries.nearest_embeddings(spark, medium_dir).collect(), vectors, 20
        )
        >= 0.95
    )


@pytest.mark.parametrize("spread_of_norms", [0, 0.7])
def test_recall_across_cells_shards_and_blocks_with_duplicate_vectors(
    spark, spread_of_norms
):
    rng = np.random.default_rng(1)
    matrix = generate_clustered_vectors(rng, 3_000, 40) * rng.lognormal(
        0, spread_of_norms, (3_000, 1)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist(), -100))
    df = make_df(spark, VECTORS_SCHEMA, list(vectors.items()))
    hits = VectorIndex(df, shard_size=300, block_size=20, sample_size=500).search(
        df.filter("vec_id % 20 = 0"), 10
    )
    assert validate_and_compute_recall(hits.collect(), vectors, 10) >= 0.95


def test_ring_search_maintains_recall_with_fewer_candidates_than_full_scan(
    spark, monkeypatch
):
    vectors = dict(
        enumerate(np.random.default_rng(4).normal(size=(6_000, 48)).tolist())
    )
    df = make_df(spark, VECTORS_SCHEMA, list(vectors.items()))
    index = VectorIndex(df, shard_size=100)
    original_search_cells = VectorIndex._search_cells
    n_hits = defaultdict(int)

    def counting_search_cells(*args):
        hits = original_search_cells(*args)
        n_hits[neighbours._RING_GROWTH] += hits.count()
        return hits

    monkeypatch.setattr(VectorIndex, "_search_cells", counting_search_cells)
    for growth in (8, neighbours.MAX_CELLS):
        monkeypatch.setattr(neighbours, "_RING_GROWTH", growth)
        assert (
            validate_and_compute_recall(
                index.search(df.filter("vec_id % 20 = 0"), 10).collect(), vectors, 10
            )
            >= 0.95
        )
    assert n_hits[8] < 0.5 * n_hits[neighbours.MAX_CELLS]


def test_early_termination_prunes_most_vectors_in_clustered_data():
    vectors = generate_clustered_vectors(np.random.default_rng(2), 16_000, 100)
    ids = np.arange(16_000)
    search = LeafSearch(
        Projection.draw(32, 1.0, 8, 0.95, 1),
        ids[:100],
        vectors[:100],
        np.full(100, -np.inf),
        10,
    )
    search.run(ids, vectors)
    ground_truth = np.argsort(-vectors[:100] @ vectors.T, axis=1)[:, 1:11]
    assert (
        np.mean(
            [
                np.isin(retrieved, expected).mean()
                for retrieved, expected in zip(search.found, ground_truth, strict=True)
            ]
        )
        >= 0.95
    )
    assert search.n_verified < 0.2 * 100 * 16_000


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (3, [2.0, 0.0]),
        (2, [2.0]),
        (1, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = with_conflicting_columns(
        make_df(
            spark,
            VECTORS_SCHEMA,
            rows + [(20 * i, v) for i, v in enumerate(invalid_vectors, 1)],
        )
    )
    index = VectorIndex(vectors)
    assert_rows_equal(
        index.search(vectors.filter("vec_id % 20 = 0")),
        [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)],
    )
    assert index.search(make_df(spark, VECTORS_SCHEMA, [])).collect() == []


def test_empty_index_returns_no_rows(spark):
    assert (
        VectorIndex(make_df(spark, VECTORS_SCHEMA, []))
        .search(make_df(spark, VECTORS_SCHEMA, [(0, [1.0, 2.0])]))
        .collect()
        == []
    )


def test_kdtree_leaves_are_balanced_and_bounding_boxes_contain_their_points():
    points = np.random.default_rng(3).normal(size=(800, 4))
    tree = KdTree.fit(points, 7)
    leaves = tree.leaf_of(points)
    assert np.bincount(leaves).tolist() == [100] * 8
    assert np.array_equal(
        box_distances(points, *tree.leaf_boxes(4)) == 0, np.eye(8, dtype=bool)[leaves]
    )


def test_chi_square_quantiles_match_reference_values():
    assert [
        chi_square_quantile(0.95, 2),
        chi_square_quantile(0.99, 8),
    ] == pytest.approx([5.9915, 20.0902], abs=1e-4)
