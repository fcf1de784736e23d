"""Tests for prefiltering large tables by persisted join keys, as used by index refreshes."""

import pytest

from foliograph.operators import joins
from foliograph.search.index import SearchIndex
from tests.support import assert_rows_equal, make_df, make_graph


@pytest.mark.parametrize("n_words", [1, 2**19])
def test_prefiltered_joins_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", n_words)
    left_keys = [None, 3, 4, *range(200)]
    right_keys = range(0, 200, 3)
    left_df = make_df(spark, "key bigint", [(key,) for key in left_keys])
    right_df = make_df(spark, "key int", [(key,) for key in [None, 3, *right_keys]])
    assert_rows_equal(
        joins.semi_join(left_df, right_df, ["key"]),
        [(key,) for key in left_keys if key in right_keys],
    )
    assert_rows_equal(
        joins.anti_join(left_df, right_df, ["key"]),
        [(key,) for key in left_keys if key not in right_keys],
    )


def test_refresh_does_not_shuffle_entries_of_unchanged_vertices(
    spark, store, shuffled_bytes
):
    articles = [
        {"article_id": i, "full_title": " ".join(f"w{i}x{n}" for n in range(100))}
        for i in range(400)
    ]
    index = SearchIndex(store)
    index.build(make_graph(spark, article_vertices=articles))
    updated_graph = make_graph(
        spark, article_vertices=[*articles, {"article_id": 400, "full_title": "w0x0"}]
    )
    expected = [("article", "full_title", "w0x0", 1, 0, 2)]
    assert (
        shuffled_bytes(
            lambda: assert_rows_equal(index.refresh(updated_graph), expected)
        )
        < 3 * 400 * 100
    )
