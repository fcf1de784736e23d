"""Compare the shared operators with brute-force results, using skewed keys and multiple partitions."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from foliograph.operators import ranking
from foliograph.operators.parallel import run_concurrently
from foliograph.operators.ranking import add_global_row_numbers, add_group_row_numbers
from foliograph.operators.similarity import find_similar_sets
from tests.support import assert_rows_equal, make_df


@pytest.fixture(autouse=True)
def several_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.mark.parametrize("window_rows", [0, 100, 1_000])
def test_row_numbers_are_contiguous_across_partitions(spark, monkeypatch, window_rows):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", window_rows)
    df = (
        spark.range(900)
        .selectExpr("if(id % 3 = 0, 0, id % 50) AS team", "id")
        .repartition(8)
    )
    assert_rows_equal(
        add_global_row_numbers(df.select("id"), [F.desc("id")], "n", start=5),
        [(i, 904 - i) for i in range(900)],
    )
    expected_df = df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY team ORDER BY id) - 1",
        "count(*) OVER (PARTITION BY team)",
    )
    assert_rows_equal(add_group_row_numbers(df, ["team"], ["id"]), expected_df)


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1, 4)])
def test_find_similar_sets_matches_brute_force_jaccard(spark, threshold):
    rng = Random(6)
    sets = []
    for size in [2, 3, 4, 5, 8, 15, 31, 33, 70, 150]:
        base_items = rng.sample(range(1, 300), size)
        variants = [
            {
                0,
                *rng.sample(base_items, rng.randint(size // 2, size)),
                rng.randrange(300),
            }
            for _ in range(8)
        ]
        sets += [*variants, set(base_items), set(base_items)]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if len(x & y) >= max(3, threshold * len(x | y))
    ]
    rows = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    assert_rows_equal(
        find_similar_sets(
            make_df(spark, "owner bigint, word bigint", rows),
            "owner",
            "word",
            threshold,
            3,
        ),
        expected,
    )


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
