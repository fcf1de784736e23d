"""Dot products of selected rows of two sparse matrices, computed without creating a Spark row per term."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.operators.unions import union_all

# Rows are hashed into buckets (colours), each holding roughly this many entries across both matrices.
ENTRIES_PER_TILE = 500_000

_TILE_KEY = ["left_colour", "right_colour"]
_PAIR, _LEFT, _RIGHT = range(3)


def compute_row_dot_products(
    pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Add the dot `product` of each (left, right) row pair. Matrices are materialized integer (row, column, value).

    Each task receives the pairs for two hash buckets and one copy of each row they reference. Joining the pairs
    directly to the entries would shuffle a row's entries once for every pair it appears in.
    """
    n_buckets = (left.count() + right.count()) // ENTRIES_PER_TILE + 1
    buckets = [F.pmod(F.xxhash64(id_col), n_buckets) for id_col in pairs.columns]
    tiled = pairs.select(*buckets, "*", F.lit(0), F.lit(_PAIR)).toDF(
        *_TILE_KEY, "row", "column", "value", "side"
    )

    def get_tile_entries(matrix: DataFrame, id_col: str, side: int) -> DataFrame:
        referenced_rows = tiled.select(
            *_TILE_KEY, F.col(id_col).alias("row")
        ).distinct()
        return referenced_rows.join(
            matrix.toDF("row", "column", "value"), "row"
        ).withColumn("side", F.lit(side))

    n_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = union_all(
        [
            tiled,
            get_tile_entries(left, "row", _LEFT),
            get_tile_entries(right, "column", _RIGHT),
        ]
    )
    tiles = tiles.repartition(n_partitions, *_TILE_KEY)
    products = tiles.groupBy(_TILE_KEY).applyInPandas(
        _multiply_tile, "row bigint, column bigint, value bigint"
    )
    return products.toDF(*pairs.columns, "product")


def _multiply_tile(tile: pd.DataFrame) -> pd.DataFrame:
    pairs = tile[tile["side"] == _PAIR]
    entries = tile[tile["side"] != _PAIR].sort_values(["side", "row"])
    column_codes, unique_columns = pd.factorize(entries["column"])
    rows = entries["row"].to_numpy()
    values = entries["value"].to_numpy()
    n_left = (entries["side"] == _LEFT).sum()
    # Find each pair's two entry ranges. Scatter the longer row into a dense vector and index it with the shorter one.
    left_ranges, right_ranges = (
        np.array(
            [
                offset + row_ids.searchsorted(pairs[id_col], bound)
                for bound in ("left", "right")
            ]
        )
        for offset, row_ids, id_col in [
            (0, rows[:n_left], "row"),
            (n_left, rows[n_left:], "column"),
        ]
    )
    left_is_longer = np.diff(left_ranges, axis=0) >= np.diff(right_ranges, axis=0)
    longer = np.where(left_is_longer, left_ranges, right_ranges)
    shorter = np.where(left_is_longer, right_ranges, left_ranges)

    products = np.zeros(len(pairs), np.int64)
    dense = np.zeros(len(unique_columns), np.int64)
    cached_slice = slice(0, 0)
    for pair_idx in longer[0].argsort().tolist():
        if (longer_slice := slice(*longer[:, pair_idx])) != cached_slice:
            dense[column_codes[cached_slice]] = 0
            dense[column_codes[longer_slice]], cached_slice = (
                values[longer_slice],
                longer_slice,
            )
        shorter_slice = slice(*shorter[:, pair_idx])
        products[pair_idx] = dense[column_codes[shorter_slice]] @ values[shorter_slice]
    return pairs[["row", "column"]].assign(value=products)
