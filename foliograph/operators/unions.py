"""Unions of DataFrames with similar schemas."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )
