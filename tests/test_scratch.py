"""Tests for the scratch table lifecycle."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import DataFrame

from foliograph.sources.scratch import (
    RollingTable,
    materialize,
    materialize_all,
    scratch_scope,
)


def folder_of(table: DataFrame) -> Path:
    return Path(urlsplit(table.inputFiles()[0]).path).parent


def test_scratch_scope_deletes_only_its_own_tables(spark, store):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        outer_df = materialize(spark.range(2))
        with scratch_scope():
            rolling_table = RollingTable()
            inner_dfs = [
                rolling_table.advance(rolling_table.advance(outer_df)),
                *materialize_all(unscoped_df, outer_df),
            ]
            inner_dirs = list(map(folder_of, inner_dfs))
        assert not any(inner_dir.exists() for inner_dir in inner_dirs)
        published_df = store.write("numbers", outer_df)
        outer_dir = folder_of(outer_df)
    assert not outer_dir.exists()
    assert [
        unscoped_df.count(),
        published_df.count(),
        materialize(spark.range(3)).count(),
    ] == [1, 2, 3]


def test_scratch_scope_cleans_up_after_failure(spark):
    with pytest.raises(RuntimeError, match="stage"), scratch_scope():
        table_dir = folder_of(materialize(spark.range(1)))
        raise RuntimeError("The stage failed.")
    assert not table_dir.exists()
