"""Versioned storage for job outputs."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from foliograph.operators.parallel import run_concurrently
from foliograph.sources.folders import list_child_names, exists, touch
from foliograph.sources.scratch import PARQUET_CODEC, new_scratch_folder

log = logging.getLogger(__name__)


class Store:
    """Stores versions of named outputs as `<root>/<name>/v00001`, `v00002` and so on.

    Data is never overwritten or deleted. Each write creates a new version, and readers use the latest
    one with a `_SUCCESS` marker. A failed job therefore leaves the last published version current, and
    a job can safely read the table it replaces. Assumes a single writer per output at a time.
    Only `extend` may append files to a published version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Store:
        """Create an empty store in the shared checkpoint directory, for runs without an output location."""
        return cls(spark, new_scratch_folder(spark, purpose))

    def has(self, name: str) -> bool:
        """Return whether the output has a published version."""
        return self._newest_complete(name) is not None

    def location(self, name: str) -> str:
        """Return the path of the latest published version."""
        folder = self._newest_complete(name)
        if folder is None:
            raise FileNotFoundError(f"No complete version of {name} under {self.root}")
        return folder

    def next_location(self, name: str) -> str:
        """Return the path for the next version."""
        return self._folder(name, max(self._versions(name), default=0) + 1)

    def read(self, name: str) -> DataFrame:
        """Read the latest published version of a table."""
        return self.spark.read.parquet(self.location(name))

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Publish a new version of a Parquet table and read it back."""
        folder = self.write_folder(
            name,
            partial(
                _create_writer(df, partition_by).parquet, compression=PARQUET_CODEC
            ),
        )
        return self.spark.read.schema(df.schema).parquet(folder).select(df.columns)

    def extend(self, name: str, current: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Publish `current` with `new_rows` appended and read it back. Columns missing from `new_rows` are null.

        If `current` is a full scan of this store's latest version, the new rows are appended to that version in place.
        A failed commit can leave a partial append, so callers should pass only rows that are not yet in the table.
        """
        reader = self.spark.read.schema(current.schema)
        if not (
            self.has(name)
            and _is_same_scan(current, reader.parquet(self.location(name)))
        ):
            return self.write(
                name, current.unionByName(new_rows, allowMissingColumns=True)
            )
        new_rows.to(current.schema).write.mode("append").parquet(
            self.location(name), compression=PARQUET_CODEC
        )
        return reader.parquet(self.location(name))

    def write_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish independent tables concurrently."""
        write_tasks = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, write_tasks), strict=True))

    def write_lines(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        codec: str | None = None,
    ) -> str:
        """Publish the `line` column as text files, optionally compressed with `codec`, and return their folder."""
        lines = df.select("line", partition_by) if partition_by else df.select("line")
        # Higher gzip levels are much slower for little additional compression.
        writer = _create_writer(lines, partition_by).option(
            "zlib.compress.level", "FOUR"
        )
        return self.write_folder(name, partial(writer.text, compression=codec))

    def write_folder(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` with the next version's path, publish that version, and return the path."""
        folder = self.next_location(name)
        write_fn(folder)
        self.publish(folder)
        return folder

    def publish(self, folder: str) -> None:
        """Mark a folder from `next_location` as complete."""
        touch(self.spark, f"{folder}/_SUCCESS")
        log.info("Published %s", folder)

    def mark(self, stage: str) -> None:
        """Write the completion marker for a job stage."""
        touch(self.spark, f"{self.root}/_stages/{stage}")

    def is_marked(self, stage: str) -> bool:
        """Return whether this or an earlier run has completed the stage."""
        return exists(self.spark, f"{self.root}/_stages/{stage}")

    def _newest_complete(self, name: str) -> str | None:
        folders = (
            self._folder(name, version) for version in reversed(self._versions(name))
        )
        return next(
            (folder for folder in folders if exists(self.spark, f"{folder}/_SUCCESS")),
            None,
        )

    def _versions(self, name: str) -> list[int]:
        children = list_child_names(self.spark, f"{self.root}/{name}")
        return sorted(
            int(child[1:]) for child in children if re.fullmatch(r"v\d+", child)
        )

    def _folder(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:05d}"


def _is_same_scan(df: DataFrame, scan: DataFrame) -> bool:
    """Compare plans and input files, since an equivalent plan may have listed the folder before an append."""
    return df.sameSemantics(scan) and set(df.inputFiles()) == set(scan.inputFiles())


def _create_writer(df: DataFrame, partition_by: str | None) -> DataFrameWriter:
    return df.write.partitionBy(partition_by) if partition_by else df.write
