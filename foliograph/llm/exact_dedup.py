"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliograph.llm.frames import deduplicate_by_doc_id, exclude_by_ids
from foliograph.operators.joins import join_aggregate
from foliograph.sources.folders import list_child_names, resolve_hadoop_path
from foliograph.sources.scratch import materialize

_FOLDER_PREFIX = "buckets-"


class DigestIndex:
    """Persistent mapping from the SHA-256 digest of each ingested text to its canonical doc_id.

    The index is a Parquet table under `location`, bucketed and sorted by digest. Each batch is matched with a bucketed
    sort-merge join, so the index is never shuffled, and new digests are appended as one sorted file per bucket.
    Adding a batch is idempotent: only missing digests are appended, so a failed run is safe to retry.

    The bucket count is fixed on the first write and defaults to the number of shuffle partitions.
    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, location: str, n_buckets: int | None = None
    ):
        existing_folders = [
            name
            for name in list_child_names(spark, location)
            if name.startswith(_FOLDER_PREFIX)
        ]
        requested_buckets = n_buckets or spark.conf.get("spark.sql.shuffle.partitions")
        self.n_buckets = int(
            existing_folders[0].removeprefix(_FOLDER_PREFIX)
            if existing_folders
            else requested_buckets
        )
        self._spark, self._folder = (
            spark,
            f"{location}/{_FOLDER_PREFIX}{self.n_buckets}",
        )

    def entries(self) -> DataFrame:
        """Return (digest, keep_id) for every indexed text."""
        with self._as_table() as table:
            return self._spark.table(table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return new index entries for (doc_id, digest) rows: the largest doc_id of each digest not yet indexed."""
        # Materialize, or Spark would push the join below the aggregate and send all duplicates of a text to one task.
        candidates = materialize(
            digests.groupBy("digest").agg(
                F.max("doc_id").cast("bigint").alias("keep_id")
            )
        )
        return candidates.repartition(self.n_buckets, "digest").join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def add(self, digests: DataFrame) -> None:
        """Append the digests that are not yet indexed."""
        with self._as_table() as table:
            self.unseen(digests).write.insertInto(table)

    def compacted(self, location: str, n_buckets: int | None = None) -> DigestIndex:
        """Compact the index into a new location with one sorted file per bucket, optionally with more buckets.

        The source index is unchanged, so jobs can use it until they switch over. An interrupted run is safe to retry.
        """
        target_index = DigestIndex(self._spark, location, n_buckets or self.n_buckets)
        target_index.add(self.entries().withColumnRenamed("keep_id", "doc_id"))
        return target_index

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        """Temporarily register the index as an external table and yield its name.

        Spark reads bucketing metadata only from the catalog. Dropping an external table leaves its files in place.
        """
        table = f"foliograph_digests_{uuid.uuid4().hex}"
        file_system, path = resolve_hadoop_path(self._spark, self._folder)
        escaped_path = (
            file_system.makeQualified(path)
            .toString()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self._spark.sql(
            f"CREATE TABLE {table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")


def exact_duplicates(
    docs: DataFrame, index: DigestIndex, text: Column | str = "text", n_steps: int = 1
) -> DataFrame:
    """Add a batch to the index and return (doc_id, keep_id, group_size, kept, text_sha256) for each document.

    A text that is already indexed retains its keep_id. For a new text, the largest doc_id is kept. group_size counts
    the identical texts in this batch. `text` may be a normalization expression; by default the full, unmodified text
    is compared, and null is treated as empty. Use `n_steps` to append a large batch in that many doc_id ranges,
    highest first. The result is the same, and a failure loses only the step in progress.

    Null and duplicate ids are handled as in `deduplicate_by_doc_id`. Other columns are ignored, and empty input
    produces empty output.
    """
    return _match(deduplicate_by_doc_id(docs), index, text, n_steps)


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex, text: Column | str = "text"
) -> DataFrame:
    """Add a batch to the index and return the documents that `exact_duplicates` keeps, with all their columns."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_by_ids(
        docs, _match(docs, index, text, 1).filter("NOT kept").select("doc_id")
    )


def _match(
    docs: DataFrame, index: DigestIndex, text: Column | str, n_steps: int
) -> DataFrame:
    digests = materialize(
        docs.select(
            "doc_id", F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("digest")
        )
    )
    for range_filter in _id_ranges(digests, n_steps):
        index.add(digests.filter(range_filter))
    group_sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = group_sizes.repartition(index.n_buckets, "digest").join(
        index.entries().hint("merge"), "digest"
    )
    return join_aggregate(digests, groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _id_ranges(digests: DataFrame, n_steps: int) -> list[Column]:
    """Return predicates that split the doc_ids into ranges of roughly equal size, in descending order."""
    probabilities = [step / n_steps for step in range(n_steps - 1, 0, -1)]
    boundaries = (
        digests.approxQuantile("doc_id", probabilities, 0.01) if probabilities else []
    )
    predicates = [
        F.lit(False),
        *(F.col("doc_id") > boundary for boundary in boundaries),
        F.lit(True),
    ]
    return [
        above_lower & ~above_upper for above_upper, above_lower in pairwise(predicates)
    ]
