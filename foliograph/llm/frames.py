"""Shared helpers for the corpus operators."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.sources.scratch import materialize

# A table of ids or counts with this many rows takes well under 100 MB as a broadcast hash table.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has at most MAX_BROADCAST_ROWS rows; larger inputs fall back to a shuffle join.

    Triggers a count and expects a materialized DataFrame with narrow rows.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose doc_id is in the single-column DataFrame `ids`."""
    return _join_on_ids(docs, ids, "left_semi")


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose doc_id is not in the single-column DataFrame `ids`."""
    return _join_on_ids(docs, ids, "left_anti")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per doc_id, preserving all columns.

    Rows with a null id are dropped, since results could not reference them. Among rows that share an id, the one
    whose JSON serialization sorts last is kept. The check for duplicates shuffles only the ids.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    duplicate_rows = filter_by_ids(valid_docs, duplicate_ids).select(
        F.struct("*").alias("row")
    )
    deduplicated_rows = duplicate_rows.groupBy("row.doc_id").agg(
        F.max_by("row", F.to_json("row")).alias("row")
    )
    return exclude_by_ids(valid_docs, duplicate_ids).union(
        deduplicated_rows.select("row.*")
    )


def repartition_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition by `keys` into a fixed number of partitions, for groups that are compute-heavy for their size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def utf8_values(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Iterate over an Arrow string column as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def _join_on_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    distinct_ids = broadcast_if_small(materialize(ids.toDF("doc_id").distinct()))
    return docs.join(distinct_ids, docs["doc_id"] == distinct_ids["doc_id"], how)
