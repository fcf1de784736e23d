"""Helpers for reading streaming sources and starting queries.

Data can arrive weeks late and must still be counted, so no job sets a watermark. Each job writes its
checkpoint inside its store and resumes from it when restarted on the same store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from foliograph.schema import TABLE_SCHEMAS
from foliograph.sources.store import Store
from foliograph.sources.tables import table_location

# A backlog is processed in micro-batches of about this size, each committed separately.
BYTES_PER_BATCH = 256 * 2**30


def read_parquet_stream(
    spark: SparkSession,
    location: str,
    table: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from `location` using the declared schema of `table`."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(location)
    )


def read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table in `data_dir` as a stream."""
    parent_dir, _, name = table_location(spark, data_dir, table).rpartition("/")
    # The streaming file source rejects a single file path but accepts a glob that matches only that file.
    return read_parquet_stream(spark, f"{parent_dir}/{{{name}}}", table)


def start(
    writer: DataStreamWriter, store: Store, job_name: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every `interval`. Without an interval, process the available data and stop."""
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{store.root}/_progress/{job_name}"
    ).start()
