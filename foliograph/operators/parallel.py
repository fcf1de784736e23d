"""Helpers for tuning parallelism and running Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Number of narrow rows that one task can sort or count without spilling.
ROWS_PER_TASK = 500_000


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive processing, but only if there may be too few partitions to use all cores.

    This includes a file with one split per core, since all its rows may be in a single Parquet row group.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() <= n_cores else df


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed to use all cores with at most about `ROWS_PER_TASK` rows per task."""
    return max(n_rows // ROWS_PER_TASK + 1, spark.sparkContext.defaultParallelism)


def repartition_by_range(df: DataFrame, n_rows: int, *order: str) -> DataFrame:
    """Range-partition about `n_rows` rows into bounded-size partitions, regardless of `spark.sql.shuffle.partitions`.

    Rows with the same value in the first column stay in one partition unless there are too many for one task.
    """
    return df.repartitionByRange(estimate_task_count(df.sparkSession, n_rows), *order)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], DataFrame]]
) -> list[DataFrame]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
