"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the
optimizer accurate size statistics for planning the next join.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foliograph.operators.parallel import run_concurrently
from foliograph.sources.folders import resolve_hadoop_path

# These tables mostly contain hex IDs and increasing numbers, which compress poorly with the default codec.
PARQUET_CODEC = "zstd"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A location under `spark.checkpoint.dir` that nothing has used before."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/foliograph-{purpose}-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="foliograph-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in a `with` block when it exits, rather than at application shutdown.

    This limits a multi-stage job's scratch space to that of its largest stage. Publish results inside the block,
    since DataFrames backed by its scratch tables cannot be read afterwards.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once into a scratch table that is kept until the `scratch_scope` or application exits."""
    return RollingTable().advance(rows)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


class RollingTable:
    """A scratch table for iterative or streaming job state that retains only its latest version."""

    def __init__(self) -> None:
        self._own_path = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write the next version, then delete the previous one. `rows` may be derived from the previous version."""
        spark = rows.sparkSession
        folder = new_scratch_folder(spark, "table")
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(folder, compression=PARQUET_CODEC)
        file_system, path = resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(path)
        if (cleanup_stack := _scope.get()) is not None:
            cleanup_stack.callback(_delete_scratch_path, file_system, path)
        if self._own_path is not None:
            _delete_scratch_path(file_system, self._own_path)
        self._own_path = path
        return spark.read.schema(rows.schema).parquet(folder)


def _delete_scratch_path(file_system, own_path) -> None:
    """Delete a scratch table and cancel its delete-on-exit entry, so long-running streams do not leak entries."""
    file_system.delete(own_path, True)
    file_system.cancelDeleteOnExit(own_path)
