"""SparkSession setup and default configuration for the foliograph jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

SPLIT_SKEWED_JOINS = "spark.sql.adaptive.forceOptimizeSkewedJoin"

DEFAULTS = {
    "spark.app.name": "foliograph",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join keys (frequent keywords, placeholder authors) across tasks, even if it adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    SPLIT_SKEWED_JOINS: "true",
    # Id tables are several times larger in memory than as Parquet, which matters for broadcast size estimates.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Iterative jobs generate the same code repeatedly, so reuse it from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression takes several round trips to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams accept arbitrarily late data, so their state is too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Config precedence is `overrides`, then spark-submit, then `DEFAULTS`."""
    conf = SparkConf().setAll(list((overrides or {}).items()))
    # Settings from spark-submit and spark-defaults.conf are only visible once the JVM has started.
    SparkContext._ensure_initialized(conf=conf)
    merged_conf = DEFAULTS | dict(SparkConf().getAll()) | (overrides or {})
    return SparkSession.builder.config(map=merged_conf).getOrCreate()


def set_default_conf(spark: SparkSession, name: str, value: str) -> None:
    """Set a SQL config value unless it is already set. Also works on externally created sessions."""
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, value)


@contextmanager
def sql_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Override a SQL config value for the duration of a `with` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
