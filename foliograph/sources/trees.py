"""Recursively list and read source files on the executors.

Spark's file sources hold the entire listing on the driver, and skip empty files and names starting with '_' or '.'.
This module builds the listing breadth-first as a table and skips no files. Tasks use Arrow file systems, which
support local and mounted folders, HDFS, S3, Google Cloud Storage and Azure.
"""

import re
from collections.abc import Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from foliograph.operators.unions import union_all
from foliograph.sources.folders import exists, resolve_hadoop_path
from foliograph.sources.scratch import materialize
from foliograph.sources.store import Store

FOLDERS_PER_TASK = 1_000
# Target input size per task, including a fixed open cost for each file.
BYTES_PER_TASK = 128 * 2**20
_OPENING_BYTES = 64 * 2**10
_BYTES_PER_BATCH = 16 * 2**20

_ENTRY = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "n_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def list_tree(spark: SparkSession, root: str, name_pattern: str = "*") -> DataFrame:
    """Recursively list files matching `name_pattern` as (path, n_bytes, modified_at). Paths are relative to `root`."""
    uri = arrow_uri(spark, root)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = fs.FileSystem.from_uri(uri)
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            infos = file_system.get_file_info(
                fs.FileSelector(f"{base_path}/{folder}".rstrip("/"))
            )
            files = [
                info
                for info in infos
                if info.is_file and fnmatchcase(info.base_name, name_pattern)
            ]
            rows = [
                (folder + file.base_name, False, file.size, file.mtime)
                for file in files
            ]
            rows += [
                (f"{folder}{sub.base_name}/", True, 0, None)
                for sub in infos
                if sub.type == fs.FileType.Directory
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_ENTRY)))

    levels = []
    folders = spark.range(1, numPartitions=1).selectExpr("'' AS path")
    while True:
        levels.append(
            materialize(folders.mapInArrow(list_folders, from_arrow_schema(_ENTRY)))
        )
        folders = levels[-1].where("is_folder").select("path")
        if not (n_folders := folders.count()):
            return union_all(levels).where("NOT is_folder").drop("is_folder")
        folders = _repartition_paths(folders, n_folders, n_folders // FOLDERS_PER_TASK)


def read_folder(spark: SparkSession, folder: str, name_pattern: str = "*") -> DataFrame:
    """Recursively read files matching `name_pattern` as (file_id, file_path, content, received_at).

    file_id is a hash of the path, and received_at is the file's modification time.
    """
    uri = arrow_uri(spark, folder)
    listing = list_tree(spark, folder, name_pattern)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            contents, n_bytes = [], 0
            for n_read, path in enumerate(batch["path"].to_pylist(), 1):
                with file_system.open_input_file(f"{base_path}/{path}") as file:
                    contents.append(file.read())
                n_bytes += len(contents[-1])
                if n_bytes >= _BYTES_PER_BATCH or n_read == batch.num_rows:
                    yield batch[n_read - len(contents) : n_read].append_column(
                        "content", pa.array(contents)
                    )
                    contents, n_bytes = [], 0

    n_files, cost_bytes = listing.agg(
        F.count("*"), F.sum(F.col("n_bytes") + _OPENING_BYTES)
    ).first()
    paths = _repartition_paths(
        listing.select("path", "modified_at"),
        n_files,
        (cost_bytes or 0) // BYTES_PER_TASK,
    )
    files = paths.mapInArrow(
        read_files, "path string, received_at timestamp, content binary"
    )
    file_path = F.concat(F.lit(f"{folder.rstrip('/')}/"), "path")
    return files.select(
        F.xxhash64(file_path).alias("file_id"),
        file_path.alias("file_path"),
        "content",
        "received_at",
    )


def build_file_inventory(spark: SparkSession, root: str, store: Store) -> DataFrame:
    """Publish the `file_listing` of `root` and aggregate it to (folder, depth, n_files, n_xml, n_empty, n_bytes).

    Returns one row per folder that contains files at any depth. Totals include subfolders, and the root folder is ''.
    """
    listing = store.write("file_listing", list_tree(spark, root))
    parts = listing.selectExpr("*", "split(path, '/') AS parts").selectExpr(
        "*", "posexplode(parts) AS (depth, name)"
    )
    folder = F.expr("array_join(array_append(slice(parts, 1, depth), ''), '/')")
    return parts.groupBy(folder.alias("folder"), "depth").agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("path").endswith(".nxml")).alias("n_xml"),
        F.count_if(F.col("n_bytes") == 0).alias("n_empty"),
        F.sum("n_bytes").alias("n_bytes"),
    )


def arrow_uri(spark: SparkSession, folder: str) -> str:
    """Return the Arrow-compatible URI of an existing folder."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    file_system, path = resolve_hadoop_path(spark, folder)
    return re.sub(
        "^s3[an]:", "s3:", file_system.makeQualified(path).toUri().toASCIIString()
    )


def _repartition_paths(
    paths: DataFrame, n_paths: int, min_partitions: int
) -> DataFrame:
    n_cores = paths.sparkSession.sparkContext.defaultParallelism
    return paths.repartition(max(min_partitions, min(n_cores, n_paths), 1), "path")
