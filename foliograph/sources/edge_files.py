"""Load exported `wrote` edges. Each file contains one JSON array of objects with natural keys but no vertex IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliograph.functions.strict_json import parse_json
from foliograph.functions.values import coalesce_blank, strict_int
from foliograph.schema import ARTICLE_FIELDS, AUTHOR_KEY, string_columns_ddl
from foliograph.sources.scratch import materialize
from foliograph.sources.store import Store
from foliograph.sources.trees import read_folder

TEXT_FIELDS = [*AUTHOR_KEY, *ARTICLE_FIELDS]
BODY_SCHEMA = f"array<struct<{string_columns_ddl([*TEXT_FIELDS, 'priority'])}>>"


def read_edge_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each JSON file under a folder, including multiline files, as one (file_id, file_name, body) row."""
    return read_folder(spark, folder, "*.json").select(
        "file_id",
        F.col("file_path").alias("file_name"),
        F.col("content").cast("string").alias("body"),
    )


def parse_edge_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse each file once and return the typed edges, with their position in the file, and the unreadable files.

    Parsing is all-or-nothing per file: a truncated file yields no edges, even if some of its objects are complete.
    """
    parsed = files.withColumn("objects", parse_json(F.col("body"), BODY_SCHEMA))
    is_readable = F.coalesce(
        F.forall("objects", lambda element: element.isNotNull()), F.lit(False)
    )
    flagged = parsed.withColumn("readable", is_readable)
    staged = materialize(
        flagged.withColumn("body", F.when(~F.col("readable"), F.col("body")))
    )

    exploded = staged.filter("readable").select(
        "file_id", "file_name", F.posexplode("objects").alias("i", "edge")
    )
    edges = exploded.select(
        "file_id",
        "file_name",
        (F.col("i") + 1).alias("position"),
        *[coalesce_blank(f"edge.{name}").alias(name) for name in TEXT_FIELDS],
        strict_int(F.col("edge.priority")).alias("priority"),
    )
    reason = F.when(coalesce_blank("body") == "", "empty").otherwise(
        "not_an_array_of_objects"
    )
    unreadable = staged.filter("NOT readable").select(
        "file_id", "file_name", "body", reason.alias("reason")
    )
    return edges, unreadable


def load_edge_files(files: DataFrame, store: Store) -> DataFrame:
    """Publish `exported_edges` and `unreadable_edge_files`, and return the edges."""
    edges, unreadable = parse_edge_files(files)
    return store.write_all(
        {"exported_edges": edges, "unreadable_edge_files": unreadable}
    )["exported_edges"]
