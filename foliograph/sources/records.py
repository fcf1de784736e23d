"""Read and write article records as JSON Lines, the interchange format for jobs outside Spark."""

from pyspark.sql import DataFrame, SparkSession

from foliograph.schema import ARTICLE_FIELDS, string_columns_ddl

RECORD_SCHEMA = (
    f"record_id bigint, {string_columns_ddl(ARTICLE_FIELDS)}, abstract string"
)


def write_records(records: DataFrame, folder: str) -> None:
    """Write the records to a new folder. Null article fields become ''; a null abstract stays null."""
    records.select("record_id", *ARTICLE_FIELDS, "abstract").fillna(
        "", ARTICLE_FIELDS
    ).write.json(folder)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read records, keeping article IDs and years as strings. Malformed lines fail the job to avoid silent loss."""
    return spark.read.json(folder, schema=RECORD_SCHEMA, mode="FAILFAST")
