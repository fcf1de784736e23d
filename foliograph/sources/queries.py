"""Validation and conversion queries for the source data in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliograph.extract.authors import explode_authors
from foliograph.sources.archive import scan_archive, write_archive
from foliograph.sources.article_xml import (
    TEXT_FIELDS,
    parse_files,
    get_readable_records,
    parse_and_save_files,
    unreadable_files,
)
from foliograph.sources.records import read_records, write_records
from foliograph.sources.store import Store
from foliograph.sources.tables import read_table_parallel, read_table


def xml_article_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the source XML once, save the articles for downstream jobs, and return their main fields."""
    articles = parse_and_save_files(
        read_table_parallel(spark, data_dir, "article_files"),
        Store.scratch(spark, "parse"),
    )
    return articles.selectExpr(
        "record_id AS file_id", *TEXT_FIELDS, "size(author_list) AS n_authors"
    )


def xml_author_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors of each readable file with their position and resolved affiliation."""
    records = get_readable_records(
        parse_files(read_table_parallel(spark, data_dir, "article_files"))
    )
    return explode_authors(records, "record_id").withColumnRenamed(
        "record_id", "file_id"
    )


def xml_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unreadable files with their raw content, and list them with their rejection reason."""
    parsed = parse_files(read_table_parallel(spark, data_dir, "article_files"))
    return (
        Store.scratch(spark, "validate")
        .write("unreadable_files", unreadable_files(parsed))
        .drop("content")
    )


def archive_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the source files into an archive, and return the size and checksum of each archived record."""
    folder = Store.scratch(spark, "pack").next_location("archive")
    write_archive(read_table_parallel(spark, data_dir, "article_files"), folder)
    return scan_archive(spark, folder).select(
        "file_path",
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        F.md5("content").alias("content_md5"),
    )


def archive_preview(spark: SparkSession, data_dir: str, n_files: int = 10) -> DataFrame:
    """Parse the first `n_files` files in path order to spot-check the input before a full run."""
    files = read_table(spark, data_dir, "article_files")
    # Select files by path without reading their content, then filter by ID so the scan can skip all other content.
    preview_files = (
        files.select("file_id", "file_path")
        .orderBy("file_path", "file_id")
        .limit(n_files)
    )
    file_ids = [row.file_id for row in preview_files.collect()]
    position = F.array_position(F.lit(file_ids).cast("array<bigint>"), F.col("file_id"))
    return parse_files(files.filter(F.col("file_id").isin(file_ids))).select(
        position.cast("int").alias("position"),
        "file_id",
        "file_path",
        F.col("reason").isNull().alias("readable"),
        "pmid",
        "full_title",
    )


def article_records_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed articles and their abstracts as JSON Lines, and read them back."""
    folder = Store.scratch(spark, "records").next_location("article_records")
    write_records(read_table(spark, data_dir, "parsed_articles"), folder)
    return read_records(spark, folder)
