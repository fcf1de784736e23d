"""Queries that run the corpus operators with default settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliograph.llm.exact_dedup import DigestIndex, exact_duplicates
from foliograph.llm.html_extract import (
    generate_layout_examples,
    main_text,
    train_extractor,
)
from foliograph.llm.language import detect_language, train_language_model
from foliograph.llm.line_dedup import (
    drop_boilerplate_lines,
    extract_host,
    extract_visible_lines,
)
from foliograph.llm.minhash import MinHash
from foliograph.llm.mixing import mix_sources
from foliograph.llm.near_dedup import near_duplicates
from foliograph.llm.neighbours import VectorIndex
from foliograph.llm.packing import pack_texts
from foliograph.llm.quality import quality_score, train_quality_model
from foliograph.llm.tables import read_corpus_table
from foliograph.operators.parallel import ensure_parallelism
from foliograph.sources.scratch import new_scratch_folder


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a Jaccard similarity of at least 0.8."""
    return near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on an 80% split. Low-margin predictions are flagged as `rejected`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold(5) == 0
    model = train_language_model(docs.filter(~held_out))
    detected = ensure_parallelism(docs).select(
        "doc_id", detect_language(model).alias("finding")
    )
    return detected.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("finding.closest").alias("lang_pred"),
        F.col("finding.margin").alias("score"),
        (F.col("finding.language") != F.col("finding.closest")).alias("rejected"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and add its character count."""
    extractor = train_extractor(generate_layout_examples(spark))
    texts = ensure_parallelism(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", main_text(extractor).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text by loading them into a new digest index in two batches."""
    index = DigestIndex(spark, new_scratch_folder(spark, "digests"))
    return exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), index, n_steps=2
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible lines, dropping those that appear on more than 1% of its host's pages."""
    pages = ensure_parallelism(read_corpus_table(spark, data_dir, "pages"))
    page_texts = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_visible_lines("html").alias("text"),
    )
    return drop_boilerplate_lines(page_texts)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and label, training on the labels of two thirds of the ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold(3) == 1
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = ensure_parallelism(docs).select(
        "doc_id", held_out.alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by temperature sampling and return each document copy with its position in the read order."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th vec_id, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex(vectors).search(vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    return pack_texts(
        ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))
    )


def _fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
