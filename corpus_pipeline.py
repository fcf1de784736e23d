"""Build packed training sequences from raw documents: quality filtering, deduplication, source mixing and packing."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from foliograph.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from foliograph.llm.mixing import mixed_documents
from foliograph.llm.near_dedup import drop_near_duplicates
from foliograph.llm.packing import pack_texts
from foliograph.llm.quality import drop_low_quality, train_quality_model
from foliograph.llm.tables import read_corpus_table
from foliograph.operators.parallel import ensure_parallelism
from foliograph.session import get_session
from foliograph.sources.scratch import new_scratch_folder, scratch_scope
from foliograph.sources.store import Store


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in `sf_dir`. See `quality_score`."""
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(ensure_parallelism(docs), model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts using a new digest index, keeping the highest doc_id. See `exact_duplicates`."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, new_scratch_folder(spark, "digests"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id per near-duplicate group (80% similarity on 5-word shingles). See `near_duplicates`."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones by repeating document rows. See `mixed_documents`."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into sequences with no duplicate source or text per sequence. See `pack_documents`."""
    return pack_texts(ensure_parallelism(docs))


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`. Each stage writes a Parquet table that the next stage reads.

    If `output_dir` is set, tables are written there and a rerun resumes after the last completed stage. Otherwise
    they go to a new directory under `spark.checkpoint.dir`. See each stage's operator for its handling of nulls,
    duplicates and extra columns. All stages but the last preserve their input columns, and empty input produces
    empty output. A stage's scratch tables are deleted once its output is written.
    """
    store = Store(spark, output_dir) if output_dir else Store.scratch(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = (
                store.read(name)
                if store.has(name)
                else store.write(name, stage(spark, docs, sf_dir))
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="a data folder with the tables documents and labels"
    )
    parser.add_argument(
        "output", help="the folder under which each stage's table is published"
    )
    arguments = parser.parse_args()
    run(get_session(), arguments.data, arguments.output).show()
