"""Reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from foliograph.session import set_default_conf
from foliograph.sources.tables import table_location

# Size limit for Arrow batches sent to Python. Neither the JVM nor Python releases the memory of its largest batch.
BATCH_BYTES = "4m"

CORPUS_COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "labels": ["doc_id", "quality"],
    "pages": ["page_id", "url", "html"],
    "conversations": ["conv_id", "turn", "role", "text"],
    "embeddings": ["vec_id", "embedding"],
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table's declared columns. Sets the session's Arrow batch size to `BATCH_BYTES` if it is unset."""
    set_default_conf(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(table_location(spark, data_dir, name)).select(
        CORPUS_COLUMNS[name]
    )
