"""Document quality scoring with a byte-level convolutional network."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliograph.llm.byte_cnn import (
    CHUNK_BYTES,
    ByteCnn,
    chunk_starts,
    extract_chunks,
    fit,
)
from foliograph.llm.frames import utf8_values
from foliograph.operators.ranking import hash_sample


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    chunks_per_document: int = 16,
    n_steps: int = 500,
    seed: int = 1,
) -> ByteCnn:
    """Train a classifier on `docs` (doc_id, text) and `labels` (doc_id, quality), where 1 is good and 0 is bad.

    Training uses a bounded sample: the `max_documents` labelled documents with the lowest hash, each represented by
    `chunks_per_document` evenly spaced chunks. The sample is 16 MB by default and independent of partitioning.
    Other label values and null ids are ignored, and duplicate labels resolve to the minimum. Unless both classes
    are present, the model predicts the smoothed fraction of good labels for every text (0.5 if there are no labels).
    """

    @F.arrow_udf("binary")
    def sample_chunks(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _sample_evenly_spaced_chunks(text, chunks_per_document)
                for text in utf8_values(texts)
            ],
            pa.binary(),
        )

    texts = docs.select("doc_id", "text")
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = hash_sample(
        valid_labels.join(texts, "doc_id", "left_semi"),
        [F.lit(seed), "doc_id"],
        max_documents,
    )
    examples = texts.join(F.broadcast(sampled_labels), "doc_id").select(
        "doc_id", "quality", sample_chunks("text").alias("chunks")
    )
    sample = examples.orderBy("doc_id", "chunks").limit(max_documents).collect()
    chunks = np.frombuffer(b"".join(row.chunks for row in sample), np.uint8)
    targets = np.array([row.quality for row in sample], np.float32)
    return fit(
        chunks.reshape(-1, chunks_per_document, CHUNK_BYTES), targets, n_steps, seed
    )


def quality_score(model: ByteCnn, text: Column | str = "text") -> Column:
    """Return the probability that a text is high quality, using its full byte content as the only input.

    Null is scored like an empty string, as a single chunk of padding. Long texts are processed in batches of chunks.
    Rows are scored independently, so identical texts get identical scores regardless of other rows and columns.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(map(model.probability, utf8_values(texts)), pa.float64())

    return score(text)


def drop_low_quality(
    docs: DataFrame, model: ByteCnn, min_score: float = 0.5
) -> DataFrame:
    """Keep rows with a quality score of at least `min_score`, preserving all columns."""
    return docs.filter(quality_score(model) >= min_score)


def _sample_evenly_spaced_chunks(text: bytes, n_chunks: int) -> bytes:
    starts = chunk_starts(len(text))
    midpoints = (2 * np.arange(n_chunks) + 1) * len(starts) // (2 * n_chunks)
    return extract_chunks(text, starts[midpoints]).tobytes()
