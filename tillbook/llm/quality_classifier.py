"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.byte_network import CHUNK_BYTES, ByteNetwork, cut_chunks, train
from tillbook.llm.rows import sample_rows
from tillbook.llm.tables import clean_quality_labels
from tillbook.llm.tasks import as_bytes, map_texts

ACCEPTANCE_THRESHOLD = 0.7


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set used for evaluation. Null ids are never held out."""
    return (F.crc32(doc_id.cast("string")) % 4).eqNullSafe(2)


def _sample_chunks_evenly(limit: int, texts: pa.Array) -> pa.Array:
    chunked = map(cut_chunks, as_bytes(texts))
    sampled = (
        chunks[np.linspace(0, len(chunks) - 1, min(len(chunks), limit)).astype(int)]
        for chunks in chunked
    )
    return pa.array([chunks.tobytes() for chunks in sampled], pa.binary())


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_chunks_per_row: int = 128,
    steps: int = 800,
    seed: int = 0,
) -> ByteNetwork:
    """Train a byte network on `documents` (doc_id, text) against `labels` (doc_id, quality 0 or 1).

    Training uses at most `max_rows` labelled documents, sampled by hash. Each contributes up to `max_chunks_per_row`
    chunks, evenly spaced across its text. With the defaults, the sample is at most 66 MB.
    Labels that are held out, null, conflicting or have no matching document are ignored, and duplicate ids count once.
    If either class is missing, as with empty tables, every text gets the same score: see `byte_network.train`.
    """
    train_labels = clean_quality_labels(labels).filter(~is_held_out(F.col("doc_id")))
    sampled_labels = sample_rows(
        train_labels.join(documents.select("doc_id").distinct(), "doc_id"),
        max_rows,
        seed,
    )
    chunks = map_texts(
        F.col("text"), partial(_sample_chunks_evenly, max_chunks_per_row), "binary"
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("chunks", chunks)
    )
    sample = (
        examples.groupBy("doc_id", "good")
        .agg(F.max("chunks").alias("chunks"))
        .toArrow()
        .sort_by("doc_id")
    )
    texts = [
        np.frombuffer(text, np.uint8).reshape(-1, CHUNK_BYTES)
        for text in as_bytes(sample["chunks"])
    ]
    return train(texts, sample["good"].to_numpy().astype(float), steps, seed)


def _score_batch(network: ByteNetwork, texts: pa.Array) -> pa.Array:
    return pa.array(
        network.probabilities([cut_chunks(text) for text in as_bytes(texts)])
    )


def quality_score(text: Column, network: ByteNetwork) -> Column:
    """Return the probability that a text is high quality, using only its full content. Null is scored as empty."""
    return map_texts(text, partial(_score_batch, network), "double")


def filter_by_quality(
    documents: DataFrame, network: ByteNetwork, threshold: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Keep rows whose `text` scores at least `threshold`, preserving all columns and duplicates, without a shuffle."""
    return documents.filter(quality_score(F.col("text"), network) >= threshold)
