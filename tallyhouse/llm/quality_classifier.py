"""Train and apply a byte-level document quality classifier (``byte_network.py``).

Spark collects a bounded sample of the labelled documents, and the network is trained locally in the application
process. Its weights (under 200 kB) are serialized with the scoring tasks, so inference needs no shuffle.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import as_utf8, slice_text_batches
from tallyhouse.llm.byte_network import (
    CHUNK_BYTES,
    Chunks,
    ByteCNN,
    chunk_texts,
    probabilities,
    train,
)
from tallyhouse.llm.documents import map_texts, select_texts


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_chunks: int = 16,
    steps: int = 1000,
) -> ByteCNN:
    """Train a classifier on ``labels``, which has a ``doc_id`` column and a ``label`` column of 0 or 1.

    The training sample consists of the ``max_documents`` labelled ids with the smallest hashes, with up to
    ``max_chunks`` evenly spaced chunks per text (at most 17 MB by default). Training is deterministic for the same
    input rows.

    Null labels, null ids and labels with no matching document are ignored. Multiple labels for an id are averaged,
    and duplicate documents count once. Null text is treated as empty. With no training examples, the network scores
    every text 0.5.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("double")
    ).dropna()
    sort_keys = (F.xxhash64("doc_id"), "doc_id")
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .orderBy(*sort_keys)
        .limit(max_documents)
    )
    labelled_docs = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    sampled_chunks = map_texts(
        labelled_docs,
        partial(_sample_task, max_chunks),
        "doc_id long, label double, chunks binary",
    )
    # This limit only takes effect when an id appears with several different texts.
    examples = sorted(
        sampled_chunks.distinct()
        .orderBy(*sort_keys, "chunks")
        .limit(max_documents)
        .collect()
    )

    chunk_rows = np.frombuffer(
        b"".join(example.chunks for example in examples), np.uint8
    ).reshape(-1, CHUNK_BYTES)
    chunk_counts = np.array(
        [len(example.chunks) // CHUNK_BYTES for example in examples]
    )
    return train(
        Chunks(chunk_rows, chunk_counts),
        np.array([example.label for example in examples]),
        steps,
    )


def score_quality(docs: DataFrame, network: ByteCNN) -> DataFrame:
    """Return ``doc_id`` and ``score``, the predicted probability of label 1, for each row of ``docs``.

    Null or empty text is scored as one chunk of padding, and long texts use all their chunks. Identical texts get
    identical scores. Duplicate rows and null ids are scored like any other row. Empty input returns an empty result.
    """
    return map_texts(
        select_texts(docs), partial(_score_task, network), "doc_id long, score double"
    )


def _chunk_batch(batch: pa.RecordBatch) -> Chunks:
    return chunk_texts(as_utf8(batch["text"]))


def _sample_task(
    max_chunks: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        chunks = _chunk_batch(batch)
        chunks_by_text = np.split(chunks.rows, np.cumsum(chunks.counts)[:-1])
        samples = (
            rows[np.linspace(0, len(rows) - 1, min(len(rows), max_chunks), dtype=int)]
            for rows in chunks_by_text
        )
        yield batch.select(["doc_id", "label"]).append_column(
            "chunks", pa.array([rows.tobytes() for rows in samples])
        )


def _score_task(
    network: ByteCNN, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": probabilities(network, _chunk_batch(batch)),
            }
        )
