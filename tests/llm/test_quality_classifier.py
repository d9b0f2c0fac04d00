import zlib

import numpy as np
import pytest

from tallyhouse.llm.byte_network import (
    FILTER_BYTES,
    ByteCNN,
    chunk_texts,
    compute_gradients,
    probabilities,
    train,
)
from tallyhouse.llm.quality_classifier import score_quality, train_classifier
from tallyhouse.llm.queries import quality_predictions, read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_ids, generate_text

LABELS_SCHEMA = "doc_id long, label int"


def corrupt_text(text):
    """Uppercase the text and insert punctuation to create a low-quality test example."""
    return text.upper().replace(" ", "!! ")


@pytest.mark.parametrize("length", [5, 127, 128, 129, 132, 133, 1000])
def test_every_convolution_window_is_contained_in_a_chunk(length):
    text = (
        np.random.default_rng(length)
        .integers(200, size=length, dtype=np.uint8)
        .tobytes()
    )
    chunks = [row.tobytes() for row in chunk_texts([b"", text]).rows[1:]]
    assert all(
        any(text[offset : offset + FILTER_BYTES] in chunk for chunk in chunks)
        for offset in range(length)
    )


def test_gradients_match_finite_differences():
    chunks = chunk_texts(
        [
            generate_text(1, 60).encode(),
            corrupt_text(generate_text(2, 30)).encode(),
            b"",
        ]
    )
    labels = np.array([1.0, 0, 1])
    model = ByteCNN(
        *(weights.astype(np.float64) for weights in train(chunks, labels, steps=3))
    )

    def compute_loss(layer, delta):
        probs = probabilities(
            model._replace(**{layer: getattr(model, layer) + delta}), chunks
        )
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for layer, gradient in compute_gradients(model, chunks, labels)._asdict().items():
        delta = np.random.default_rng(0).normal(0, 1e-7, gradient.shape)
        assert (
            compute_loss(layer, delta) - compute_loss(layer, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-3)


def test_scoring_handles_edge_cases_and_does_not_truncate_long_texts(spark):
    rows = with_ids(
        [
            (
                generate_text(seed, 60)
                if seed % 2
                else corrupt_text(generate_text(seed, 60))
            )
            for seed in range(60)
        ]
    )
    rows += (
        with_ids(EDGE_CASE_TEXTS, 100)
        + rows[:2]
        + [
            (None, rows[1][1]),
            (200, generate_text(8, 900) + corrupt_text(generate_text(9, 9000))),
        ]
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(40)] + [
        (1, 1),
        (41, None),
        (None, 0),
        (100, 0),
        (999, 1),
    ]
    docs_df = documents(spark, rows)
    labels_df = documents(spark, labels, LABELS_SCHEMA)

    model = train_classifier(docs_df, labels_df, steps=60)
    assert all(
        map(
            np.array_equal,
            model,
            train_classifier(docs_df.repartition(3), labels_df, steps=60),
        )
    )
    scored_rows = score_quality(docs_df, model).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert [round(scores[doc_id]) for doc_id in range(40, 60)] == [0, 1] * 10
    assert scores[None] == pytest.approx(scores[1]) and scores[100] == pytest.approx(
        scores[101]
    )
    assert scores[200] < 0.1


def test_score_is_one_half_without_training_data(spark):
    model = train_classifier(documents(spark, []), documents(spark, [], LABELS_SCHEMA))
    assert score_quality(
        documents(spark, [(1, "text")]), model
    ).first().score == pytest.approx(0.5)
    assert score_quality(documents(spark, []), model).collect() == []


def test_held_out_predictions_meet_min_recall(spark, medium_dir):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    rows = quality_predictions(spark, medium_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label, min_recall in ((0, 0.8), (1, 0.95)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= min_recall
        )
